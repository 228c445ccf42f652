"""Five-minute bars from streamed trade prints, with a lateness cut-off.

A print is late when it arrives more than ``TICK_LATENESS_MINUTES`` after
its bar window closes. That is a property of the print itself (arrival time
against its own window), so the same prints are late however the stream is
cut into batches. Each micro-batch:

1. sets late and invalid prints aside, keyed by batch id (a replay rewrites
   the same partition);
2. appends to a print store, partitioned by session date, only the timely
   valid prints whose ``tick_id`` it does not hold yet (an anti-join on the
   ids of the touched dates), so stored prints are written once, not
   rewritten at every trigger;
3. rebuilds from the store the bars of every window the batch touched and
   appends them under the batch's number; readers take the newest build of
   each bar.

A replayed batch finds its prints already stored and appends nothing, and
step 3 depends only on the store. No stored bar is ever replaced in place, so
a stop at any point, restarts and replays neither lose nor double anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quantlane import config
from quantlane.functions.timeutil import to_instant
from quantlane.operators.resample import bars_from_prints, tag_windows
from quantlane.schemas import TICKS
from quantlane.session import ensure_checkpoint_dir, job_dir
from quantlane.sources.tables import table_path
from quantlane.sources.ticks import print_reject_reason
from quantlane.streaming.runner import file_stream, run

PRINT_COLUMNS = ("tick_id", "symbol", "ts", "local_ts", "price", "size", "received_at")
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "n_ticks")


def classify_prints(prints: DataFrame, minutes: int = config.BAR_MINUTES,
                    lateness_minutes: int = config.TICK_LATENESS_MINUTES,
                    zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Window-tagged prints with ``set_aside``: null when usable, else 'late' or an invalidity reason."""
    tagged = tag_windows(prints, minutes, zone)
    deadline = to_instant(F.col("ts") + F.expr(f"INTERVAL {minutes + lateness_minutes} MINUTES"), zone)
    reason = F.when(F.col("received_at") > deadline, F.lit("late")).otherwise(print_reject_reason())
    return tagged.withColumn("set_aside", reason).withColumn("session_date", F.col("ts").cast("date"))


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_tick_bars(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest build of every bar; no rows when no usable print has come yet."""
    built = _read(spark, os.path.join(work_dir, "bars"))
    if built is None:
        no_prints = classify_prints(spark.createDataFrame([], TICKS))
        return bars_from_prints(no_prints).select(*BAR_COLUMNS)
    newest = [F.max_by(c, "batch_id").alias(c) for c in BAR_COLUMNS if c not in ("symbol", "ts")]
    return built.groupBy("symbol", "ts").agg(*newest)


def tick_handler(spark: SparkSession, work_dir: str):
    prints_path = os.path.join(work_dir, "prints")
    bars_path = os.path.join(work_dir, "bars")
    aside_path = os.path.join(work_dir, "set_aside")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = classify_prints(batch).checkpoint(eager=True)
        (tagged.where(F.col("set_aside").isNotNull()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(aside_path))
        timely = tagged.where(F.col("set_aside").isNull()).select(*PRINT_COLUMNS, "session_date") \
                       .dropDuplicates(["tick_id"])
        dates = [r[0] for r in timely.select("session_date").distinct().collect()]
        if not dates:
            return
        stored = _read(spark, prints_path)
        fresh = timely
        if stored is not None:
            known = stored.where(F.col("session_date").isin(dates)).select("tick_id")
            fresh = timely.join(known, "tick_id", "left_anti")
        fresh.hint("rebalance", F.col("session_date")).write.mode("append").partitionBy("session_date").parquet(prints_path)

        touched = timely.select("symbol", "ts").distinct()
        prints = spark.read.parquet(prints_path).where(F.col("session_date").isin(dates))
        rebuilt = bars_from_prints(prints.join(touched, ["symbol", "ts"], "left_semi"))
        (rebuilt.withColumns({"session_date": F.col("ts").cast("date"), "batch_id": F.lit(batch_id).cast("long")})
         .hint("rebalance", F.col("session_date"))
         .write.mode("append").partitionBy("session_date").parquet(bars_path))

    return handle


def start_tick_bars(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True):
    """Stream ``ticks*.parquet`` files from ``source_dir`` into bars under ``work_dir``."""
    ensure_checkpoint_dir(spark)
    source = file_stream(spark, table_path(source_dir, "ticks*"), TICKS)
    return run(source, tick_handler(spark, work_dir), os.path.join(work_dir, "checkpoint"), "tick_bars", available_now)


def tick_bar_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prints of ``data_dir`` into bars; return the bar table."""
    work = job_dir(spark, "tick_bar_stream", data_dir)
    start_tick_bars(spark, data_dir, work)
    return read_tick_bars(spark, work)

"""How delayed bars and trade prints arrive, per five minutes of arrival time.

Both feeds are streams. A micro-batch stores one small row per arrival under its own
number and then rebuilds the figures of the five-minute windows it touched from all
stored arrivals, each counted once. So neither the engine's batches nor replays show.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import floor_time, to_exchange_time
from quantlane.schemas import RAW_BARS, TICKS
from quantlane.session import ensure_checkpoint_dir, job_dir
from quantlane.sources.tables import table_path
from quantlane.sources.ticks import is_late
from quantlane.streaming.runner import file_stream, run

ARRIVALS = "key string, batch_ts timestamp_ntz, delay_s double, late boolean, arrival_date date, batch_id long"
LAGS = ("batch_ts timestamp_ntz, n_rows long, mean_delay_s double, max_delay_s double, n_late long, "
        "late_share double, feed string, batch_id long")


def _arrivals(rows: DataFrame, key, arrived: str, delay, late) -> DataFrame:
    local = to_exchange_time(arrived)
    return rows.select(key.alias("key"), floor_time(local, config.BAR_MINUTES).alias("batch_ts"),
                       delay.alias("delay_s"), late.alias("late"), local.cast("date").alias("arrival_date"))


def print_arrivals(ticks: DataFrame) -> DataFrame:
    """One row per print; late ones are those that the bars from prints leave out."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    ticks = ticks.withColumn("late", is_late())
    return _arrivals(ticks, F.col("tick_id").cast("string"), "received_at", delay, F.col("late"))


def bar_arrivals(bars: DataFrame, lateness_minutes: int = config.TICK_LATENESS_MINUTES) -> DataFrame:
    """One row per fetched bar, with its delay after the bar's end; early partial fetches are negative."""
    delay = (F.unix_micros("fetched_at") - F.unix_micros("ts")) / 1e6 - 60 * config.BAR_MINUTES
    key = F.concat_ws(" ", F.unix_micros("ts").cast("string"), F.unix_micros("fetched_at").cast("string"), "symbol")
    return _arrivals(bars, key, "fetched_at", delay, delay > 60 * lateness_minutes)


def lag_figures(arrivals: DataFrame) -> DataFrame:
    """n_rows, mean and largest delay, n_late and late_share per batch_ts; equal keys count once."""
    once = arrivals.groupBy("batch_ts", "key").agg(F.first("delay_s").alias("delay_s"), F.first("late").alias("late"))
    figures = once.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("delay_s").alias("mean_delay_s"),
        F.max("delay_s").alias("max_delay_s"), F.count_if("late").alias("n_late"))
    return figures.withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def lag_handler(spark: SparkSession, feed: str, arrivals_of, work_dir: str):
    stored_path = os.path.join(work_dir, "arrivals", f"feed={feed}")
    lags_path = os.path.join(work_dir, "lags", f"feed={feed}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = os.path.join(stored_path, f"batch_id={batch_id}")
        arrivals_of(batch).write.mode("overwrite").partitionBy("arrival_date").parquet(own)
        stored = spark.read.schema(ARRIVALS).parquet(stored_path)
        touched = stored.where(F.col("batch_id") == batch_id).select("arrival_date", "batch_ts").distinct()
        dates = [r[0] for r in touched.select("arrival_date").distinct().collect()]
        again = stored.where(F.col("arrival_date").isin(dates)).join(
            touched.select("batch_ts"), "batch_ts", "left_semi")
        lag_figures(again).write.mode("overwrite").parquet(os.path.join(lags_path, f"batch_id={batch_id}"))

    return handle


def read_lags(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest figures of every feed and window."""
    built = spark.read.schema(LAGS).parquet(os.path.join(work_dir, "lags"))
    values = ("n_rows", "mean_delay_s", "max_delay_s", "n_late", "late_share")
    return built.groupBy("feed", "batch_ts").agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def start_lag_report(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True,
                     max_files: int | None = None) -> list:
    """Stream ``bars*.parquet`` and ``ticks*.parquet`` files of ``source_dir`` into lag figures."""
    ensure_checkpoint_dir(spark)
    feeds = (("bars", RAW_BARS, bar_arrivals), ("ticks", TICKS, print_arrivals))
    return [run(file_stream(spark, table_path(source_dir, f"{feed}*"), schema, max_files),
                lag_handler(spark, feed, arrivals_of, work_dir), os.path.join(work_dir, f"checkpoint_{feed}"),
                f"{feed}_lag", available_now) for feed, schema, arrivals_of in feeds]


def stream_lag_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed, batch_ts, n_rows, mean_delay_s, max_delay_s, n_late, late_share."""
    work = job_dir(spark, "stream_lag_report", data_dir)
    start_lag_report(spark, data_dir, work)
    return read_lags(spark, work)

"""Alerts when a symbol starts to signal or changes direction, as refresh runs arrive.

Between micro-batches one small table keeps where each symbol stands. Every
batch writes its own alerts and the next version of that table, both from the
version before it, so a batch that is replayed after a stop writes the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlane.plans.signals import evaluate_scores, record_columns
from quantlane.schemas import DIRECTION_SCORES
from quantlane.session import ensure_checkpoint_dir, job_dir
from quantlane.sources.tables import read_table, table_path
from quantlane.streaming.runner import Versions, file_stream, read_latest, run

STANDINGS = "symbol string, state string, run_ts timestamp, score_id long"
ALERTS = "score_id long, run_id long, symbol string, direction string, previous string, contract string, confidence double"


def with_states(scores: DataFrame, instruments: DataFrame) -> DataFrame:
    """Scores with the state they put their symbol in: the direction of a signal, else null."""
    evaluated = evaluate_scores(scores, instruments)
    return evaluated.select(
        "score_id", "run_id", "run_ts", "symbol",
        F.when(F.col("status") == "signal", F.col("direction")).alias("state"),
        record_columns()["contract"].alias("contract"), "confidence")


def changes(states: DataFrame, standings: DataFrame) -> DataFrame:
    """The alerts of a batch: states that differ from the one before, within the batch or from ``standings``.

    Scores count in order of ``run_ts`` and then ``score_id``. One that arrives after a later score of its
    symbol was processed raises no alert, since the alerts after it are already out.
    """
    order = Window.partitionBy("symbol").orderBy("run_ts", "score_id")
    known = standings.select("symbol", F.struct("state", "run_ts", "score_id").alias("standing"))
    rows = states.join(known, "symbol", "left").where(
        F.col("standing").isNull() | (F.struct("run_ts", "score_id") > F.struct("standing.run_ts", "standing.score_id")))
    # The lag is a struct, so a first row differs from one that follows a score without a state.
    before = F.coalesce(F.lag(F.struct("state")).over(order), F.struct("standing.state"))
    rows = rows.withColumn("previous", before["state"])
    return rows.where(F.col("state").isNotNull() & ~F.col("state").eqNullSafe(F.col("previous"))).select(
        "score_id", "run_id", "symbol", F.col("state").alias("direction"), "previous", "contract", "confidence")


def next_standings(states: DataFrame, standings: DataFrame) -> DataFrame:
    """Where each symbol stands after its latest score, one row per symbol."""
    rows = standings.unionByName(states.select("symbol", "state", "run_ts", "score_id"))
    latest = F.max_by(F.struct("state", "run_ts", "score_id"), F.struct("run_ts", "score_id"))
    return rows.groupBy("symbol").agg(latest.alias("r")).select("symbol", "r.*")


def alert_handler(spark: SparkSession, instruments: DataFrame, work_dir: str):
    versions = Versions(os.path.join(work_dir, "standings"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_latest(spark, versions.base, before=batch_id)
        if before is None:
            before = spark.createDataFrame([], STANDINGS)
        states = with_states(batch, instruments).checkpoint(eager=True)
        changes(states, before).write.mode("overwrite").parquet(
            os.path.join(work_dir, "alerts", f"batch_id={batch_id}"))
        versions.write(next_standings(states, before), batch_id)

    return handle


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts so far."""
    path = os.path.join(work_dir, "alerts")
    return spark.read.schema(f"{ALERTS}, batch_id long").parquet(path).drop("batch_id")


def start_signal_alerts(spark: SparkSession, source_dir: str, instruments: DataFrame, work_dir: str,
                        available_now: bool = True, max_files: int | None = None):
    """Stream ``direction_scores*.parquet`` files, which must come in order of their runs, into alerts."""
    ensure_checkpoint_dir(spark)
    source = file_stream(spark, table_path(source_dir, "direction_scores*"), DIRECTION_SCORES, max_files)
    return run(source, alert_handler(spark, instruments, work_dir), os.path.join(work_dir, "checkpoint"),
               "signal_alerts", available_now)


def signal_alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, run_id, symbol, direction, previous, contract, confidence of every alert."""
    work = job_dir(spark, "signal_alert_stream", data_dir)
    start_signal_alerts(spark, data_dir, read_table(spark, data_dir, "instruments"), work)
    return read_alerts(spark, work)

"""The batch signal job: bars to one ranked, priced and sized signal per symbol.

One plan covers every symbol. Clean bars inside the lookback feed the
feature table, which is written once to the shared folder and read by the
three consumers (split and fit, latest snapshot, realised volatility) so
the indicators are computed once. Every symbol gets a status, and a symbol
that fails (no data, one label, a failed fit, an unpriceable contract)
never stops the others.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import format_stamp, ntz_literal
from quantlane.plans import features as feat
from quantlane.plans import models
from quantlane.plans.signals import evaluate_scores, payload_json, rank_within, record_columns
from quantlane.schemas import SIGNAL_FIELDS
from quantlane.sources.instruments import available_symbols


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and read it back, cutting the lineage.

    Nothing is replaced, so results of earlier runs stay readable. The schema
    is given to the reader, so a table without rows reads back as one.
    """
    target = os.path.join(path, f"run-{uuid.uuid4().hex}")
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def evaluate_universe(spark: SparkSession, bars: DataFrame, index: DataFrame, instruments: DataFrame,
                      work_path: str, all_bars: DataFrame | None = None,
                      score_unlabeled: bool = False, bar_counts: DataFrame | None = None) -> DataFrame:
    """Every symbol in ``instruments`` or the clean bars, with its status and evaluation.

    ``bars`` are the clean bars of the lookback; ``all_bars`` (default
    ``bars``) are all clean bars, which decide whether a symbol has data at
    all. A symbol with data but none in the lookback has no feature rows and
    stops as 'single_class'. ``bar_counts`` (``symbol, n_bars`` over all clean
    bars) spares a pass when the caller has them. Columns: symbol, status and the evaluated score
    columns (null where a symbol stopped earlier).

    By default the scored row is the last labeled one, so it is at least
    three bars old. With ``score_unlabeled`` the newest bars, which have no
    forward label yet, stay in the table: the model still trains on labeled
    rows only, but the snapshot, volatility and score use the newest bar.
    """
    table = feat.build_features(bars, index, require_label=not score_unlabeled)
    features = materialise(spark, table, os.path.join(work_path, "features"))
    split = models.split_matrix(feat.labeled(features))
    guard = feat.class_guard(split)
    fitted = models.fit_direction_models(split)
    fitted = materialise(spark, fitted, os.path.join(work_path, "models"))
    scores = models.score_rows(models.latest_rows(feat.feature_matrix(features)), fitted) \
        .select("symbol", "ts", "prob_up")
    snapshot = feat.latest_snapshot(features).select("symbol", "spot", "trend_alignment")
    sigma = feat.realized_volatility(features).select("symbol", "sigma")
    scored = scores.join(snapshot, "symbol").join(sigma, "symbol", "left")
    evaluated = evaluate_scores(scored, instruments).withColumnRenamed("status", "gate_status")

    avail = available_symbols(bars if all_bars is None else all_bars, index, instruments, counts=bar_counts)
    status = (
        F.when(~F.col("available"), F.lit("no_data"))
        .when(~F.coalesce(F.col("eligible"), F.lit(False)), F.lit("single_class"))
        .when(F.col("prob_up").isNull(), F.lit("error"))
        .otherwise(F.col("gate_status"))
    )
    return (
        avail.join(guard.select("symbol", "eligible"), "symbol", "left")
        .join(evaluated, "symbol", "left")
        .withColumn("status", status)
    )


def symbol_status(universe: DataFrame) -> DataFrame:
    """symbol, status."""
    return universe.select("symbol", "status")


def generate_signals(universe: DataFrame) -> DataFrame:
    """One row per symbol whose status is 'signal', shaped as a published record."""
    cols = record_columns()
    return universe.where(F.col("status") == "signal").select(
        "symbol", "ts", *[cols[k].alias(k) for k in SIGNAL_FIELDS]
    )


def publish_payload(universe: DataFrame, as_of: datetime) -> DataFrame:
    """One row: timestamp_ist, n_signals, payload (signals in rank order; may be empty)."""
    cols = record_columns()
    sig = universe.where(F.col("status") == "signal").select(
        F.lit(1).alias("_run"), "symbol", "universe_pos", *[cols[k].alias(k) for k in SIGNAL_FIELDS]
    )
    sig = sig.withColumn("rank", rank_within(sig, "_run"))
    record = F.struct(*[F.col(k) for k in SIGNAL_FIELDS])
    stamp = format_stamp(ntz_literal(as_of))
    # All signals of one run, at most one per symbol, form the single document.
    one = sig.groupBy().agg(F.array_sort(F.collect_list(F.struct("rank", record.alias("r")))).alias("_s"))
    signals = F.transform("_s", lambda e: e["r"])
    return one.select(
        stamp.alias("timestamp_ist"),
        F.size(signals).cast("int").alias("n_signals"),
        payload_json(stamp, signals).alias("payload"),
    )

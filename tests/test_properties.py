"""Laws: input order and partitioning do not change results; symbols do not affect each other;
changing a later bar leaves earlier rows alone."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_frames_match
from quantlane.operators.resample import bars_resample
from quantlane.plans import features as feat
from quantlane.sources.bars import clean_bars
from quantlane.sources.tables import read_table
from quantlane.sources.vol_index import vol_index_scan


def _shuffled_copy(spark, small_dir, scratch, name, parts):
    """The same rows in reverse order, cut into several files."""
    table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part{i}.parquet"))
    return spark.read.schema(read_table(spark, small_dir, name).schema).parquet(folder)


def test_features_ignore_row_order_and_partitioning(spark, small_dir, scratch):
    index = vol_index_scan(read_table(spark, small_dir, "vol_index_bars"))
    base = feat.build_features(clean_bars(read_table(spark, small_dir, "bars")), index)
    raw = _shuffled_copy(spark, small_dir, scratch, "bars", 5).repartition(7)
    other = feat.build_features(clean_bars(raw, cluster_by_symbol=True), index)
    assert_frames_match(other.toPandas(), base.toPandas(), ["symbol", "ts"])


def test_resample_ignores_print_order(spark, small_dir, scratch):
    base = bars_resample(read_table(spark, small_dir, "ticks"))
    other = bars_resample(_shuffled_copy(spark, small_dir, scratch, "ticks", 3).repartition(5))
    assert_frames_match(other.toPandas(), base.toPandas(), ["symbol", "ts"])


def test_symbols_are_independent_and_later_bars_do_not_reach_back(spark, small_dir):
    index = vol_index_scan(read_table(spark, small_dir, "vol_index_bars"))
    bars = clean_bars(read_table(spark, small_dir, "bars"))
    full = feat.compute_indicators(bars, index).select("symbol", "ts", "ema_slow", "rsi_14", "obv", "vwap")
    alone = feat.compute_indicators(bars.where("symbol = 'TARVANI.NS'"), index) \
        .select("symbol", "ts", "ema_slow", "rsi_14", "obv", "vwap")
    assert_frames_match(alone.toPandas(), full.where("symbol = 'TARVANI.NS'").toPandas(), ["symbol", "ts"])

    cut = bars.agg(F.max("ts")).first()[0] - timedelta(days=2)
    changed = bars.withColumn("close", F.when(F.col("ts") > F.lit(cut), F.col("close") * 1.5).otherwise(F.col("close")))
    changed = changed.withColumn("high", F.greatest("high", "close"))
    before = feat.compute_indicators(changed, index).where(F.col("ts") <= F.lit(cut)) \
        .select("symbol", "ts", "ema_slow", "rsi_14", "obv", "vwap")
    assert_frames_match(before.toPandas(), full.where(F.col("ts") <= F.lit(cut)).toPandas(), ["symbol", "ts"])

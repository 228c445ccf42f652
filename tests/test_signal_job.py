"""The batch signal job: statuses, signals, payload and the streamed snapshot agree."""

from __future__ import annotations

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quantlane.plans import jobs
from quantlane.plans.universe import evaluate_universe, generate_signals, symbol_status
from quantlane.schemas import INSTRUMENTS
from quantlane.sources import bars as bar_source
from quantlane.sources.tables import read_table
from quantlane.sources.vol_index import vol_index_scan

STATUSES = {"no_data", "single_class", "noise_band", "trend_veto", "no_plan", "error", "signal"}


def test_status_signals_and_payload_laws(spark, small_dir):
    universe = jobs._universe(spark, small_dir)[0]
    status = {r.symbol: r.status for r in symbol_status(universe).collect()}
    clean = {r.symbol for r in jobs.clean_bars(spark, small_dir).select("symbol").distinct().collect()}
    listed = {r.symbol for r in read_table(spark, small_dir, "instruments").select("symbol").collect()}
    assert set(status) == clean | listed and set(status.values()) <= STATUSES
    signals = generate_signals(universe).collect()
    assert {r.symbol for r in signals} == {s for s, v in status.items() if v == "signal"}
    assert all(r.confidence >= 54.0 and r.execution_plan is not None for r in signals)

    first = jobs.publish_signals(spark, small_dir).first()
    again = jobs.publish_signals(spark, small_dir).first()
    doc = json.loads(first.payload)
    assert first.payload == again.payload and first.n_signals == len(doc["signals"])
    confidences = [s["confidence"] for s in doc["signals"]]
    assert confidences == sorted(confidences, reverse=True)


def test_listed_symbol_without_bars_and_bars_before_the_lookback(spark, small_dir, scratch):
    index = vol_index_scan(read_table(spark, small_dir, "vol_index_bars"))
    clean = jobs.clean_bars(spark, small_dir)
    as_of = bar_source.latest_clean_ts(clean)
    old = clean.where("symbol = 'TARVANI.NS'").withColumn("symbol", F.lit("OLDONLY.NS")) \
               .withColumn("ts", F.col("ts") - F.expr("INTERVAL 200 DAYS"))
    all_bars = clean.unionByName(old)
    lookback = all_bars.where(F.col("ts") > F.lit((as_of - timedelta(days=60)).isoformat()).cast("timestamp_ntz"))
    listed = read_table(spark, small_dir, "instruments").unionByName(
        spark.createDataFrame([("GHOST.NS", None, 10, None, 99)], INSTRUMENTS))
    universe = evaluate_universe(spark, lookback, index, listed, os.path.join(scratch, "work"), all_bars=all_bars)
    status = {r.symbol: r.status for r in symbol_status(universe).collect()}
    assert status["GHOST.NS"] == "no_data"
    assert status["OLDONLY.NS"] == "single_class"
    assert status["^XMAIN"] == "single_class"


def test_scoring_unlabeled_bars_uses_the_newest_bar(spark, small_dir, scratch):
    index = vol_index_scan(read_table(spark, small_dir, "vol_index_bars"))
    bars = jobs.clean_bars(spark, small_dir)
    listed = read_table(spark, small_dir, "instruments")
    default = evaluate_universe(spark, bars, index, listed, os.path.join(scratch, "a"))
    newest = evaluate_universe(spark, bars, index, listed, os.path.join(scratch, "b"), score_unlabeled=True)
    last_bar = {r.symbol: r.ts for r in bars.groupBy("symbol").agg(F.max("ts").alias("ts")).collect()}
    old = {r.symbol: r.ts for r in default.where("prob_up IS NOT NULL").collect()}
    new = {r.symbol: r.ts for r in newest.where("prob_up IS NOT NULL").collect()}
    assert old and set(new) == set(old)
    for symbol, ts in new.items():
        assert ts == last_bar[symbol] and old[symbol] < ts

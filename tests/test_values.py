"""Hand-worked rows for the feature table's views, signal records, ranks and bars from prints."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import bars_df, index_df, session_times
from quantlane import config
from quantlane.plans import features as feat
from quantlane.plans import signals, snapshots
from quantlane.schemas import DIRECTION_SCORES, INSTRUMENTS, RAW_BARS, TICKS
from quantlane.sources.bars import newest_clean_ts

OPEN = datetime(2026, 3, 2, 9, 15)


def rows_of(spark, counts, target=lambda symbol, i: i % 2):
    """Feature rows (symbol, ts, target), latest first, so nothing is right by accident."""
    rows = [(s, OPEN + timedelta(minutes=5 * i), target(s, i)) for s, n in counts.items() for i in reversed(range(n))]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, target int").repartition(3)


def test_series_are_numbered_by_time(spark):
    found = feat.order_series(rows_of(spark, {"A": 3, "B": 1})).orderBy("symbol", "ts").collect()
    assert [(r["symbol"], r["row_index"], r["n_rows"]) for r in found] == [
        ("A", 0, 3), ("A", 1, 3), ("A", 2, 3), ("B", 0, 1)]


def test_split_leaves_three_rows_between_training_and_test(spark):
    found = feat.purged_split(rows_of(spark, {"A": 27, "B": 4})).orderBy("symbol", "ts").collect()
    # floor(0.85 * 27) = 22 and floor(0.85 * 4) = 3.
    assert [r["split"] for r in found] == ["train"] * 22 + ["purge"] * 3 + ["test"] * 2 + ["train"] * 3 + ["purge"]


def test_only_training_labels_make_a_symbol_eligible(spark):
    # B's label 1 only comes in its test rows.
    split = feat.purged_split(rows_of(spark, {"A": 27, "B": 27}, lambda s, i: int(i > 22 if s == "B" else i == 3)))
    assert {tuple(r) for r in feat.class_guard(split).collect()} == {("A", 22, 2, True), ("B", 22, 1, False)}


def test_model_inputs_keep_their_order(spark):
    names = list(config.FEATURE_COLUMNS)
    columns = ", ".join(f"{c} {'int' if c == 'trend_alignment' else 'double'}" for c in reversed(names))
    values = [names.index(c) + (0 if c == "trend_alignment" else 0.5) for c in reversed(names)]
    row = spark.createDataFrame([("A", OPEN, 1, *values)], f"symbol string, ts timestamp_ntz, target int, {columns}")
    assert tuple(feat.feature_matrix(row).first()) == (
        "A", OPEN, [0.5, 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 8.0], 1)
    assert names[:3] + names[-1:] == ["log_return", "atr_14", "rsi_14", "trend_alignment"]


def test_snapshot_is_the_last_row(spark):
    columns = [c for c in feat.SNAPSHOT_COLUMNS]
    rows = rows_of(spark, {"A": 12, "B": 2}).withColumn("i", F.minute("ts") + 60 * F.hour("ts"))
    rows = rows.select("symbol", "ts", *[(F.col("i") + k).cast(
        "int" if c == "trend_alignment" else "double").alias(c) for k, c in enumerate(columns)])
    found = {r["symbol"]: r for r in feat.latest_snapshot(rows).collect()}
    assert (found["A"]["ts"], found["A"]["spot"], found["A"]["trend_alignment"]) == (datetime(2026, 3, 2, 10, 10), 610.0, 611)
    assert (found["B"]["ts"], found["B"]["spot"], found["B"]["log_return"]) == (datetime(2026, 3, 2, 9, 20), 560.0, 562.0)


def test_volatility_covers_the_last_returns_only(spark):
    returns = [5.0, 0.01, 0.02, 0.03]
    rows = spark.createDataFrame([("A", OPEN + timedelta(minutes=i), r) for i, r in reversed([*enumerate(returns)])]
                                 + [("B", OPEN, 0.5)], "symbol string, ts timestamp_ntz, log_return double")
    found = {r["symbol"]: (r["n_returns"], r["sigma"]) for r in feat.realized_volatility(rows, window=3).collect()}
    # The sample deviation of 0.01, 0.02 and 0.03 is 0.01; a year has 252 sessions of 75 bars.
    assert found["A"] == (3, pytest.approx(0.01 * math.sqrt(18900), rel=1e-12))
    assert found["B"] == (1, None)


def test_cleaning_report_counts_dropped_rows(spark):
    bars, kept = rows_of(spark, {"A": 5, "B": 2}), rows_of(spark, {"A": 3})
    assert {tuple(r) for r in feat.clean_features_report(bars, kept).collect()} == {("A", 5, 3, 2), ("B", 2, 0, 2)}


def test_bars_lose_22_rows_and_those_with_odd_values(spark):
    closes = [100.0 + i for i in range(40)]
    bars = bars_df(spark, "A", closes, volumes=[10] * 40)
    index = index_df(spark, [(session_times(1)[0] - timedelta(minutes=5), 15.0)])
    found = feat.build_features(bars, index).orderBy("ts").collect()
    assert [r["close"] for r in found] == closes[19:37]
    gap = feat.keep_finite(feat.build_features(bars, index).withColumn(
        "vwap", F.when(F.col("close") == 130, float("inf")).otherwise(F.col("vwap"))), ["vwap"])
    assert gap.count() == 17


def scores_of(spark, rows):
    """Scores of one run: (id, symbol, probability, trend, spot, sigma)."""
    ts = datetime(2026, 3, 2, 4, 0)
    return spark.createDataFrame([(i, 7, ts, s, ts, p, t, spot, v) for i, s, p, t, spot, v in rows], DIRECTION_SCORES)


@pytest.fixture(scope="module")
def instruments(spark):
    return spark.createDataFrame([("^X", "INDEX X", 25, 50, 2), ("B.NS", None, 25, None, 0), ("C.NS", "See", 25, None, 1)],
                                 INSTRUMENTS)


def test_signal_record_of_a_worked_example(spark, instruments):
    # Without volatility a call on 1004 struck at 1000 is worth 4. One lot gains 10 and costs 0.255 plus
    # 47.20 for the trade, so 211 lots are the first to leave 2000.
    scores = scores_of(spark, [(1, "B.NS", 0.6, 1, 1004.0, 0.0), (2, "B.NS", 0.5, 1, 1004.0, 0.0),
                               (3, "B.NS", 0.6, -1, 1004.0, 0.0), (4, "B.NS", 0.6, 1, 1000.0, 0.0)])
    evaluated = signals.evaluate_scores(scores, instruments)
    assert {r["score_id"]: r["status"] for r in evaluated.collect()} == {
        1: "signal", 2: "noise_band", 3: "trend_veto", 4: "no_plan"}
    record, = signals.signal_records(evaluated).collect()
    assert tuple(record)[:-1] == (1, 7, "B", 1004.0, "BULLISH", "1000 CE", 60.0, 4.0, 4.4, 3.4, 25)
    assert tuple(record["execution_plan"]) == (211, 5275, 21100.0, 2110.0, 101.02, 2008.98)
    flat = signals.flat_signals(signals.ranked_signals(evaluated)).first()
    assert (flat["rank"], flat["symbol"], flat["contract"], flat["required_lots"]) == (1, "B.NS", "1000 CE", 211)


def test_ties_keep_the_universe_order(spark, instruments):
    # 0.6004 and 0.5996 both round to 60.0 percent, as does a bearish 0.4; unknown symbols come last.
    scores = scores_of(spark, [(1, "Z.NS", 0.6, 0, 1004.0, 0.0), (2, "^X", 0.6004, 0, 1004.0, 0.0),
                               (3, "C.NS", 0.4, 0, 1024.0, 0.0), (4, "B.NS", 0.5996, 0, 1004.0, 0.0),
                               (5, "Y.NS", 0.6, 0, 1004.0, 0.0), (6, "D.NS", 0.61, 0, 1004.0, 0.0)])
    scores = scores.withColumn("spot", F.when(F.col("score_id") == 3, 996.0).otherwise(F.col("spot")))
    ranked = signals.rank_signals(signals.evaluate_scores(scores, instruments)).orderBy("rank").collect()
    assert [(r["rank"], r["score_id"]) for r in ranked] == [(1, 6), (2, 4), (3, 3), (4, 2), (5, 5), (6, 1)]


def test_features_of_bars_from_prints(spark):
    # One print in each of 30 windows from 03:45 UTC, 09:15 exchange time, and one long after the close.
    start = datetime(2026, 3, 2, 3, 46)
    prints = [(i, "A", start + timedelta(minutes=5 * i), 100.0 + i, 10, start) for i in range(30)]
    prints.append((99, "A", datetime(2026, 3, 2, 12, 0), 1.0, 10, start))
    index = index_df(spark, [(OPEN, 15.0)])
    found = snapshots.tick_features(spark.createDataFrame(prints, TICKS), index).orderBy("ts").collect()
    assert [r["close"] for r in found] == [119.0 + i for i in range(8)]
    first = found[0]
    assert first["ts"] == OPEN + timedelta(minutes=95) and first["target"] == 1
    assert first["log_return"] == pytest.approx(math.log(119 / 118), rel=1e-12)
    assert first["forward_return"] == pytest.approx(math.log(122 / 119), rel=1e-12)
    assert first["vwap"] == pytest.approx(109.5, rel=1e-9) and first["vix_close"] == 15.0


def test_newest_clean_bar_may_lie_days_back(spark):
    day = datetime(2026, 3, 2, 4, 0)
    rows = [("A", day + timedelta(days=d), *[1.0] * 3, 1.0 if d == 3 else None, 5, day) for d in (0, 3, 20, 21)]
    raw = spark.createDataFrame(rows, RAW_BARS)
    assert newest_clean_ts(raw) == datetime(2026, 3, 5, 9, 30)
    assert newest_clean_ts(raw.where("close IS NULL AND open IS NULL")) is None
    assert newest_clean_ts(raw.where(F.col("close").isNull())) is None

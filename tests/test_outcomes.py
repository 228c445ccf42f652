"""Past signals against a loop over every bar, and calibration bins."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import functions as F

from quantlane.functions.timeutil import to_exchange_time
from quantlane.plans import jobs, outcomes


def norm_cdf(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def price(S, K, years, v, call):
    if v <= 0:
        return max(0.0, S - K if call else K - S)
    d1 = (math.log(S / K) + (0.065 + v * v / 2) * years) / (v * math.sqrt(years))
    d2, kept = d1 - v * math.sqrt(years), K * math.exp(-0.065 * years)
    if call:
        return max(2.0, S * norm_cdf(d1) - kept * norm_cdf(d2))
    return max(2.0, kept * norm_cdf(-d2) - S * norm_cdf(-d1))


def net_profit(buy, sell, qty):
    buy, sell = buy * qty, sell * qty
    exchange, regulator = (buy + sell) * 0.0003503, (buy + sell) * 0.000001
    return sell - buy - (40 + sell * 0.0015 + exchange + regulator + buy * 0.00003 + (40 + exchange + regulator) * 0.18)


def by_loop(signal, bars):
    """Outcome, exit time, exit premium and net profit of one signal."""
    end = None
    for ts, close in bars.get(signal["symbol"], []):
        expiry = signal["opened"] + timedelta(days=3)
        if ts < signal["opened"] or ts + timedelta(minutes=5) >= expiry:
            continue
        years = (expiry - ts - timedelta(minutes=5)).total_seconds() / (365 * 86400)
        x = price(close, signal["strike"], years, signal["sigma"], signal["option_type"] == "CE")
        if x >= 1.1 * signal["premium"] * (1 - 1e-9):
            end = "target", ts, x
            break
        if x <= 0.85 * signal["premium"] * (1 + 1e-9):
            end = "stop", ts, x
            break
        end = "open", ts, x
    if end is None:
        return "no_bars", None, None, None
    return *end, net_profit(signal["premium"], end[2], signal["required_qty"])


def test_outcomes_match_a_loop_over_every_bar(spark, small_dir):
    signals = jobs.past_signals(spark, small_dir).withColumn("opened", to_exchange_time("run_ts"))
    bars = {}
    for r in jobs.clean_bars(spark, small_dir).orderBy("ts").collect():
        bars.setdefault(r["symbol"], []).append((r["ts"], r["close"]))
    found = {r["score_id"]: r for r in jobs.signal_outcomes(spark, small_dir).collect()}
    wanted = {r["score_id"]: by_loop(r, bars) for r in signals.collect()}
    assert found.keys() == wanted.keys() and len(found) > 20
    assert {"target", "stop"} <= {r["outcome"] for r in found.values()}
    for key, (outcome, ts, x, profit) in wanted.items():
        r = found[key]
        assert (r["outcome"], r["exit_ts"]) == (outcome, ts)
        if x is not None:
            assert math.isclose(r["exit_premium"], x, rel_tol=1e-9)
            assert math.isclose(r["net_profit"], profit, rel_tol=1e-7, abs_tol=1e-5)


def test_signals_of_unknown_symbols_have_no_bars(spark, small_dir):
    signals = jobs.past_signals(spark, small_dir).limit(3).withColumn("symbol", F.lit("tarvani.ns"))
    rows = outcomes.signal_outcomes(signals, jobs.clean_bars(spark, small_dir)).collect()
    assert len(rows) == 3
    assert {(r["outcome"], r["exit_ts"], r["exit_premium"], r["net_profit"]) for r in rows} == {
        ("no_bars", None, None, None)}


def test_whole_percentages_fall_into_their_own_bin(spark):
    at = "2026-03-02 03:45:00+00:00"
    scores = spark.createDataFrame(
        [("A", at, i / 100) for i in range(101)] + [("A", at, None), ("A", at, float("nan")), ("B", at, 0.569)],
        "symbol string, at string, prob_up double").withColumn("ts", F.col("at").cast("timestamp"))
    returns = spark.createDataFrame([("A", "2026-03-02 09:15:00", 0.01)], "symbol string, at string, forward_return double")
    returns = returns.withColumn("ts", F.col("at").cast("timestamp_ntz"))
    rows = {r["prob_pct"]: r for r in outcomes.score_calibration(scores, returns).collect()}
    assert sorted(rows) == list(range(101))
    assert (rows[57]["n_scores"], rows[57]["n_matched"], rows[57]["up_share"]) == (1, 1, 1.0)
    assert (rows[56]["n_scores"], rows[56]["n_matched"], rows[56]["mean_prob_up"]) == (2, 1, 0.56)

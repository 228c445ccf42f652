"""Pricing, fees, sizing, strikes and gates against worked values and the saved signals."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlane.functions.numeric import norm_cdf, norm_cdf_py
from quantlane.operators import gates
from quantlane.operators import options as opt

SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("spot", T.DoubleType()), T.StructField("strike", T.DoubleType()),
    T.StructField("time_to_expiry", T.DoubleType()), T.StructField("risk_free_rate", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()), T.StructField("option_type", T.StringType()),
])
TRADES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("entry_price", T.DoubleType()), T.StructField("lot_size", T.IntegerType()),
    T.StructField("lots", T.IntegerType()), T.StructField("target_net_profit", T.DoubleType()),
    T.StructField("target_move_pct", T.DoubleType()),
])


def test_norm_cdf_matches_erfc(spark):
    xs = [i / 8.0 for i in range(-80, 81)] + [-40.0, 40.0, -7.1, 7.1]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", norm_cdf("x").alias("n"))
    for r in df.collect():
        assert abs(r.n - norm_cdf_py(r.x)) < 1e-14


def test_textbook_prices(spark):
    rows = [
        (1, "A", 100.0, 100.0, 1.0, 0.05, 0.2, "CE"), (2, "A", 100.0, 100.0, 1.0, 0.05, 0.2, "PE"),
        (3, "A", 42.0, 40.0, 0.5, 0.1, 0.2, "CE"), (4, "A", 42.0, 40.0, 0.5, 0.1, 0.2, "PE"),
        (5, "A", 100.5, 100.0, 1.0, 0.05, 0.0, "CE"), (6, "A", 100.5, 100.0, 1.0, 0.05, 0.0, "PE"),
        (7, "A", 100.0, 0.0, 0.01, 0.065, 0.3, "PE"), (8, "A", None, 100.0, 0.01, 0.065, 0.3, "CE"),
        (9, "A", 100.0, 90.0, 0.01, 0.065, 0.3, "ce"), (10, "A", 100.0, 110.0, 0.0, 0.065, 0.3, None),
    ]
    got = {r.spec_id: r for r in opt.price_options(spark.createDataFrame(rows, SPECS)).collect()}
    assert got[1].premium == pytest.approx(10.450584, abs=1e-6)
    assert got[2].premium == pytest.approx(5.573526, abs=1e-6)
    assert got[3].premium == pytest.approx(4.759422, abs=1e-6)
    assert got[4].premium == 2.0
    assert got[5].premium == pytest.approx(0.5) and got[6].premium == 0.0
    assert got[7].premium is None and got[8].premium is None
    assert got[9].is_call is False and got[10].is_call is False
    assert got[10].premium == 10.0


def test_put_call_parity_before_floor(spark):
    S, K, t, r, v = 105.0, 100.0, 0.25, 0.03, 0.4
    df = spark.createDataFrame([(1,)], "k int")
    call = opt.premium(F.lit(S), F.lit(K), F.lit(t), F.lit(r), F.lit(v), F.lit(True), floor=-1e9)
    put = opt.premium(F.lit(S), F.lit(K), F.lit(t), F.lit(r), F.lit(v), F.lit(False), floor=-1e9)
    row = df.select(call.alias("c"), put.alias("p")).first()
    assert row.c - row.p == pytest.approx(S - K * math.exp(-r * t), abs=1e-10)


# The five signals of a saved payload: (entry, lot, lots, qty, capital, gross, fees, net).
GOLDEN_PLANS = [
    (2.0, 550, 20, 11000, 22000.0, 2200.0, 103.31, 2096.69),
    (2.0, 250, 43, 10750, 21500.0, 2150.0, 102.04, 2047.96),
    (8.74114, 1500, 2, 3000, 26223.42, 2622.34, 114.08, 2508.26),
    (2.0, 700, 16, 11200, 22400.0, 2240.0, 104.33, 2135.67),
    (2.0, 1600, 7, 11200, 22400.0, 2240.0, 104.33, 2135.67),
]


def test_golden_plans_and_edge_sizes(spark):
    rows = [(i, "A", e, lot, None, 2000.0, 0.10) for i, (e, lot, *_rest) in enumerate(GOLDEN_PLANS)]
    rows += [(10, "A", 2.0, 25, None, 2000.0, 0.10), (11, "A", 2.0, 15, None, 2000.0, 0.10),
             (12, "A", 0.0, 25, None, 2000.0, 0.10), (13, "A", None, 25, None, 2000.0, 0.10),
             (14, "A", 5.0, 100, None, 2000.0, 0.002), (15, "A", 0.0, 25, None, -100.0, 0.10)]
    got = {r.request_id: r for r in opt.size_positions(spark.createDataFrame(rows, TRADES)).collect()}
    for i, (_e, _lot, lots, qty, cap, gross, fees, net) in enumerate(GOLDEN_PLANS):
        r = got[i]
        assert (r.required_lots, r.required_qty) == (lots, qty)
        assert (r.capital_required, r.gross_profit, r.total_taxes_fees, r.net_profit) == pytest.approx(
            (cap, gross, fees, net), abs=0.0100001)
    assert got[10].required_lots == 421
    assert not got[11].has_plan and not got[12].has_plan and not got[13].has_plan and not got[14].has_plan
    assert got[15].required_lots == 1


def test_lot_before_answer_misses_target(spark):
    rows = [(i, "A", 0.5 + 0.37 * i, 25 + 10 * (i % 7), None, 2000.0, 0.10) for i in range(200)]
    sized = opt.size_positions(spark.createDataFrame(rows, TRADES)).where("has_plan")
    check = sized.select("request_id", (F.col("required_lots") - 1).alias("lots"))
    trades = spark.createDataFrame(rows, TRADES).drop("lots").join(check, "request_id")
    costs = opt.transaction_costs(trades.where("lots >= 1"))
    assert costs.where(F.col("net_profit") >= 2000.0).count() == 0


def test_exit_levels_examples(spark):
    rows = [(1, "A", 8.74114, 1500, 2, 2000.0, 0.10), (2, "A", 2.0, 25, 1, 2000.0, 0.10)]
    got = {r.request_id: r for r in opt.exit_levels(spark.createDataFrame(rows, TRADES)).collect()}
    assert (got[1].option_entry, got[1].option_target, got[1].option_stop) == (8.7, 9.6, 7.4)
    assert (got[2].option_entry, got[2].option_target, got[2].option_stop) == (2.0, 2.2, 1.7)


def test_strikes(spark):
    df = spark.createDataFrame([(725.0,), (735.0,), (1025.0,), (2050.0,), (3.0,)], "spot double")
    got = [r.k for r in df.select(opt.atm_strike("spot", opt.strike_step("spot")).alias("k")).collect()]
    assert got == [720, 740, 1000, 2000, 0]


def test_noise_band_direction_and_veto(spark):
    df = spark.createDataFrame([(1, 1, "A", 0.46, 1), (2, 1, "A", 0.50, 0), (3, 1, "A", 0.54, -1),
                                (4, 1, "A", 0.60, 0), (5, 1, "A", 0.70, 1), (6, 1, "A", None, 0),
                                (7, 1, "A", 0.30, None)],
                               "score_id long, run_id long, symbol string, prob_up double, trend_alignment int")
    dc = {r.score_id: r for r in gates.direction_confidence(gates.noise_band_filter(df)).collect()}
    assert set(dc) == {1, 3, 4, 5, 7}
    assert dc[1].direction == "BEARISH" and dc[1].confidence == pytest.approx(0.54)
    assert dc[3].direction == "BULLISH" and dc[3].confidence == 0.54
    kept = {r.score_id for r in gates.trend_veto(df).collect()}
    assert kept == {4, 5}


def test_odd_inputs_do_not_fail_and_give_no_plan(spark):
    # Made-up rows for the test: a zero strike step, negative and zero premiums, a null lot size.
    df = spark.createDataFrame([(0.0,), (-1.0,)], "step double")
    got = df.select(opt.atm_strike(F.lit(735.0), "step").alias("k")).collect()
    assert [r.k for r in got] == [None, 735]
    rows = [(1, "A", -3.0, 25, None, 2000.0, 0.10), (2, "A", 0.0, 25, None, -100.0, 0.10),
            (3, "A", 2.0, None, None, 2000.0, 0.10), (4, "A", 2.0, 25, None, 2000.0, None)]
    sized = {r.request_id: r for r in opt.size_positions(spark.createDataFrame(rows, TRADES)).collect()}
    assert not sized[1].has_plan and not sized[3].has_plan and not sized[4].has_plan
    assert sized[2].required_lots == 1 and sized[2].net_profit == pytest.approx(-47.2)
    specs = [(1, "A", 100.0, 100.0, 0.0, 0.065, None, "CE"), (2, "A", 100.0, 90.0, 0.0, 0.065, 0.2, "CE"),
             (3, "A", 0.0, 90.0, 0.01, 0.065, 0.2, "PE")]
    priced = {r.spec_id: r.premium for r in opt.price_options(spark.createDataFrame(specs, SPECS)).collect()}
    assert priced[1] is None and priced[2] == 10.0 and priced[3] is None


def test_pricing_many_rows_is_short_enough_for_machine_code(spark, capsys):
    # Java interprets methods of more than 8000 bytes instead of compiling them.
    rows = spark.range(3).selectExpr("id", "100.0D + id AS spot", "0.2D AS v", "id % 2 = 0 AS call", "0.01D * id AS t")
    opt.with_premium(rows, "premium", "spot", F.lit(100), "t", F.lit(0.065), "v", "call").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000

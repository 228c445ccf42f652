"""The account of past signals against a walk through every moment, and hand-worked trades."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from quantlane.functions.timeutil import to_exchange_time
from quantlane.plans import backtest, jobs


def account(trades):
    """Per date: counts, profit, total, drawdown and capital, from trades (opened, closed, outcome, profit, capital)."""
    days = {}
    for day in sorted({t.date() for trade in trades for t in trade[:2]}):
        midnight = datetime.combine(day, datetime.min.time())
        moments = {midnight} | {t for trade in trades for t in trade[:2] if t.date() == day}
        ends = sorted({t[1] for t in trades})

        def profit(at):
            return sum(t[3] for t in trades if t[1] <= at)

        drawdown = max(max([0.0, *(profit(e) for e in ends if e <= m)]) - profit(m) for m in moments)
        capital = max(sum(t[4] for t in trades if t[0] <= m < t[1]) for m in moments)
        ended = [t for t in trades if t[1].date() == day]
        days[day] = (sum(t[0].date() == day for t in trades), *(sum(t[2] == k for t in ended) for k in ("target", "stop", "open")),
                     sum(t[3] for t in ended), profit(max(moments)), drawdown, capital)
    return days


def assert_same(rows, wanted):
    assert {r["trade_date"] for r in rows} == wanted.keys()
    for r in rows:
        for got, value in zip(r[1:], wanted[r["trade_date"]], strict=True):
            assert math.isclose(got, value, rel_tol=1e-9, abs_tol=1e-5), (r, wanted[r["trade_date"]])


def test_account_equals_a_walk_through_every_moment(spark, small_dir):
    signals = {r["score_id"]: r for r in jobs.past_signals(spark, small_dir).withColumn(
        "opened", to_exchange_time("run_ts")).collect()}
    free, trades = {}, []
    ended = [r for r in jobs.signal_outcomes(spark, small_dir).collect() if r["outcome"] != "no_bars"]
    for r in sorted(ended, key=lambda r: (signals[r["score_id"]]["opened"], r["score_id"])):
        s = signals[r["score_id"]]
        if free.get(r["symbol"], datetime.min) <= s["opened"]:
            free[r["symbol"]] = r["exit_ts"] + timedelta(minutes=5)
            trades.append((s["opened"], free[r["symbol"]], r["outcome"], r["net_profit"], s["premium"] * s["required_qty"]))
    assert 5 < len(trades) < len(ended)
    assert_same(jobs.trading_backtest(spark, small_dir).collect(), account(trades))


def test_overnight_loss_and_capital_count_on_the_next_date(spark):
    day = datetime(2026, 1, 5)
    trades = [(1, "A", day.replace(hour=10), day.replace(hour=11), "target", 500.0, 1000.0),
              (2, "B", day.replace(hour=10), day.replace(hour=15), "stop", -800.0, 2000.0),
              (3, "A", day.replace(hour=11), datetime(2026, 1, 6, 10), "open", 100.0, 4000.0),
              (4, "C", datetime(2026, 1, 6), datetime(2026, 1, 7), "target", 900.0, 1.0)]
    table = spark.createDataFrame(trades, backtest.TRADE_COLUMNS)
    rows = sorted(backtest.account_by_date(table).collect())
    assert [tuple(r) for r in rows] == [
        (date(2026, 1, 5), 3, 1, 1, 0, -300.0, -300.0, 800.0, 6000.0),
        (date(2026, 1, 6), 1, 0, 0, 1, 100.0, -200.0, 800.0, 4001.0),
        (date(2026, 1, 7), 0, 1, 0, 0, 900.0, 700.0, 0.0, 0.0)]
    assert backtest.account_by_date(table.limit(0)).count() == 0

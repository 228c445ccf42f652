"""Indicators on hand-built series: worked examples, edge cases and pandas agreement."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import bars_df, index_df, session_times
from quantlane.operators import indicators as ind
from quantlane.operators.asof import asof_backward
from quantlane.operators.smoothing import ewm, ewm_grouped, with_smoothed_indicators
from quantlane.plans import features as feat


def _by_ts(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("symbol", "ts").collect()]


def test_true_range_example(spark):
    df = bars_df(spark, "A", [10.0, 13.5], highs=[11.0, 14.0], lows=[9.0, 13.0])
    assert [r[0] for r in _by_ts(ind.with_true_range(df), "true_range")] == [2.0, 4.0]


def test_ewm_example_and_identity(spark):
    df = bars_df(spark, "A", [1.0, 2.0, 4.0])
    out = ewm(df, {"e": (F.col("close"), 0.5), "same": (F.col("close"), 1.0)})
    got = _by_ts(out, "e", "same")
    assert [g[0] for g in got] == [1.0, 1.5, 2.75]
    assert [g[1] for g in got] == [1.0, 2.0, 4.0]


def test_ewm_matches_pandas_across_blocks(spark):
    rng = random.Random(7)
    closes = [100.0]
    for _ in range(1199):
        closes.append(closes[-1] * math.exp(rng.gauss(0, 0.003)))
    a = bars_df(spark, "A", closes)
    b = bars_df(spark, "B", closes[:50])
    df = a.unionByName(b)
    rates = {"s14": 1 / 14, "s12": 2 / 13, "s75": 2 / 76, "fast": 0.9}
    out = ewm(df, {k: (F.col("close"), v) for k, v in rates.items()}, block=64).toPandas()
    for sym, series in (("A", closes), ("B", closes[:50])):
        got = out[out.symbol == sym].sort_values("ts")
        for k, a_ in rates.items():
            want = pd.Series(series).ewm(alpha=a_, adjust=False).mean().to_numpy()
            np.testing.assert_allclose(got[k].to_numpy(), want, rtol=1e-11)


def test_ewm_grouped_cross_check(spark):
    closes = [10.0, 11.0, 10.5, 12.0, 11.5, 13.0]
    df = bars_df(spark, "A", closes)
    grouped = ewm_grouped(df, {"e": ("close", 0.3)}).toPandas().sort_values("ts")
    native = ewm(df, {"e": (F.col("close"), 0.3)}).toPandas().sort_values("ts")
    np.testing.assert_allclose(grouped["e"].to_numpy(), native["e"].to_numpy(), rtol=1e-12)


def test_constant_series_gives_flat_trend_zero_rsi_zero_label(spark):
    df = bars_df(spark, "A", [50.0] * 400)
    out = ind.with_trend_alignment(with_smoothed_indicators(ind.with_true_range(df)))
    out = ind.with_direction_label(ind.with_forward_return(out))
    rows = out.select("rsi_14", "trend_alignment", "target", "ema_fast", "ema_slow").collect()
    assert all(r.rsi_14 == 0.0 for r in rows)
    assert all(r.trend_alignment == 0 for r in rows)
    assert all(r.target == 0 for r in rows)
    assert all(r.ema_fast == 50.0 and r.ema_slow == 50.0 for r in rows)


def test_obv_example(spark):
    df = bars_df(spark, "A", [10.0, 11.0, 11.0, 9.0], volumes=[100, 200, 300, 400])
    assert [r[0] for r in _by_ts(ind.with_obv(df), "obv")] == [0.0, 200.0, 200.0, -200.0]


def test_session_vwap_resets_each_day(spark):
    t0 = datetime(2026, 3, 2, 9, 15)
    times = [t0, t0 + timedelta(minutes=5), t0 + timedelta(days=1)]
    df = bars_df(spark, "A", [10.0, 20.0, 30.0], volumes=[100, 300, 50], times=times)
    got = [r[0] for r in _by_ts(ind.with_session_vwap(df), "vwap")]
    assert all(abs(g - w) < 1e-8 for g, w in zip(got, [10.0, 17.5, 30.0]))


def test_dist_to_vwap_null_before_volume(spark):
    df = bars_df(spark, "A", [10.0, 11.0], volumes=[0, 10])
    got = [r[0] for r in _by_ts(ind.with_dist_to_vwap(ind.with_session_vwap(df)), "dist_to_vwap")]
    assert got[0] is None and got[1] is not None


def test_asof_example_with_gap(spark):
    t = datetime(2026, 3, 2, 9, 15)
    bars = bars_df(spark, "A", [1.0, 1.0, 1.0, 1.0],
                   times=[t, t + timedelta(minutes=5), t + timedelta(minutes=10), t + timedelta(days=3)])
    index = index_df(spark, [(t + timedelta(minutes=5), 14.0), (t + timedelta(minutes=15), 15.0)])
    got = [r[0] for r in _by_ts(asof_backward(bars, index, ["vix_close"], bucket_minutes=60), "vix_close")]
    assert got == [None, 14.0, 14.0, 15.0]


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    t0 = datetime(2026, 3, 2)
    idx_times = sorted({t0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 10)) for _ in range(300)})
    idx = [(t, float(i)) for i, t in enumerate(idx_times)]
    bar_times = sorted({t0 + timedelta(minutes=rng.randrange(-100, 60 * 24 * 12)) for _ in range(500)})
    bars = bars_df(spark, "A", [1.0] * len(bar_times), times=bar_times)
    got = dict(_by_ts(asof_backward(bars, index_df(spark, idx), ["vix_close"], bucket_minutes=30), "ts", "vix_close"))
    for bt in bar_times:
        earlier = [v for t, v in idx if t <= bt]
        assert got[bt] == (earlier[-1] if earlier else None)


def test_feature_table_drops_22_rows_and_zero_volume_series(spark):
    rng = random.Random(11)
    closes = [100.0 + rng.uniform(-1, 1) for _ in range(100)]
    times = session_times(100)
    bars = bars_df(spark, "A", closes, volumes=[10 + i for i in range(100)], times=times)
    flat = bars_df(spark, "Z", closes, volumes=[0] * 100, times=times)
    index = index_df(spark, [(times[0] - timedelta(hours=1), 13.0)])
    out = feat.build_features(bars.unionByName(flat), index)
    counts = {r.symbol: r["count"] for r in out.groupBy("symbol").count().collect()}
    assert counts == {"A": 78}


def test_odd_rows_do_not_break_bars_ingest(spark, data_root):
    import os

    from quantlane.sources.bars import clean_bars
    from quantlane.sources.tables import read_table

    import pytest

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    clean = clean_bars(read_table(spark, odd, "bars"))
    rows = clean.groupBy("symbol", "ts").count().where("count > 1").count()
    assert rows == 0
    bad = clean.where(
        F.isnan("close") | (F.col("close") <= 0) | (F.col("high") < F.col("low")) | F.col("volume").isNull()
    ).count()
    assert bad == 0

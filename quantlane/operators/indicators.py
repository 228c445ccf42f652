"""Per-symbol bar indicators as window expressions.

Lags and windows count rows, not time: each symbol's bars are ordered by
time and the previous row may lie in an earlier session. Only the VWAP
resets, per calendar session date.

Running sums can go on from stored values: ``resume`` then tells the first row
of each symbol, which already holds its results from an earlier run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config


def step(x: Column, total: str, resume: Column | None) -> Column:
    """What a row adds to a running sum: ``x``, or all of ``total`` where the row already holds it."""
    return x if resume is None else F.when(resume, F.col(total)).otherwise(x)


def series_window(order_by: tuple[str, ...] = ("ts",)):
    return Window.partitionBy("symbol").orderBy(*order_by)


def running(order_by: tuple[str, ...] = ("ts",)):
    return series_window(order_by).rowsBetween(Window.unboundedPreceding, 0)


def with_log_return(df: DataFrame, order_by=("ts",)) -> DataFrame:
    """``ln(close / previous close)``; null on a symbol's first row."""
    prev = F.lag("close").over(series_window(order_by))
    return df.withColumn("log_return", F.log(F.try_divide(F.col("close"), prev)))


def with_vol_index_features(df: DataFrame, order_by=("ts",)) -> DataFrame:
    """``vix_level`` and its change from the symbol's previous row (after the as-of join)."""
    prev = F.lag("vix_close").over(series_window(order_by))
    return df.withColumn("vix_level", F.col("vix_close")) \
             .withColumn("vix_change", F.try_divide(F.col("vix_close"), prev) - 1.0)


def with_true_range(df: DataFrame, order_by=("ts",)) -> DataFrame:
    """Largest of high - low and the distances of high and low from the previous close."""
    prev = F.lag("close").over(series_window(order_by))
    tr = F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev),
        F.abs(F.col("low") - prev),
    )
    return df.withColumn("true_range", tr)


def with_rolling_stats(df: DataFrame, n: int = config.ROLLING_WINDOW, order_by=("ts",)) -> DataFrame:
    """Mean and sample deviation of the last ``n`` closes; null until ``n`` rows exist."""
    frame = series_window(order_by).rowsBetween(-(n - 1), 0)
    full = F.count("close").over(frame) == n
    return df.withColumn("bb_mid", F.when(full, F.avg("close").over(frame))) \
             .withColumn("bb_std", F.when(full, F.stddev_samp("close").over(frame)))


def with_squeeze_factor(df: DataFrame) -> DataFrame:
    """Rolling deviation relative to the rolling mean: ``bb_std / (bb_mid + 1e-8)``."""
    return df.withColumn("squeeze_factor", F.col("bb_std") / (F.col("bb_mid") + config.EPSILON))


def with_obv(df: DataFrame, order_by=("ts",), resume: Column | None = None) -> DataFrame:
    """On-balance volume: running sum of ``sign(close change) * volume``, from 0."""
    w = series_window(order_by)
    sign = F.coalesce(F.signum(F.col("close") - F.lag("close").over(w)), F.lit(0.0))
    return df.withColumn("obv", F.sum(step(sign * F.col("volume"), "obv", resume)).over(running(order_by)))


def with_obv_slope(df: DataFrame, lag: int = config.OBV_SLOPE_LAG, order_by=("ts",)) -> DataFrame:
    """OBV minus OBV ``lag`` rows earlier (not divided by ``lag``)."""
    return df.withColumn("obv_slope", F.col("obv") - F.lag("obv", lag).over(series_window(order_by)))


def with_session_vwap(df: DataFrame, resume: Column | None = None) -> DataFrame:
    """Running ``sum(close * volume) / (sum(volume) + 1e-8)`` per symbol and session date.

    The window is ordered by ``(session_date, ts)`` inside each symbol-and-date
    partition; with the symbol windows also ordered by ``(session_date, ts)``
    the two share one sort. Both sums stay as ``session_value`` and ``session_volume``.
    """
    day = Window.partitionBy("symbol", "session_date").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({
        "session_value": F.sum(step(F.col("close") * F.col("volume"), "session_value", resume)).over(day),
        "session_volume": F.sum(step(F.col("volume"), "session_volume", resume)).over(day)})
    return df.withColumn("vwap", F.col("session_value") / (F.col("session_volume") + config.EPSILON))


def with_dist_to_vwap(df: DataFrame) -> DataFrame:
    """``(close - vwap) / vwap``; null while the session has no traded volume (vwap 0)."""
    return df.withColumn(
        "dist_to_vwap",
        F.when(F.col("vwap") != 0, (F.col("close") - F.col("vwap")) / F.col("vwap")),
    )


def with_trend_alignment(df: DataFrame) -> DataFrame:
    """+1 if close > fast > slow, -1 if close < fast < slow, else 0 (strict comparisons)."""
    c, f, s = F.col("close"), F.col("ema_fast"), F.col("ema_slow")
    trend = F.when((c > f) & (f > s), 1).when((c < f) & (f < s), -1).otherwise(0)
    return df.withColumn("trend_alignment", trend.cast("int"))


def with_forward_return(df: DataFrame, bars: int = config.FORWARD_BARS, order_by=("ts",)) -> DataFrame:
    """``ln(close ``bars`` rows ahead / close)``; null on the last ``bars`` rows."""
    ahead = F.lead("close", bars).over(series_window(order_by))
    return df.withColumn("forward_return", F.log(F.try_divide(ahead, F.col("close"))))


def with_direction_label(df: DataFrame) -> DataFrame:
    """1 when the forward return is positive; zero or missing gives 0."""
    return df.withColumn("target", F.when(F.col("forward_return") > 0, 1).otherwise(0).cast("int"))

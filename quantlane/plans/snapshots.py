"""Latest-state reports: distance from session VWAP with the index value at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.operators import indicators as ind
from quantlane.operators.asof import asof_backward


def vwap_distance_snapshot(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Per symbol, its latest bar with a defined distance from session VWAP, and the index then.

    ``bars`` needs ``symbol, ts, session_date, close, volume``. The latest
    usable bar is picked first, so the as-of join touches one row per symbol.
    """
    df = ind.with_dist_to_vwap(ind.with_session_vwap(bars.select("symbol", "ts", "session_date", "close", "volume")))
    row = F.struct("ts", "close", "vwap", "dist_to_vwap")
    latest = (
        df.where(F.col("dist_to_vwap").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by(row, F.col("ts")).alias("r"))
        .select("symbol", "r.*")
    )
    return asof_backward(latest, index, ["vix_close"]).select(
        "symbol", "ts", "close", "vwap", "dist_to_vwap", "vix_close"
    )


def tick_bars(ticks: DataFrame, market_hours_only: bool) -> DataFrame:
    """Five-minute bars from prints, as clean bars (``session_date`` = date of the window start).

    With ``market_hours_only`` only prints made between the session open and
    close (both inclusive) are used, and only windows starting in that span
    are kept, so a print after the close never reaches the closing window.
    """
    from quantlane.functions.timeutil import within_hours
    from quantlane.operators.resample import bars_resample
    from quantlane.sources.ticks import market_hours_filter

    if market_hours_only:
        ticks = market_hours_filter(ticks)
    bars = bars_resample(ticks)
    if market_hours_only:
        bars = bars.where(within_hours(F.col("ts")))
    from quantlane.session import cpu_partitions, size_partitions

    bars = bars.repartition(max(cpu_partitions(bars.sparkSession), size_partitions(ticks)), "symbol")
    return bars.withColumn("session_date", F.col("ts").cast("date"))


TICK_FEATURE_COLUMNS = (
    "symbol", "ts", "close", "volume", "vix_close", "log_return", "atr_14", "rsi_14", "squeeze_factor",
    "obv_slope", "vwap", "dist_to_vwap", "ema_fast", "ema_slow", "trend_alignment", "forward_return", "target",
)


def tick_features(ticks: DataFrame, index: DataFrame) -> DataFrame:
    """The full feature table computed on market-hours bars built from trade prints."""
    from quantlane.plans.features import build_features

    return build_features(tick_bars(ticks, True), index).select(*TICK_FEATURE_COLUMNS)


def tick_vwap_snapshot(ticks: DataFrame, index: DataFrame) -> DataFrame:
    """Latest usable close of tick-built bars (all hours) against session VWAP, with the index then."""
    return vwap_distance_snapshot(tick_bars(ticks, False), index)

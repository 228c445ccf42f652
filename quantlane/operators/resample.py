"""Fixed-interval OHLCV bars from trade prints.

Prints are hash-partitioned once by ``(symbol, window start)``. Both the
copy removal (by ``tick_id``) and the bar aggregation then run inside those
partitions with no further shuffle, and a heavily traded symbol is spread
over as many partitions as it has windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import floor_time, to_exchange_time
from quantlane.session import size_partitions
from quantlane.sources.ticks import print_reject_reason


def tag_windows(ticks: DataFrame, minutes: int = config.BAR_MINUTES, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Prints with their exchange wall-clock time ``local_ts`` and window start ``ts``."""
    local = to_exchange_time("ts", zone)
    return ticks.select(
        "tick_id", "symbol",
        floor_time(local, minutes).alias("ts"),
        local.alias("local_ts"),
        "price", "size",
        *[c for c in ticks.columns if c not in ("tick_id", "symbol", "ts", "price", "size")],
    )


def aggregate_bars(prints: DataFrame, open_order, close_order, with_count: bool = True) -> DataFrame:
    """OHLCV per ``(symbol, ts)`` from window-tagged prints.

    open is the price of the print first by ``open_order`` and close the one
    last by ``close_order`` (orderings are struct columns, so ties can be
    broken by further fields); high and low are the extremes and volume the
    sum of sizes.
    """
    aggs = [
        F.min_by("price", open_order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", close_order).alias("close"),
        F.sum("size").cast("long").alias("volume"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).cast("long").alias("n_ticks"))
    return prints.groupBy("symbol", "ts").agg(*aggs)


def bars_from_prints(tagged: DataFrame, partitions: int | None = None) -> DataFrame:
    """OHLCV bars from window-tagged valid prints; repeated tick ids count once.

    open is the earliest print (ties: smallest tick_id), close the latest
    (ties: largest tick_id). ``partitions`` is the number of tasks, by default that of any shuffle.
    """
    clustered = tagged.repartition(*([partitions] if partitions else []), "symbol", "ts")
    unique = clustered.groupBy("symbol", "ts", "tick_id").agg(
        F.first("local_ts").alias("local_ts"), F.first("price").alias("price"), F.first("size").alias("size"),
    )
    order = F.struct("local_ts", "tick_id")
    return aggregate_bars(unique, order, order)


def bars_resample(ticks: DataFrame, minutes: int = config.BAR_MINUTES, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """symbol, ts (window start, wall clock), open, high, low, close, volume, n_ticks."""
    valid = ticks.where(print_reject_reason().isNull())
    return bars_from_prints(tag_windows(valid, minutes, zone), size_partitions(ticks))

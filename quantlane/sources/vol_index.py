"""The market volatility index series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.numeric import is_finite
from quantlane.functions.timeutil import to_exchange_time


def vol_index_scan(index_bars: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """One row per stamp: exchange wall-clock ``ts`` and ``vix_close``.

    Rows whose close is missing, not finite or not positive are dropped;
    repeated stamps keep the largest close. Off-grid stamps are kept.
    """
    return (
        index_bars.where(is_finite("close") & (F.col("close") > 0))
        .select(to_exchange_time("ts", zone).alias("ts"), F.col("close"))
        .groupBy("ts")
        .agg(F.max("close").alias("vix_close"))
    )

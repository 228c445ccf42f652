"""Trade prints: validity, market hours and late arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import floor_time, to_exchange_time, to_instant, within_hours
from quantlane.session import size_partitions


def print_reject_reason() -> Column:
    """Why a print cannot enter a bar, or null when it can."""
    price, size = F.col("price"), F.col("size")
    return (
        F.when(price.isNull() | F.isnan(price), F.lit("missing_price"))
        .when(price <= 0, F.lit("non_positive_price"))
        .when(size.isNull(), F.lit("missing_size"))
        .when(size < 0, F.lit("negative_size"))
    )


def market_hours_filter(ticks: DataFrame, zone: str = config.EXCHANGE_ZONE,
                        start: str = config.SESSION_OPEN, end: str = config.SESSION_CLOSE) -> DataFrame:
    """Prints whose exchange time of day lies in [start, end]; rows are returned unchanged."""
    return ticks.where(within_hours(to_exchange_time("ts", zone), start, end))


def invalid_prints(ticks: DataFrame) -> DataFrame:
    """Prints set aside with the reason they cannot enter a bar."""
    return ticks.withColumn("reject_reason", print_reject_reason()).where(F.col("reject_reason").isNotNull())


def is_late(minutes: int = config.BAR_MINUTES, lateness_minutes: int = config.TICK_LATENESS_MINUTES,
            zone: str = config.EXCHANGE_ZONE) -> Column:
    """Whether a raw print arrived more than ``lateness_minutes`` after its ``minutes``-wide bar window closed."""
    window = floor_time(to_exchange_time("ts", zone), minutes)
    return F.col("received_at") > to_instant(window + F.expr(f"INTERVAL {minutes + lateness_minutes} MINUTES"), zone)


def arrival_report(ticks: DataFrame, minutes: int = config.BAR_MINUTES,
                   lateness_minutes: int = config.TICK_LATENESS_MINUTES,
                   zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Per symbol and session date: prints, late prints, late share and arrival-delay percentiles.

    A print is late when it arrives more than ``lateness_minutes`` after its
    ``minutes``-wide bar window closes. Repeated tick ids count once: copies
    are whole-row copies, so they share symbol and session and are removed
    inside the single shuffle on ``(symbol, session_date)``, which also
    spreads a heavily traded symbol over its sessions. ``ticks`` is a stored table;
    the larger it is, the more tasks share it.
    """
    local = to_exchange_time("ts", zone)
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    rows = ticks.select(
        "symbol", "tick_id",
        local.cast("date").alias("session_date"),
        is_late(minutes, lateness_minutes, zone).alias("late"),
        delay.alias("delay_s"),
    ).repartition(size_partitions(ticks), "symbol", "session_date").dropDuplicates(["symbol", "session_date", "tick_id"])
    return rows.groupBy("symbol", "session_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_prints"),
        F.count(F.when(F.col("late"), F.lit(1))).cast("long").alias("n_late"),
        F.percentile_approx("delay_s", 0.5).alias("delay_p50_s"),
        F.percentile_approx("delay_s", 0.99).alias("delay_p99_s"),
        F.max("delay_s").alias("delay_max_s"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_prints"))

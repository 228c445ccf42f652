"""Backward as-of join against a single time series with no key but time.

Each left row takes the values of the right row with the greatest time at
or before its own; an exact match counts and there is no tolerance.

Plan: the right series is turned into half-open validity intervals
``[t_i, t_{i+1})``. Each interval is exploded into the fixed-width time
buckets it overlaps, so a left row only meets the few intervals of its own
bucket (an equi-join on the bucket plus a range check) instead of the whole
series. The last interval is open-ended and is handled by a second join
against that single row. Both joins keep the left side where it is: the
interval table is broadcast when its row count is below a checked bound,
otherwise both sides are shuffled on the bucket.

The right series is ordered once, globally, to find each row's successor.
It must be unique on time. This suits a market-wide series such as a
volatility index, whose size is bounded by calendar time, not data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import floor_time


def asof_backward(left: DataFrame, right: DataFrame, value_cols: list[str] | tuple[str, ...],
                  left_ts: str = "ts", right_ts: str = "ts", bucket_minutes: int = 60,
                  max_broadcast_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """``left`` plus ``value_cols`` from the last ``right`` row at or before ``left_ts``.

    Both time columns must be of the same type (TIMESTAMP_NTZ for exchange
    wall-clock times). Left rows before the first right row get nulls.
    """
    values = list(value_cols)
    r = right.select(F.col(right_ts).alias("_rts"), *values)
    ordered = r.withColumn("_rnext", F.lead("_rts").over(Window.orderBy("_rts")))

    closed = ordered.where(F.col("_rnext").isNotNull()).select(
        F.explode(
            F.sequence(
                floor_time("_rts", bucket_minutes),
                floor_time(F.col("_rnext") - F.expr("INTERVAL 1 MICROSECOND"), bucket_minutes),
                F.expr(f"INTERVAL {bucket_minutes} MINUTES"),
            )
        ).alias("_rb"),
        "_rts", "_rnext",
        *[F.col(v).alias(f"_c_{v}") for v in values],
    )
    tail = ordered.where(F.col("_rnext").isNull()).select(
        F.col("_rts").alias("_tts"), *[F.col(v).alias(f"_t_{v}") for v in values]
    )

    if closed.count() <= max_broadcast_rows:
        closed = F.broadcast(closed)

    lt = F.col(left_ts)
    joined = left.withColumn("_lb", floor_time(lt, bucket_minutes)).join(
        closed,
        (F.col("_lb") == F.col("_rb")) & (lt >= F.col("_rts")) & (lt < F.col("_rnext")),
        "left",
    )
    # The tail is at most one row, so this is a scan of the left side.
    joined = joined.join(F.broadcast(tail), lt >= F.col("_tts"), "left")
    out = joined.select(
        *[left[c] for c in left.columns],
        *[F.coalesce(F.col(f"_c_{v}"), F.col(f"_t_{v}")).alias(v) for v in values],
    )
    return out

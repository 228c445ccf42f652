"""Reports on the bars themselves: unusual volume, and differences from the project's own trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import time_of_day


def relative_volume(bars: DataFrame, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """symbol, ts, volume, n_earlier, usual_volume, relative_volume of every clean bar.

    The usual volume is the mean over the symbol's bars at the same time of day in
    the ``days`` calendar days before the bar's session; ``n_earlier`` counts them.
    Bars without volume count, missing ones do not. The window ends the day before, so
    a bar never depends on its own session or on later ones. A symbol's rows spread over
    its times of day.
    """
    day = F.unix_date("session_date")
    earlier = Window.partitionBy("symbol", "_time").orderBy("_day").rangeBetween(-days, -1)
    usual = F.avg("volume").over(earlier)
    rows = bars.withColumns({"_time": time_of_day("ts"), "_day": day})
    rows = rows.select("symbol", "ts", "volume", F.count("volume").over(earlier).alias("n_earlier"),
                       usual.alias("usual_volume"))
    return rows.withColumn("relative_volume", F.when(
        F.col("usual_volume") != 0, F.col("volume") / F.col("usual_volume")))


def match_with_prints(bars: DataFrame, print_bars: DataFrame) -> DataFrame:
    """Vendor bars beside the bars made from trade prints, one row per symbol and time in either.

    Columns: symbol, ts, session_date and every value of each source as a struct,
    ``vendor`` and ``prints``, null where that source has no bar.
    """
    values = ("open", "high", "low", "close", "volume")
    vendor = bars.select("symbol", "ts", F.struct(*values).alias("vendor"))
    prints = print_bars.select("symbol", "ts", F.struct(*values).alias("prints"))
    return vendor.join(prints, ["symbol", "ts"], "full").withColumn("session_date", F.col("ts").cast("date"))


def wrong_bars(matched: DataFrame) -> DataFrame:
    """Matched bars whose range leaves out some prints, or whose volume is less than theirs."""
    return _judged(matched).where("outside_range OR volume_short")


def bars_vs_prints_report(matched: DataFrame) -> DataFrame:
    """Per symbol and session: bars in both sources or one only, and how the matched ones differ.

    Values are compared exactly. ``max_close_gap`` is the largest difference between
    the closes, relative to the prints' close; null without matched bars.
    """
    both = F.col("vendor").isNotNull() & F.col("prints").isNotNull()
    gap = F.abs(F.col("vendor.close") - F.col("prints.close")) / F.col("prints.close")
    return _judged(matched).groupBy("symbol", "session_date").agg(
        F.count_if(both).alias("n_matched"),
        F.count_if(F.col("prints").isNull()).alias("n_vendor_only"),
        F.count_if(F.col("vendor").isNull()).alias("n_prints_only"),
        F.count_if("outside_range").alias("n_outside_range"),
        F.count_if("volume_short").alias("n_volume_short"),
        F.max(F.when(both, gap)).alias("max_close_gap"),
    )


def _judged(matched: DataFrame) -> DataFrame:
    outside = (F.col("prints.high") > F.col("vendor.high")) | (F.col("prints.low") < F.col("vendor.low"))
    return matched.withColumns({
        "outside_range": F.coalesce(outside, F.lit(False)),
        "volume_short": F.coalesce(F.col("vendor.volume") < F.col("prints.volume"), F.lit(False))})

"""Past signals traded as one account, with at most one open trade per symbol."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import to_exchange_time

TRADE_COLUMNS = "score_id long, symbol string, opened timestamp_ntz, closed timestamp_ntz, outcome string, " \
                "net_profit double, capital double"


def taken_trades(signals: DataFrame, outcomes: DataFrame, bar_minutes: int = config.BAR_MINUTES,
                 zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """score_id, symbol, opened, closed, outcome, net_profit, capital of the signals that an account would trade.

    ``signals`` needs ``score_id, run_ts, premium, required_qty``, ``outcomes`` the columns of
    :func:`quantlane.plans.outcomes.signal_outcomes`. A trade is held from ``run_ts`` until the end of the bar
    that ends it, which is excluded. A signal is left out while an earlier trade of exactly its symbol is held, or
    if no bar followed it. A symbol has one signal per refresh at most, so its group is bounded by the time
    covered, not by the number of symbols.
    """
    def without_overlaps(found: pd.DataFrame) -> pd.DataFrame:
        """The first signal, then each time the next one after the open trade has closed."""
        found = found.sort_values(["opened", "score_id"], ignore_index=True)
        taken, i = [], 0
        while i < len(found):
            taken.append(i)
            i = found["opened"].searchsorted(found["closed"][i])
        return found.iloc[taken]

    ended = outcomes.where("outcome != 'no_bars'").select(
        "score_id", "symbol", (F.col("exit_ts") + F.expr(f"INTERVAL {bar_minutes} MINUTES")).alias("closed"),
        "outcome", "net_profit")
    held = signals.select("score_id", to_exchange_time("run_ts", zone).alias("opened"),
                          (F.col("premium") * F.col("required_qty")).alias("capital")).join(ended, "score_id")
    columns = [c.split()[0] for c in TRADE_COLUMNS.split(", ")]
    return held.select(*columns).groupBy("symbol").applyInPandas(without_overlaps, TRADE_COLUMNS)


def account_by_date(trades: DataFrame) -> DataFrame:
    """What the account did on each date on which a trade starts or ends.

    Columns: trade_date, n_started, n_target, n_stop, n_open, net_profit (of trades that end on the date),
    total_profit (at its end), max_drawdown (the furthest that profit lies below its highest value so far, which is
    at least 0, at any moment of the date) and peak_capital (the most that open trades tie up at any moment).
    """
    zero = F.lit(0.0)
    events = trades.select(F.explode(F.array(
        F.struct(F.col("opened").alias("moment"), F.lit("started").alias("event"), zero.alias("profit"),
                 F.col("capital").alias("capital")),
        F.struct(F.col("closed").alias("moment"), F.col("outcome").alias("event"), F.col("net_profit").alias("profit"),
                 (-F.col("capital")).alias("capital")))).alias("e")).select("e.*")
    kinds = ("started", "target", "stop", "open")
    # One row per moment: their number follows the calendar, so one task can put them in order.
    moments = events.groupBy("moment").agg(
        *[F.count_if(F.col("event") == k).alias(f"n_{k}") for k in kinds],
        F.sum("profit").alias("net_profit"), F.sum("capital").alias("change"))
    in_order = Window.orderBy("moment")
    moments = moments.withColumns({"profit": F.sum("net_profit").over(in_order), "capital": F.sum("change").over(in_order)})
    moments = moments.withColumn("drawdown", F.greatest(F.max("profit").over(in_order), zero) - F.col("profit"))
    day = F.col("moment").cast("date")

    def until_now(c: str):
        """The value at a moment or just before it, whichever is higher; at midnight the latter is of another date."""
        return F.greatest(c, F.when(F.col("moment") != day.cast("timestamp_ntz"), F.lag(c, 1, 0.0).over(in_order)))

    moments = moments.withColumns({"drawdown": until_now("drawdown"), "held": until_now("capital")})
    return moments.groupBy(day.alias("trade_date")).agg(
        *[F.sum(f"n_{k}").alias(f"n_{k}") for k in kinds],
        F.sum("net_profit").alias("net_profit"), F.max_by("profit", "moment").alias("total_profit"),
        F.max("drawdown").alias("max_drawdown"), F.max("held").alias("peak_capital"))

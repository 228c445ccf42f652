"""What became of past signals: how their options would have traded until expiry.

A signal only meets the bars of its own symbol on the few dates until its
option expires, so the work grows with the number of signals, not with a
symbol's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import to_exchange_time
from quantlane.operators.options import round_trip_costs, with_premium

#: A price this close to a level, relative to it, counts as having reached it.
LEVEL_TOLERANCE = 1e-9

_YEAR_SECONDS = 365 * 86400.0


def _seconds_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6


def signal_outcomes(signals: DataFrame, bars: DataFrame, *, move: float = config.TARGET_MOVE,
                    stop: float = config.STOP_FACTOR, days: int = 3, rate: float = config.RISK_FREE_RATE,
                    bar_minutes: int = config.BAR_MINUTES, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """score_id, run_id, symbol, outcome, exit_ts, exit_premium, net_profit of every signal.

    ``signals`` needs ``score_id, run_id, run_ts, symbol, strike, option_type,
    sigma, premium`` (the unrounded entry price) and ``required_qty``. Its option
    expires ``days`` after ``run_ts``. At the end of each clean bar that starts at or
    after ``run_ts`` and ends before expiry, the option is priced again from the
    bar's close. The first price at ``1 + move`` times the entry or above ends the
    trade as 'target', at ``stop`` times the entry or below as 'stop'; otherwise it ends
    at the last of these bars as 'open'. Without such bars the outcome is 'no_bars'.
    ``net_profit`` is after all charges.
    """
    length = F.expr(f"INTERVAL {bar_minutes} MINUTES")
    signals = signals.withColumn("opened", to_exchange_time("run_ts", zone)).withColumn(
        "expiry", F.col("opened") + F.expr(f"INTERVAL {days} DAYS"))
    watched = signals.select(
        "score_id", "symbol", "opened", "expiry", "strike", "sigma", "premium",
        (F.col("option_type") == "CE").alias("is_call"),
        F.explode(F.sequence(F.col("opened").cast("date"), F.col("expiry").cast("date"))).alias("session_date"),
    ).join(bars.select("symbol", "session_date", "ts", "close"), ["symbol", "session_date"]).where(
        (F.col("ts") >= F.col("opened")) & (F.col("ts") + length < F.col("expiry")))
    watched = watched.withColumn("ended", F.col("ts") + length)
    years = _seconds_between("ended", "expiry") / _YEAR_SECONDS
    priced = with_premium(watched, "price", "close", "strike", years, F.lit(rate), "sigma", "is_call")

    target = F.col("price") >= F.col("premium") * ((1.0 + move) * (1.0 - LEVEL_TOLERANCE))
    stopped = F.col("price") <= F.col("premium") * (stop * (1.0 + LEVEL_TOLERANCE))
    reached = priced.select("score_id", "ts", "price", target.alias("target"),
                            F.when(target | stopped, F.col("ts")).alias("hit"))
    # The parts of a trade on different dates are reduced before they meet.
    ends = reached.groupBy("score_id").agg(
        F.min("hit").alias("hit"), F.min_by("price", "hit").alias("hit_price"),
        F.min_by("target", "hit").alias("hit_target"),
        F.max("ts").alias("last"), F.max_by("price", "ts").alias("last_price"))
    traded = signals.join(ends, "score_id", "left").withColumns({
        "exit_ts": F.coalesce("hit", "last"),
        "exit_premium": F.when(F.col("hit").isNotNull(), F.col("hit_price")).otherwise(F.col("last_price"))})
    outcome = (F.when(F.col("last").isNull(), "no_bars").when(F.col("hit").isNull(), "open")
               .when(F.col("hit_target"), "target").otherwise("stop"))
    return traded.select(
        "score_id", "run_id", "symbol", outcome.alias("outcome"), "exit_ts", "exit_premium",
        round_trip_costs("premium", "exit_premium", "required_qty")["net_profit"].alias("net_profit"))


def score_calibration(scores: DataFrame, returns: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """How often price rose, per percentage point of predicted probability.

    Columns: prob_pct, n_scores, n_matched, mean_prob_up, up_share, mean_forward_return.
    ``returns`` holds ``symbol, ts, forward_return`` of clean bars. A score is
    matched by the bar of exactly its symbol and time, if that bar's return is
    known; the last three columns cover matched scores only. ``prob_pct`` rounds
    down, but a probability within 1e-9 below a whole percentage counts as that one, so
    0.57 (as a double slightly less) falls into 57. Scores without a probability are left out.
    """
    p = F.col("prob_up")
    binned = scores.where(p.isNotNull() & ~F.isnan(p)).select(
        "symbol", to_exchange_time("ts", zone).alias("ts"), "prob_up",
        F.floor(p * 100.0 + 1e-7).cast("int").alias("prob_pct"))
    known = returns.where(F.col("forward_return").isNotNull()).select("symbol", "ts", "forward_return")
    r = F.col("forward_return")
    return binned.join(known, ["symbol", "ts"], "left").groupBy("prob_pct").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count(r).alias("n_matched"),
        F.avg(F.when(r.isNotNull(), p)).alias("mean_prob_up"),
        F.avg(F.when(r.isNotNull(), (r > 0).cast("double"))).alias("up_share"),
        F.avg(r).alias("mean_forward_return"),
    )

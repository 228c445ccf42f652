"""Signal gates: noise band, direction and confidence, trend veto, and the status chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_noise_band(prob, low: float = config.NOISE_LOW, high: float = config.NOISE_HIGH) -> Column:
    """Strictly inside the band: both ends are outside it."""
    p = _col(prob)
    return (p > low) & (p < high)


def direction(prob, high: float = config.NOISE_HIGH) -> Column:
    """'BULLISH' at or above the upper band end, else 'BEARISH'."""
    return F.when(_col(prob) >= high, F.lit("BULLISH")).otherwise(F.lit("BEARISH"))


def confidence(prob, high: float = config.NOISE_HIGH) -> Column:
    """The probability of the chosen direction."""
    p = _col(prob)
    return F.when(p >= high, p).otherwise(F.lit(1.0) - p)


def vetoed(direction_col, trend) -> Column:
    """A bullish view against a falling trend, or a bearish one against a rising trend."""
    d, t = _col(direction_col), _col(trend)
    return ((d == "BULLISH") & (t == -1)) | ((d == "BEARISH") & (t == 1))


def noise_band_filter(scores: DataFrame, low: float = config.NOISE_LOW, high: float = config.NOISE_HIGH) -> DataFrame:
    """score_id, run_id, symbol, prob_up for scores outside the noise band (null scores dropped)."""
    p = F.col("prob_up")
    return scores.where(p.isNotNull() & ((p <= low) | (p >= high))) \
                 .select("score_id", "run_id", "symbol", "prob_up")


def direction_confidence(rows: DataFrame, high: float = config.NOISE_HIGH) -> DataFrame:
    """score_id, direction, confidence."""
    return rows.select("score_id", direction("prob_up", high).alias("direction"),
                       confidence("prob_up", high).alias("confidence"))


def trend_veto(scores: DataFrame, low: float = config.NOISE_LOW, high: float = config.NOISE_HIGH) -> DataFrame:
    """Scores past the noise band whose direction agrees with the trend (or trend 0).

    One projection over the scores: no join is needed since every input of
    the gate sits on the score row.
    """
    p = F.col("prob_up")
    d = direction(p, high)
    return (
        scores.where(p.isNotNull() & ((p <= low) | (p >= high)))
        .where(F.col("trend_alignment").isNotNull() & ~vetoed(d, "trend_alignment"))
        .select("score_id", "run_id", "symbol", d.alias("direction"),
                confidence(p, high).alias("confidence"), "trend_alignment")
    )


def gate_status(prob, trend, premium_col, lots, low: float = config.NOISE_LOW,
                high: float = config.NOISE_HIGH) -> Column:
    """The first reason a score stops, or 'signal' when it passes every gate."""
    p = _col(prob)
    return (
        F.when(p.isNull(), F.lit("error"))
        .when(in_noise_band(p, low, high), F.lit("noise_band"))
        .when(_col(trend).isNull(), F.lit("error"))
        .when(vetoed(direction(p, high), trend), F.lit("trend_veto"))
        .when(_col(premium_col).isNull(), F.lit("error"))
        .when(_col(lots).isNull(), F.lit("no_plan"))
        .otherwise(F.lit("signal"))
    )

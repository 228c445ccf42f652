"""Exponential smoothing as a native Spark scan.

The recursion ``y[0] = x[0]``, ``y[t] = (1 - a) * y[t-1] + a * x[t]`` has no
window-function form, so it is evaluated in blocks. With ``b = 1 - a``,
rows are numbered per series and cut into blocks of ``L`` rows. Inside a
block starting at row ``s``, with ``j`` the position in the block,

    y[s + j] = b^(j+1) * C + a * b^j * sum_{i<=j} b^(-i) * x[s + i]

where ``C = y[s - 1]`` is the block's carry (``x[0]`` for the first block).
The inner sum is a running window sum inside the block. The carry of
block ``k`` is ``C_k = sum_{i>=1} B^(i-1) * T_(k-i)`` with ``B = b^L`` and
``T_m`` the local value at the end of block ``m``. ``L`` is chosen so that
``B`` is below ``1e-20`` (terms beyond the first few vanish below double
precision) while ``b^-L`` stays finite. The needed block ends lie a fixed
number of rows back (``L``, ``2L``, ...), so the carry is a handful of
``lag`` terms on block-end rows, carried forward to the next block: the
whole scan is window expressions over one symbol partitioning, with no
join and no second pass over the input.

The series are smoothed as ``x - x[0]`` and ``x[0]`` added back, so a
constant series returns the constant exactly. Inputs must not be null.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlane import config

DEFAULT_BLOCK = 2048
_MAX_LOG_SCALE = 600.0   # keep b^-j below e^600
_NEGLIGIBLE_LOG = 46.0   # carry terms below e^-46 (1e-20) relative are dropped


def span_to_alpha(span: float) -> float:
    """Smoothing rate of a span: ``2 / (span + 1)``."""
    return 2.0 / (span + 1.0)


def block_size(alphas, block: int = DEFAULT_BLOCK) -> int:
    """Largest block (up to ``block``) for which ``b^-L`` stays finite for every rate."""
    size = block
    for a in alphas:
        b = 1.0 - a
        if 0.0 < b < 1.0:
            size = min(size, max(1, int(_MAX_LOG_SCALE / -math.log(b))))
    return size


def carry_terms(a: float, block: int) -> int:
    """How many earlier block ends contribute to a carry above 1e-20 relative."""
    b = 1.0 - a
    if b <= 0.0:
        return 1
    return max(1, math.ceil(_NEGLIGIBLE_LOG / (block * -math.log(b))))


def ewm(df: DataFrame, series: dict[str, tuple[Column, float]], partition_by: str = "symbol",
        order_by: tuple[str, ...] = ("ts",), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add one exponentially smoothed column per entry of ``series``.

    ``series`` maps an output name to ``(input column, rate a)`` with ``a`` in
    ``(0, 1]``. All series share one numbering and one block layout: the
    scan adds two sorts of each partition whatever the number of series.
    """
    for name, (_, a) in series.items():
        if not 0.0 < a <= 1.0:
            raise ValueError(f"smoothing rate of {name} must be in (0, 1], got {a}")
    L = block_size([a for _, a in series.values()], block)
    w = Window.partitionBy(partition_by).orderBy(*order_by)
    # Blocks follow the series order, so ordering by (block, order) is the
    # same order; every later window shares one sort on it.
    wk = Window.partitionBy(partition_by).orderBy("_blk", *order_by)
    wb = Window.partitionBy(partition_by, "_blk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)

    out = df.withColumn("_rn", F.row_number().over(w) - 1)
    out = out.withColumn("_blk", F.floor(F.col("_rn") / L)).withColumn("_j", (F.col("_rn") % L).cast("int"))
    recursive = {}
    for name, (x, a) in series.items():
        if a == 1.0:
            out = out.withColumn(name, x)
            continue
        out = out.withColumn(f"_x0_{name}", F.first(x).over(w)).withColumn(f"_d_{name}", x - F.col(f"_x0_{name}"))
        recursive[name] = a
    if not recursive:
        return out.drop("_rn", "_blk", "_j")

    j = F.col("_j")
    at_end = j == L - 1
    for name, a in recursive.items():
        b = 1.0 - a
        scaled = F.col(f"_d_{name}") * F.pow(F.lit(b), -j)
        out = out.withColumn(f"_p_{name}", F.lit(a) * F.pow(F.lit(b), j) * F.sum(scaled).over(wb))
    for name, a in recursive.items():
        b = 1.0 - a
        decay = b ** L
        p = F.col(f"_p_{name}")
        nxt = p
        for i in range(1, carry_terms(a, L)):
            nxt = nxt + F.lit(decay ** i) * F.coalesce(F.lag(p, i * L).over(wk), F.lit(0.0))
        out = out.withColumn(f"_n_{name}", F.when(at_end, nxt))
    for name, a in recursive.items():
        b = 1.0 - a
        carry = F.coalesce(F.last(F.col(f"_n_{name}"), ignorenulls=True).over(before), F.lit(0.0))
        value = F.col(f"_x0_{name}") + F.pow(F.lit(b), j + 1) * carry + F.col(f"_p_{name}")
        out = out.withColumn(name, value)
    helpers = ["_rn", "_blk", "_j"] + [f"_{k}_{n}" for n in recursive for k in ("x0", "d", "p", "n")]
    return out.drop(*helpers)


def ewm_grouped(df: DataFrame, series: dict[str, tuple[str, float]], partition_by: str = "symbol",
                order_by: str = "ts") -> DataFrame:
    """The same smoothing per group in pandas (``adjust=False``); a cross-check of :func:`ewm`.

    ``series`` maps an output name to ``(input column name, rate a)``. Each
    group is one series, sorted by ``order_by`` inside the task.
    """
    names = list(series)
    schema = T.StructType(df.schema.fields + [T.StructField(n, T.DoubleType()) for n in names])

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_by, kind="mergesort")
        for n in names:
            col, a = series[n]
            pdf[n] = pdf[col].astype("float64").ewm(alpha=a, adjust=False).mean()
        return pdf

    return df.groupBy(partition_by).applyInPandas(smooth, schema)


def with_smoothed_indicators(df: DataFrame, order_by: tuple[str, ...] = ("ts",),
                             atr_alpha: float = config.ATR_ALPHA, rsi_alpha: float = config.RSI_ALPHA,
                             fast_span: float = config.EMA_FAST_SPAN, slow_span: float = config.EMA_SLOW_SPAN,
                             block: int = DEFAULT_BLOCK, resume: Column | None = None) -> DataFrame:
    """ATR, RSI and the fast/slow EMA pair in one shared scan.

    Needs ``true_range`` and ``close``. ATR smooths true range seeded by the
    first range. RSI smooths the up and down moves, both 0 on the first row,
    and is ``100 - 100 / (1 + gain / (loss + 1e-8))``, so a flat series gives 0.
    Both averages stay as ``avg_gain`` and ``avg_loss``. ``resume`` tells each symbol's first row
    if that row already holds all five averages, which then go on from there.
    """
    w = Window.partitionBy("symbol").orderBy(*order_by)
    delta = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    df = df.withColumn("_up", F.when(delta > 0, delta).otherwise(F.lit(0.0))) \
           .withColumn("_down", F.when(delta < 0, -delta).otherwise(F.lit(0.0)))
    series = {
        "atr_14": (F.col("true_range"), atr_alpha),
        "avg_gain": (F.col("_up"), rsi_alpha),
        "avg_loss": (F.col("_down"), rsi_alpha),
        "ema_fast": (F.col("close"), span_to_alpha(fast_span)),
        "ema_slow": (F.col("close"), span_to_alpha(slow_span)),
    }
    if resume is not None:
        series = {name: (F.when(resume, F.col(name)).otherwise(x), a) for name, (x, a) in series.items()}
    df = ewm(df, series, order_by=order_by, block=block)
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("avg_gain") / (F.col("avg_loss") + config.EPSILON))
    return df.withColumn("rsi_14", rsi).drop("_up", "_down")

"""The feature table and the per-symbol views the model and gates read from it.

All indicators are computed on every clean bar first; only then are rows
with any missing or non-finite value dropped, so indicators are never
recomputed on a holed series. Clean input of ``n`` bars with volume and an
earlier index quote yields ``n - 22`` rows: 19 lost to the 20-bar window at
the start and 3 to the forward return at the end.

Every window here is partitioned by ``symbol`` and ordered by
``(session_date, ts)`` (the same order as ``ts``, since the date follows the
time), so the whole table plans as one shuffle on ``symbol``; the session
VWAP window reuses that sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.numeric import is_finite
from quantlane.operators import indicators as ind
from quantlane.operators.asof import asof_backward
from quantlane.operators.smoothing import with_smoothed_indicators

ORDER = ("session_date", "ts")

FEATURE_TABLE_COLUMNS = (
    "symbol", "ts", "open", "high", "low", "close", "volume", "vix_close",
    "log_return", "vix_level", "vix_change", "atr_14", "rsi_14", "squeeze_factor",
    "obv_slope", "vwap", "dist_to_vwap", "ema_fast", "ema_slow", "trend_alignment",
    "forward_return", "target",
)


def with_vix(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Clean bars plus the as-of index close (``vix_close``)."""
    return asof_backward(bars, index, ["vix_close"])


def compute_indicators(bars: DataFrame, index: DataFrame, fast_span: float = config.EMA_FAST_SPAN,
                       slow_span: float = config.EMA_SLOW_SPAN, resume: Column | None = None) -> DataFrame:
    """Every indicator and the label on all bars, before cleaning.

    Input: clean bars with ``session_date``, and the index series. The
    smoothing scan runs first, straight after the symbol shuffle: its carry
    step reads the scan's input a second time, and that input is then only
    the clean bars, not the as-of join and the other windows. ``resume`` tells
    each symbol's first row if running sums and averages go on from its stored values.
    """
    df = ind.with_true_range(bars, ORDER)
    df = with_smoothed_indicators(df, order_by=ORDER, fast_span=fast_span, slow_span=slow_span, resume=resume)
    df = ind.with_trend_alignment(df)
    df = with_vix(df, index)
    df = ind.with_log_return(df, ORDER)
    df = ind.with_vol_index_features(df, ORDER)
    df = ind.with_rolling_stats(df, order_by=ORDER)
    df = ind.with_squeeze_factor(df)
    df = ind.with_obv(df, ORDER, resume)
    df = ind.with_obv_slope(df, order_by=ORDER)
    df = ind.with_session_vwap(df, resume)
    df = ind.with_dist_to_vwap(df)
    df = ind.with_forward_return(df, order_by=ORDER)
    return ind.with_direction_label(df)


def all_finite(df: DataFrame, columns) -> Column:
    """Whether every listed column is not null, and every double is not NaN or infinite."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        if types[c] in ("double", "float"):
            cond = cond & is_finite(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return cond


def keep_finite(df: DataFrame, columns) -> DataFrame:
    """Rows where :func:`all_finite` holds."""
    return df.where(all_finite(df, columns))


LABEL_COLUMNS = ("forward_return", "target")


def build_features(bars: DataFrame, index: DataFrame, columns=FEATURE_TABLE_COLUMNS,
                   require_label: bool = True) -> DataFrame:
    """The cleaned feature table, one row per kept ``(symbol, ts)``.

    With ``require_label=False`` a row may lack its forward return and label
    (the last bars of a series): such rows can be scored but never trained on.
    """
    full = compute_indicators(bars, index).select(*columns)
    if require_label:
        return keep_finite(full, columns)
    unlabeled = ~is_finite("forward_return")
    kept = keep_finite(full, [c for c in columns if c not in LABEL_COLUMNS])
    return kept.withColumn("forward_return", F.when(~unlabeled, F.col("forward_return"))) \
               .withColumn("target", F.when(~unlabeled, F.col("target")))


def labeled(features: DataFrame) -> DataFrame:
    """Feature rows that carry a label (all rows of a table built with ``require_label``)."""
    return features.where(F.col("target").isNotNull())


def clean_features_report(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Per symbol: clean bars in, feature rows kept and rows dropped."""
    n_bars = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    kept = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_kept"))
    return (
        n_bars.join(kept, "symbol", "left")
        .select(
            "symbol", "n_bars",
            F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
        )
        .withColumn("n_dropped", F.col("n_bars") - F.col("n_kept"))
    )


def feature_matrix(features: DataFrame, feature_columns=config.FEATURE_COLUMNS) -> DataFrame:
    """The model inputs as one ordered array of doubles, with the label."""
    arr = F.array(*[F.col(c).cast("double") for c in feature_columns])
    return features.select("symbol", "ts", arr.alias("features"), "target")


def order_series(features: DataFrame) -> DataFrame:
    """0-based position of each row within its symbol, and the symbol's row count."""
    w = Window.partitionBy("symbol").orderBy("ts")
    return features.withColumn("row_index", (F.row_number().over(w) - 1).cast("long")) \
                   .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("symbol")).cast("long"))


def purged_split(features: DataFrame, train_fraction: float = config.TRAIN_FRACTION,
                 purge: int = config.PURGE_ROWS) -> DataFrame:
    """Label rows 'train', 'purge' or 'test' by time: ``k = floor(fraction * n)``."""
    df = order_series(features)
    k = F.floor(F.col("n_rows") * F.lit(train_fraction))
    split = (
        F.when(F.col("row_index") < k, F.lit("train"))
        .when(F.col("row_index") < k + purge, F.lit("purge"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("split", split)


def class_guard(split_rows: DataFrame) -> DataFrame:
    """Per symbol: training rows, distinct training labels, and whether a fit is possible."""
    train = F.col("split") == "train"
    return (
        split_rows.groupBy("symbol")
        .agg(
            F.count(F.when(train, F.lit(1))).cast("long").alias("n_train"),
            F.count_distinct(F.when(train, F.col("target"))).cast("int").alias("n_labels"),
        )
        .withColumn("eligible", F.col("n_labels") == 2)
    )


SNAPSHOT_COLUMNS = ("close", "trend_alignment") + tuple(c for c in config.FEATURE_COLUMNS if c != "trend_alignment")


def latest_snapshot(features: DataFrame) -> DataFrame:
    """Per symbol, its last feature row: features, trend and spot (that row's close)."""
    row = F.struct(*[F.col(c) for c in ("ts",) + SNAPSHOT_COLUMNS])
    return (
        features.groupBy("symbol")
        .agg(F.max_by(row, F.col("ts")).alias("r"))
        .select("symbol", "r.*")
        .withColumnRenamed("close", "spot")
    )


def realized_volatility(features: DataFrame, window: int = config.VOL_WINDOW,
                        annualisation: float = config.ANNUALISATION) -> DataFrame:
    """Sample deviation of the last ``window`` log returns times ``sqrt(annualisation)``.

    The top-``window`` filter on a descending row number plans as a
    per-partition group limit before the sort-based window.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    recent = features.select("symbol", "ts", "log_return").withColumn("_r", F.row_number().over(w)) \
                     .where(F.col("_r") <= window)
    return recent.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("n_returns"),
        (F.stddev_samp("log_return") * F.lit(math.sqrt(annualisation))).alias("sigma"),
    )


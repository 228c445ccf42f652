"""The instrument dimension: lot sizes, display names, strike steps and listing order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane import config


def display_name(symbol, name=None):
    """The given display name, else the symbol with the exchange suffix removed."""
    derived = F.replace(symbol, F.lit(config.TICKER_SUFFIX), F.lit(""))
    return derived if name is None else F.coalesce(name, derived)


def instrument_lookup(symbols: DataFrame, instruments: DataFrame,
                      default_lot: int = config.DEFAULT_LOT_SIZE) -> DataFrame:
    """Lot size, display name, strike step and universe position for each symbol.

    ``symbols`` holds a ``symbol`` column (any other columns are kept).
    Matching is exact. Symbols without a row get lot size ``default_lot``, a
    derived display name and null step and position.
    """
    dim = instruments.select(
        "symbol",
        F.col("display_name").alias("_name"),
        F.col("lot_size").alias("_lot"),
        "strike_step", "universe_pos",
    )
    return (
        symbols.join(dim, "symbol", "left")
        .withColumn("display_name", display_name(F.col("symbol"), F.col("_name")))
        .withColumn("lot_size", F.coalesce(F.col("_lot"), F.lit(default_lot)).cast("int"))
        .drop("_name", "_lot")
    )


def available_symbols(bars: DataFrame, index: DataFrame, instruments: DataFrame,
                      counts: DataFrame | None = None) -> DataFrame:
    """Symbols that can run: clean bars present and a non-empty index series.

    One row per symbol in ``instruments`` or in ``bars``, with its clean-bar
    count. The index check is one global count, shared by every symbol.
    ``counts`` (``symbol, n_bars``) may be given when the clean-bar counts
    are already at hand.
    """
    if counts is None:
        counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    counts = counts.select("symbol", "n_bars")
    universe = instruments.select("symbol").unionByName(counts.select("symbol")).distinct()
    has_index = F.lit(not index.isEmpty())
    n_bars = F.coalesce(F.col("n_bars"), F.lit(0)).cast("long")
    return universe.join(counts, "symbol", "left").select(
        "symbol", n_bars.alias("n_bars"), ((n_bars > 0) & has_index).alias("available"),
    )

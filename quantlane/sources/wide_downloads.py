"""Wide vendor downloads: CSV files with one column per price field and ticker.

A file's first line names its columns: the time, called ``Datetime`` or ``Date``, and for
each ticker ``Open``, ``High``, ``Low``, ``Close`` and ``Volume``, followed by a space and the ticker, in
any order. So the tickers are data. They are read from each file's header by position and
never become columns of a table, which keeps tickers apart that differ only in case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import to_instant
from quantlane.sources.bars import PRICE_COLUMNS

TIME_NAMES = ("Datetime", "Date")
FIELDS = (*PRICE_COLUMNS, "volume")


def _cells(line: Column) -> Column:
    """The cells of a CSV line; quoted ones may hold commas and doubled quotes, but no line breaks."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda x: F.when(x.startswith('"'), F.replace(
        F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def _layouts(headers: DataFrame) -> DataFrame:
    """(file, time_at, tickers): where each file has its time and each ticker's fields."""
    names = headers.select("file", F.posexplode("cells").alias("at", "name"))
    field, ticker = F.lower(F.substring_index("name", " ", 1)), F.expr("substring(name, instr(name, ' ') + 1)")
    named = names.select("file", "at", F.when(~F.col("name").isin(*TIME_NAMES), ticker).alias("symbol"),
                         field.alias("field"))
    tickers = named.groupBy("file", "symbol").agg(
        F.min("at").alias("first"), *[F.min(F.when(F.col("field") == f, F.col("at"))).alias(f) for f in FIELDS])
    # A list is as long as its file's header.
    return tickers.groupBy("file").agg(
        F.min(F.when(F.col("symbol").isNull(), F.col("first"))).alias("time_at"),
        F.collect_list(F.when(F.col("symbol").isNotNull(), F.struct("symbol", *FIELDS))).alias("tickers"))


def _instant(text: Column, zone: str) -> Column:
    """The instant that a text names; one without an offset is exchange time."""
    with_offset = text.rlike(r"\d\d:\d\d.*([+-]\d\d:?\d\d|Z)$")
    return F.when(with_offset, text.try_cast("timestamp")).otherwise(
        to_instant(text.try_cast("timestamp_ntz"), zone))


def read_wide_downloads(spark: SparkSession, path: str, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Raw bars of all downloads under ``path``, one row per ticker and time that is not blank.

    Columns are those of raw vendor bars. A file counts as fetched when it was last
    modified, so a bar that a later download holds again replaces the earlier one. Lines
    without a readable time are left out, and cells that are no number are blank.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        _cells(F.col("value")).alias("cells"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    is_header = F.arrays_overlap("cells", F.array(*map(F.lit, TIME_NAMES)))
    layouts = _layouts(lines.where(is_header))

    def values(cells: Column, ticker: Column) -> Column:
        prices = [F.get(cells, ticker[f]).try_cast("double").alias(f) for f in PRICE_COLUMNS]
        volume = F.get(cells, ticker["volume"])
        whole = F.coalesce(volume.try_cast("long"), volume.try_cast("double").try_cast("long"))
        return F.struct(ticker["symbol"].alias("symbol"), *prices, whole.alias("volume"))

    rows = lines.where(~is_header).join(layouts, "file").select(
        _instant(F.get("cells", "time_at"), zone).alias("ts"), "fetched_at",
        F.explode(F.transform("tickers", lambda t: values(F.col("cells"), t))).alias("bar"))
    return rows.select("bar.symbol", "ts", *[f"bar.{f}" for f in FIELDS], "fetched_at").where(
        F.col("ts").isNotNull() & F.coalesce(*[F.col(f).cast("string") for f in FIELDS]).isNotNull())

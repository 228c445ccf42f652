"""Vendor bar downloads: normalisation, latest-fetch selection, validation and the bar store.

Raw downloads repeat bars: exact resends, and early partial fetches that a
later fetch supersedes. A bar is keyed by ``(symbol, ts)``; the row with the
latest ``fetched_at`` wins, and that row alone is validated, so a rejected
final fetch is never replaced by an older one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quantlane import config
from quantlane.functions.numeric import finite_or_null
from quantlane.session import cpu_partitions
from quantlane.functions.timeutil import floor_time, ntz_literal, time_literal, time_of_day, to_exchange_time, to_instant

PRICE_COLUMNS = ("open", "high", "low", "close")
CLEAN_COLUMNS = ("symbol", "ts", "session_date", "open", "high", "low", "close", "volume", "fetched_at")

STORE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("session_date", T.DateType()),
])


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Canonical bar columns; NaN and infinite prices become null. Rows are not dropped."""
    return raw.select(
        "symbol", "ts",
        *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume", "fetched_at",
    )


def normalize_time(raw: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Exchange wall-clock time and session date of each bar instant."""
    local = to_exchange_time("ts", zone)
    return raw.select("symbol", "ts", local.alias("ts_local"), local.cast("date").alias("session_date"))


def reject_reason() -> Column:
    """First failed check of a bar, or null for a valid bar."""
    prices = [F.col(c) for c in PRICE_COLUMNS]
    missing = F.lit(False)
    non_positive = F.lit(False)
    for p in prices:
        missing = missing | p.isNull()
        non_positive = non_positive | (p <= 0)
    return (
        F.when(missing, F.lit("missing_price"))
        .when(non_positive, F.lit("non_positive_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
        .when(F.col("volume").isNull(), F.lit("missing_volume"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
    )


def _latest_by_fetch(rows: DataFrame, columns, count_rows: bool = False) -> DataFrame:
    """One row per ``(symbol, ts)`` holding ``columns`` of its latest ``fetched_at``.

    One ``max_by`` per column keeps fixed-width buffers, so the aggregation
    is hash-based and combines partially before any shuffle. Rows sharing
    symbol, ts and fetched_at are exact copies, so ties cannot mix fetches.
    """
    fetched = F.col("fetched_at")
    return rows.groupBy("symbol", "ts").agg(
        *[F.max_by(F.col(c), fetched).alias(c) for c in columns if c != "fetched_at"],
        F.max(fetched).alias("fetched_at"),
        *([F.count(F.lit(1)).alias("n_fetches")] if count_rows else []),
    )


def latest_fetch(raw: DataFrame, cluster_by_symbol: bool = False) -> DataFrame:
    """One row per ``(symbol, ts)``: the values of its latest fetch.

    With ``cluster_by_symbol`` the rows are first hash-partitioned by symbol
    (a few partitions per core, see :func:`quantlane.session.cpu_partitions`),
    so per-symbol windows that follow reuse that partitioning instead of
    shuffling a second time.
    """
    if cluster_by_symbol:
        raw = raw.repartition(cpu_partitions(raw.sparkSession), "symbol")
    return _latest_by_fetch(raw, (*PRICE_COLUMNS, "volume"))


def assess_bars(raw: DataFrame, zone: str = config.EXCHANGE_ZONE, cluster_by_symbol: bool = False) -> DataFrame:
    """Latest fetch per bar with exchange time, session date and its reject reason (null if clean)."""
    latest = latest_fetch(normalize_columns(raw), cluster_by_symbol)
    local = to_exchange_time("ts", zone)
    return latest.select(
        "symbol",
        local.alias("ts"),
        *PRICE_COLUMNS, "volume", "fetched_at",
        reject_reason().alias("reject_reason"),
        local.cast("date").alias("session_date"),
    )


def clean_bars(raw: DataFrame, zone: str = config.EXCHANGE_ZONE, cluster_by_symbol: bool = False) -> DataFrame:
    """The clean bars every indicator runs on: latest valid fetch per bar, exchange time."""
    return assess_bars(raw, zone, cluster_by_symbol).where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_bars(raw: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Bars whose latest fetch failed validation, with the reason."""
    return assess_bars(raw, zone).where(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------------------
# Bar store: every assessed download, appended and partitioned by session_date.
# Readers take the latest fetch of each (symbol, ts), so nothing is ever replaced
# in place: a write that stops half-way loses no earlier bar, and repeating it
# changes nothing.


def read_store(spark: SparkSession, store_path: str, cluster_by_symbol: bool = False) -> DataFrame | None:
    """One row per bar with its latest fetch and reject reason; None when there is no store.

    ``cluster_by_symbol`` works as in :func:`latest_fetch`.
    """
    try:
        rows = spark.read.schema(STORE_SCHEMA).parquet(store_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if cluster_by_symbol:
        rows = rows.repartition(cpu_partitions(spark), "symbol")
    columns = STORE_SCHEMA.fieldNames()
    return _latest_by_fetch(rows, [c for c in columns if c not in ("symbol", "ts")]).select(*columns)


def store_clean_bars(store: DataFrame) -> DataFrame:
    return store.where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def store_quarantine(store: DataFrame) -> DataFrame:
    return store.where(F.col("reject_reason").isNotNull())


def upsert_store(spark: SparkSession, raw_batch: DataFrame, store_path: str,
                 zone: str = config.EXCHANGE_ZONE) -> None:
    """Add raw downloads to the bar store; for readers the latest fetch of each bar wins.

    The cost follows the batch, not the store. Rows are gathered by session
    date for few files, and a date with many rows is split over several tasks.
    """
    batch = assess_bars(raw_batch, zone).select(*STORE_SCHEMA.fieldNames())
    (batch.hint("rebalance", F.col("session_date"))
     .write.mode("append").partitionBy("session_date").parquet(store_path))


# ---------------------------------------------------------------------------
# Scans over clean bars.


def latest_clean_ts(bars: DataFrame) -> datetime | None:
    """Latest clean bar time of all symbols (one scalar)."""
    return bars.agg(F.max("ts")).first()[0]


def newest_clean_ts(raw: DataFrame, zone: str = config.EXCHANGE_ZONE) -> datetime | None:
    """Latest clean bar time in raw downloads, from the newest days that hold any clean bar.

    A first pass reads only the time column. Then the last day's rows are cleaned, and more days only
    if none of its bars is clean.
    """
    ends = raw.select(to_exchange_time("ts", zone).alias("ts")).agg(F.min("ts"), F.max("ts")).first()
    days = 1
    while ends[1] is not None:
        found = latest_clean_ts(clean_bars(scan_window(raw, ends[1], days, zone=zone), zone))
        if found is not None or ends[1] - timedelta(days=days) < ends[0]:
            return found
        days *= 8


def scan_window(raw: DataFrame, as_of: datetime, lookback_days: int = config.LOOKBACK_DAYS,
                symbols: list[str] | None = None, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Raw rows that can yield clean bars in ``(as_of - lookback, as_of]``.

    The filters are on raw columns, so they reach the Parquet scan. The key
    ``(symbol, ts)`` includes both filtered columns, so filtering before the
    latest-fetch step cannot change which fetch wins.
    """
    start = as_of - timedelta(days=lookback_days)
    lo = to_instant(ntz_literal(start), zone)
    hi = to_instant(ntz_literal(as_of), zone)
    cond = (F.col("ts") > lo) & (F.col("ts") <= hi)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return raw.where(cond)


def bars_scan(raw: DataFrame, as_of: datetime | None = None, lookback_days: int = config.LOOKBACK_DAYS,
              symbols: list[str] | None = None, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Clean bars of the listed symbols with ``as_of - lookback < ts <= as_of`` (wall clock)."""
    if as_of is None:
        as_of = newest_clean_ts(raw, zone)
        if as_of is None:
            return clean_bars(raw, zone).where(F.lit(False)).drop("fetched_at")
    scanned = clean_bars(scan_window(raw, as_of, lookback_days, symbols, zone), zone)
    start = as_of - timedelta(days=lookback_days)
    return scanned.where(
        (F.col("ts") > ntz_literal(start)) & (F.col("ts") <= ntz_literal(as_of))
    ).drop("fetched_at")


def on_session_grid(local_ts, minutes: int = config.BAR_MINUTES, first: str = config.SESSION_OPEN,
                    bars_per_session: int = config.BARS_PER_SESSION):
    """True when a wall-clock time is one of the session's bar starts (09:15 ... 15:25)."""
    tod = time_of_day(local_ts)
    start = time_literal(first)
    end = start + F.expr(f"INTERVAL {minutes * (bars_per_session - 1)} MINUTES")
    return (tod >= start) & (tod <= end) & (floor_time(local_ts, minutes) == local_ts)


def validation_report(raw: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """Per symbol: raw rows, distinct bars, rejected and clean bars, and empty grid slots.

    Sessions are the dates holding any clean bar of any symbol; each has
    ``BARS_PER_SESSION`` slots. One pass groups by bar, a second by symbol;
    the session count is one scalar.
    """
    latest = _latest_by_fetch(normalize_columns(raw), (*PRICE_COLUMNS, "volume"), count_rows=True)
    local = to_exchange_time("ts", zone)
    keyed = latest.select(
        "symbol", local.alias("ts"), F.col("n_fetches"), reject_reason().isNull().alias("ok"),
    )
    n_sessions = keyed.where("ok").select(F.col("ts").cast("date")).distinct().count()
    slots = n_sessions * config.BARS_PER_SESSION
    per_symbol = keyed.groupBy("symbol").agg(
        F.sum("n_fetches").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count(F.when(~F.col("ok"), F.lit(1))).cast("long").alias("n_rejected"),
        F.count(F.when(F.col("ok"), F.lit(1))).cast("long").alias("n_clean"),
        F.count(F.when(F.col("ok") & on_session_grid(F.col("ts")), F.lit(1))).cast("long").alias("_filled"),
    )
    return per_symbol.select(
        "symbol", "n_rows", "n_keys", "n_rejected", "n_clean",
        (F.lit(slots) - F.col("_filled")).cast("long").alias("n_missing_slots"),
    )

"""Streaming bar ingest with refreshed features and signal snapshots.

Vendor downloads arrive as Parquet files. Each micro-batch is merged into
the bar store (latest fetch per bar wins, a rejected final fetch removes
the bar), so a replayed batch or a restart leaves the store as it was.
Indicators depend on each symbol's whole history (smoothing seeds, VWAP,
the lookback), so a refresh recomputes them over the stored bars instead of
keeping per-key state that would drift from the batch answer.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane import config
from quantlane.plans import features as feat
from quantlane.plans.universe import evaluate_universe, materialise, publish_payload
from quantlane.plans.universe import symbol_status as status_of
from quantlane.schemas import RAW_BARS
from quantlane.session import cpu_partitions, ensure_checkpoint_dir, job_dir
from quantlane.sources import bars as bar_source
from quantlane.sources.tables import read_table, table_path
from quantlane.sources.vol_index import vol_index_scan
from quantlane.streaming.runner import Versions, file_stream, read_latest, run

FEATURE_STREAM_COLUMNS = (
    "symbol", "ts", "close", "vix_close", "log_return", "atr_14", "rsi_14", "squeeze_factor", "obv_slope",
    "dist_to_vwap", "ema_fast", "ema_slow", "trend_alignment", "target",
)


def in_market_hours(now: datetime | None = None, zone_offset_minutes: int = 330) -> bool:
    """Whether the exchange clock (fixed UTC offset) reads between the open and close inclusive."""
    now = now or datetime.now(timezone.utc)
    local = (now.astimezone(timezone.utc) + timedelta(minutes=zone_offset_minutes)).time()
    return config.SESSION_OPEN <= local.strftime("%H:%M:%S") <= config.SESSION_CLOSE


def bars_source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Raw bar downloads as a stream: every ``bars*.parquet`` file under ``data_dir``."""
    return file_stream(spark, table_path(data_dir, "bars*"), RAW_BARS, max_files)


def ingest_handler(spark: SparkSession, store: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bar_source.upsert_store(spark, batch, store)
    return handle


def start_bars_ingest(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True):
    """Stream downloads from ``source_dir`` into the bar store under ``work_dir``."""
    ensure_checkpoint_dir(spark)
    store = os.path.join(work_dir, "bar_store")
    return run(bars_source(spark, source_dir), ingest_handler(spark, store),
               os.path.join(work_dir, "checkpoint_ingest"), "bars_ingest", available_now)


def start_feature_refresh(spark: SparkSession, source_dir: str, index: DataFrame, work_dir: str,
                          available_now: bool = True):
    """Stream downloads into the bar store and rebuild the feature table after every batch."""
    ensure_checkpoint_dir(spark)
    store = os.path.join(work_dir, "bar_store")
    out = Versions(os.path.join(work_dir, "features"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        bar_source.upsert_store(spark, batch, store)
        clean = bar_source.store_clean_bars(bar_source.read_store(spark, store, cluster_by_symbol=True))
        out.write(feat.build_features(clean, index).select(*FEATURE_STREAM_COLUMNS), batch_id)

    return run(bars_source(spark, source_dir), handle, os.path.join(work_dir, "checkpoint_features"),
               "feature_refresh", available_now)


def start_signal_refresh(spark: SparkSession, source_dir: str, index: DataFrame, instruments: DataFrame,
                         work_dir: str, available_now: bool = True, market_hours_only: bool = False):
    """Stream downloads into the bar store and republish the signal snapshot after every batch.

    The snapshot is the batch job over the stored bars with ``as_of`` the
    latest stored bar. With ``market_hours_only`` batches that come while the exchange
    is closed refresh the snapshot only if they change the clean bars, so late bars
    count and resent ones cost no model fits.
    """
    ensure_checkpoint_dir(spark)
    store = os.path.join(work_dir, "bar_store")
    out = Versions(os.path.join(work_dir, "snapshot"))
    published = Versions(os.path.join(work_dir, "published_bars"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        bar_source.upsert_store(spark, batch, store)
        clean = bar_source.store_clean_bars(bar_source.read_store(spark, store))
        if market_hours_only:
            digest = clean.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*clean.columns)).alias("digest"))
            digest = spark.createDataFrame(digest.collect(), digest.schema)
            before = read_latest(spark, published.base)
            if before is not None and not in_market_hours() and before.first() == digest.first():
                return
        as_of = bar_source.latest_clean_ts(clean)
        if as_of is None:
            return
        start = as_of - timedelta(days=config.LOOKBACK_DAYS)
        lookback = clean.where(F.col("ts") > F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
        run_dir = os.path.join(work_dir, "runs", f"batch={batch_id}")
        lookback = lookback.repartition(cpu_partitions(spark), "symbol")
        universe = evaluate_universe(spark, lookback, index, instruments, run_dir, all_bars=clean)
        universe = materialise(spark, universe, os.path.join(run_dir, "universe"))
        status_of(universe).write.mode("overwrite").parquet(os.path.join(run_dir, "symbol_status"))
        out.write(publish_payload(universe, as_of), batch_id)
        if market_hours_only:
            published.write(digest, batch_id)

    return run(bars_source(spark, source_dir), handle, os.path.join(work_dir, "checkpoint_signals"),
               "signal_refresh", available_now)


# --- jobs over a folder of input tables ---------------------------------------

def bars_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar downloads of ``data_dir`` into a store; return its clean bars."""
    work = job_dir(spark, "bars_stream_ingest", data_dir)
    start_bars_ingest(spark, data_dir, work)
    return bar_source.store_clean_bars(bar_source.read_store(spark, os.path.join(work, "bar_store")))


def feature_refresh_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars, refresh the feature table per batch; return the latest feature table."""
    work = job_dir(spark, "feature_refresh_stream", data_dir)
    index = vol_index_scan(read_table(spark, data_dir, "vol_index_bars"))
    start_feature_refresh(spark, data_dir, index, work)
    return read_latest(spark, os.path.join(work, "features"))


def signal_refresh_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars, republish the ranked snapshot per batch; return the latest snapshot."""
    work = job_dir(spark, "signal_refresh_stream", data_dir)
    index = vol_index_scan(read_table(spark, data_dir, "vol_index_bars"))
    instruments = read_table(spark, data_dir, "instruments")
    start_signal_refresh(spark, data_dir, index, instruments, work)
    return read_latest(spark, os.path.join(work, "snapshot"))

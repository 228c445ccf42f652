"""Streams end equal to the batch answer, across restarts and replayed batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from compare import assert_frames_match
from quantlane.operators.resample import bars_from_prints
from quantlane.sources import bars as bar_source
from quantlane.sources.tables import read_table
from quantlane.sources.vol_index import vol_index_scan
from quantlane.streaming import bar_stream, tick_stream


def _split_file(src: str, dest_dir: str, name: str, parts: int, order: str) -> list[str]:
    """Cut one table into ``parts`` files in ``order`` (arrival order for the stream)."""
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{name}-part{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_bar_stream_restart_equals_batch(spark, small_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    parts = _split_file(os.path.join(small_dir, "bars.parquet"), staged, "bars", 3, "fetched_at")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "work")
    for i, part in enumerate(parts):
        os.rename(part, os.path.join(source, os.path.basename(part)))
        bar_stream.start_bars_ingest(spark, source, work)
        if i == 1:
            bar_stream.start_bars_ingest(spark, source, work)
    store = bar_source.read_store(spark, os.path.join(work, "bar_store"))
    batch = bar_source.clean_bars(read_table(spark, small_dir, "bars"))
    assert_frames_match(bar_source.store_clean_bars(store).toPandas(), batch.toPandas(), ["symbol", "ts"])

    replay = spark.read.schema(read_table(spark, small_dir, "bars").schema).parquet(os.path.join(source, "*"))
    bar_source.upsert_store(spark, replay, os.path.join(work, "bar_store"))
    again = bar_source.store_clean_bars(bar_source.read_store(spark, os.path.join(work, "bar_store")))
    assert_frames_match(again.toPandas(), batch.toPandas(), ["symbol", "ts"])


def test_tick_stream_restart_equals_batch(spark, small_dir, scratch):
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    parts = _split_file(os.path.join(small_dir, "ticks.parquet"), staged, "ticks", 2, "received_at")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "work")
    for part in parts:
        os.rename(part, os.path.join(source, os.path.basename(part)))
        tick_stream.start_tick_bars(spark, source, work)
    streamed = tick_stream.read_tick_bars(spark, work)
    prints = tick_stream.classify_prints(read_table(spark, small_dir, "ticks"))
    batch = bars_from_prints(prints.where(F.col("set_aside").isNull()))
    assert_frames_match(streamed.toPandas(), batch.toPandas(), ["symbol", "ts"])
    late = spark.read.parquet(os.path.join(work, "set_aside")).where("set_aside = 'late'").count()
    assert late == prints.where("set_aside = 'late'").count()

    replay = spark.read.schema(read_table(spark, small_dir, "ticks").schema).parquet(os.path.join(source, "*"))
    tick_stream.tick_handler(spark, work)(replay, 10_000)
    again = tick_stream.read_tick_bars(spark, work)
    assert_frames_match(again.toPandas(), batch.toPandas(), ["symbol", "ts"])
    stored = spark.read.parquet(os.path.join(work, "prints"))
    assert stored.count() == stored.select("tick_id").distinct().count()


def _stop_during(monkeypatch, folder: str):
    """Make the next write to ``folder`` leave only some of its rows and then fail."""
    write = DataFrameWriter.parquet

    def broken(self, path, *args, **kwargs):
        if os.path.basename(path) != folder:
            return write(self, path, *args, **kwargs)
        write(self._df.limit(5).write.mode("append").partitionBy("session_date"), path)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", broken)


def test_a_stop_in_the_middle_of_a_bar_write_loses_nothing(spark, small_dir, scratch, monkeypatch):
    raw = read_table(spark, small_dir, "bars")
    store = os.path.join(scratch, "bar_store")
    middle = raw.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    early = F.expr(f"unix_micros(fetched_at) <= {middle}")
    bar_source.upsert_store(spark, raw.where(early), store)
    with monkeypatch.context() as m:
        _stop_during(m, "bar_store")
        with pytest.raises(InterruptedError):
            bar_source.upsert_store(spark, raw.where(~early), store)
    bar_source.upsert_store(spark, raw.where(~early), store)
    stored = bar_source.store_clean_bars(bar_source.read_store(spark, store))
    assert_frames_match(stored.toPandas(), bar_source.clean_bars(raw).toPandas(), ["symbol", "ts"])


@pytest.mark.parametrize("folder", ["prints", "bars"])
def test_a_stop_in_the_middle_of_a_print_batch_loses_nothing(spark, small_dir, scratch, monkeypatch, folder):
    ticks = read_table(spark, small_dir, "ticks")
    early = F.expr("pmod(xxhash64(tick_id), 2) = 0")
    handle = tick_stream.tick_handler(spark, scratch)
    handle(ticks.where(early), 0)
    with monkeypatch.context() as m:
        _stop_during(m, folder)
        with pytest.raises(InterruptedError):
            handle(ticks.where(~early), 1)
    handle(ticks.where(~early), 1)
    prints = tick_stream.classify_prints(ticks).where(F.col("set_aside").isNull())
    batch = bars_from_prints(prints.dropDuplicates(["tick_id"]))
    assert_frames_match(tick_stream.read_tick_bars(spark, scratch).toPandas(), batch.toPandas(), ["symbol", "ts"])


def test_no_usable_print_gives_an_empty_bar_table(spark, small_dir, scratch):
    tick_stream.tick_handler(spark, scratch)(read_table(spark, small_dir, "ticks").where("false"), 0)
    bars = tick_stream.read_tick_bars(spark, scratch)
    assert bars.isEmpty() and bars.columns == list(tick_stream.BAR_COLUMNS)

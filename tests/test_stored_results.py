"""Results that jobs store: readable after later runs, and right when nothing survives."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from quantlane.plans import jobs
from quantlane.plans.universe import materialise
from quantlane.sources.signal_payloads import quarantined_payloads, signals_json_scan, write_run_documents


def without_bars(spark, small_dir, scratch, keep):
    """The small tables with only the bars that `keep` selects."""
    folder = os.path.join(scratch, "tables")
    os.mkdir(folder)
    for name in set(os.listdir(small_dir)) - {"bars.parquet"}:
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    spark.read.parquet(f"{small_dir}/bars.parquet").filter(keep).write.parquet(f"{folder}/bars.parquet")
    return folder


def test_a_result_outlives_the_next_run(spark, small_dir):
    first = jobs.symbol_status(spark, small_dir)
    jobs.generate_signals(spark, small_dir)
    assert first.count() > 0


def test_tables_without_rows(spark, small_dir, scratch):
    folder = without_bars(spark, small_dir, scratch, "false")
    assert jobs.build_features(spark, folder).count() == 0
    assert jobs.bars_ingest(spark, folder).count() == 0
    assert {r["status"] for r in jobs.symbol_status(spark, folder).collect()} == {"no_data"}


def test_text_that_looks_like_a_number_stays_text(spark, scratch):
    stored = materialise(spark, spark.createDataFrame([("0500325",)], "symbol string"), scratch)
    assert stored.first()["symbol"] == "0500325"


def test_a_rewritten_run_leaves_the_others_of_its_day(spark, scratch):
    runs = spark.createDataFrame([(1, "a"), (2, "b")], "run_id long, payload string").withColumn(
        "run_date", F.lit("2024-01-02").cast("date"))
    write_run_documents(runs, scratch)
    write_run_documents(runs.filter("run_id = 2").withColumn("payload", F.lit("c")), scratch)
    assert {(r["run_id"], r["value"]) for r in spark.read.text(scratch).collect()} == {(1, "a"), (2, "c")}


def test_anything_behind_the_json_value_makes_a_payload_invalid(spark):
    good = '{"meta": {"timestamp_ist": "x"}, "signals": []}'
    broken = [good + x for x in (" trailing", "}", "," + good, "] trailing", "],[", "]]", ",1", "} x", '}, "w": {')]
    texts = [good, *broken, "{", "", " ", "],[", None, f" {good}\n"]
    runs = spark.createDataFrame(list(enumerate(texts)), "payload_id long, payload string")
    runs = runs.withColumn("written_at", F.current_timestamp())
    valid = {0, len(texts) - 1}
    assert {r["payload_id"] for r in signals_json_scan(runs).collect()} == valid
    aside = {r["payload_id"] for r in quarantined_payloads(runs).collect()}
    assert aside == set(range(len(texts))) - valid

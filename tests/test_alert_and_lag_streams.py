"""Alerts and arrival delays: the same rows however the streams are cut, stopped or replayed."""

from __future__ import annotations

import os
import shutil

from compare import assert_frames_match, run_sql
from quantlane.plans.signals import evaluate_scores
from quantlane.sources.tables import read_table
from quantlane.streaming import alert_stream, lag_stream
from quantlane.streaming.lag_sql import STREAM_LAG_REPORT_SQL
from test_streaming import _split_file


def alerts_by_loop(spark, folder):
    """Alerts from all scores in order, one symbol after another."""
    rows = evaluate_scores(read_table(spark, folder, "direction_scores"), read_table(spark, folder, "instruments"))
    before, found = {}, set()
    for r in rows.orderBy("run_ts", "score_id").collect():
        state = r["direction"] if r["status"] == "signal" else None
        if state and state != before.get(r["symbol"]):
            found.add((r["score_id"], r["run_id"], r["symbol"], state, before.get(r["symbol"]),
                       f"{r['strike']} {r['option_type']}", r["confidence"]))
        before[r["symbol"]] = state
    return found


def test_alerts_do_not_depend_on_batches_stops_or_replays(spark, small_dir, scratch):
    source, later, work = (os.path.join(scratch, x) for x in ("source", "later", "work"))
    os.makedirs(source), os.makedirs(later)
    parts = _split_file(os.path.join(small_dir, "direction_scores.parquet"), later, "direction_scores", 4, "run_ts")
    instruments = read_table(spark, small_dir, "instruments")
    for part in parts:
        os.rename(part, os.path.join(source, os.path.basename(part)))
        alert_stream.start_signal_alerts(spark, source, instruments, work, max_files=1)
        if part == parts[2]:
            # The stop came after the batch was written, but before the stream noted that: it is replayed.
            for name in ("2", ".2.crc"):
                os.remove(os.path.join(work, "checkpoint", "commits", name))
            alert_stream.start_signal_alerts(spark, source, instruments, work)
    found = [tuple(r) for r in alert_stream.read_alerts(spark, work).collect()]
    assert len(found) == len(set(found)) > 10
    assert set(found) == alerts_by_loop(spark, small_dir)
    # Everything once more in a late batch changes nothing.
    alert_stream.alert_handler(spark, instruments, work)(read_table(spark, small_dir, "direction_scores"), 99)
    assert {tuple(r) for r in alert_stream.read_alerts(spark, work).collect()} == set(found)


def test_a_veto_ends_a_state_and_other_symbols_do_not_matter(spark):
    def scores(*states):
        return spark.createDataFrame([(i, 7, i, s, x, "1 CE", 0.6) for i, (s, x) in enumerate(states)],
                                     "score_id long, run_id long, at long, symbol string, state string, "
                                     "contract string, confidence double").selectExpr("*", "timestamp_seconds(at) AS run_ts")

    up, down = "BULLISH", "BEARISH"
    states = scores(("A", up), ("a", None), ("A", up), ("A", None), ("a", down), ("A", up), ("A", down))
    found = alert_stream.changes(states, spark.createDataFrame([], alert_stream.STANDINGS)).orderBy("score_id").collect()
    assert [(r["score_id"], r["direction"], r["previous"]) for r in found] == [
        (0, up, None), (4, down, None), (5, up, None), (6, down, up)]


def test_lags_equal_one_pass_over_both_tables(spark, small_dir, scratch):
    source, later, work = (os.path.join(scratch, x) for x in ("source", "later", "work"))
    os.makedirs(source), os.makedirs(later)
    bars = _split_file(os.path.join(small_dir, "bars.parquet"), later, "bars", 2, "fetched_at")
    ticks = _split_file(os.path.join(small_dir, "ticks.parquet"), later, "ticks", 2, "received_at")
    for pair in zip(bars, ticks, strict=True):
        for part in pair:
            os.rename(part, os.path.join(source, os.path.basename(part)))
        lag_stream.start_lag_report(spark, source, work, max_files=1)
    # A file that is sent again holds only copies.
    shutil.copyfile(os.path.join(source, os.path.basename(ticks[0])), os.path.join(source, "ticks-again.parquet"))
    lag_stream.start_lag_report(spark, source, work)
    found = lag_stream.read_lags(spark, work).toPandas()
    assert_frames_match(found, run_sql(small_dir, STREAM_LAG_REPORT_SQL), ["feed", "batch_ts"])

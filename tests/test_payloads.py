"""Signal payloads: the document round-trips through the scan; broken documents are set aside."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import types as T

from quantlane.plans.signals import evaluate_scores, ranked_signals, run_payloads, signal_board
from quantlane.schemas import DIRECTION_SCORES, INSTRUMENTS
from quantlane.sources.signal_payloads import quarantined_payloads, signals_json_scan

RUNS = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("written_at", T.TimestampType()),
                     T.StructField("payload", T.StringType())])


def _scores(spark):
    ts = datetime(2026, 3, 2, 5, 0)
    rows = [
        (1, 1, ts, "AAA.NS", ts, 0.30, 0, 730.55, 0.25),
        (2, 1, ts, "BBB.NS", ts, 0.70, 1, 1310.6, 0.30),
        (3, 1, ts, "^XMAIN", ts, 0.65, 0, 2400.0, 0.15),
        (4, 1, ts, "CCC.NS", ts, 0.50, 0, 100.0, 0.2),
        (5, 2, ts, "AAA.NS", ts, 0.50, 0, 730.0, 0.25),
    ]
    return spark.createDataFrame(rows, DIRECTION_SCORES)


def _instruments(spark):
    return spark.createDataFrame([("^XMAIN", "XMAIN", 30, 50, 1), ("AAA.NS", None, 550, None, 2),
                                  ("BBB.NS", "BBB", 250, None, 3)], INSTRUMENTS)


def test_payload_round_trip_and_empty_run(spark):
    scores = _scores(spark)
    ranked = ranked_signals(evaluate_scores(scores, _instruments(spark)))
    payloads = {r.run_id: r for r in run_payloads(scores, ranked).collect()}
    assert payloads[2].n_signals == 0 and json.loads(payloads[2].payload)["signals"] == []
    doc = json.loads(payloads[1].payload)
    assert doc["meta"]["timestamp_ist"] == "2026-03-02 10:30 IST"
    confidences = [s["confidence"] for s in doc["signals"]]
    assert confidences == sorted(confidences, reverse=True)

    runs = spark.createDataFrame([(10, datetime(2026, 3, 2), payloads[1].payload),
                                  (11, datetime(2026, 3, 2), payloads[2].payload)], RUNS)
    scanned = signals_json_scan(runs).orderBy("payload_id", "position").collect()
    signal_rows = [r for r in scanned if r.payload_id == 10]
    assert [r.ticker for r in signal_rows] == [s["ticker"] for s in doc["signals"]]
    assert [r.required_lots for r in signal_rows] == [s["execution_plan"]["required_lots"] for s in doc["signals"]]
    empty = [r for r in scanned if r.payload_id == 11]
    assert len(empty) == 1 and empty[0].position is None


def test_broken_and_loose_documents(spark):
    # Made-up payloads for the test: one truncated, one with a confidence written as text,
    # one without a signals array and one with an empty plan.
    docs = [
        (1, '{"meta": {"timestamp_ist": "2026-03-02 10:30 IST"}, "signals": [{"ticker": "A"'),
        (2, '{"meta": {"timestamp_ist": "x"}, "signals": [{"ticker": "XMAIN", "confidence": "58.4",'
            ' "execution_plan": {}}]}'),
        (3, '{"meta": {"timestamp_ist": "y"}}'),
    ]
    runs = spark.createDataFrame([(i, datetime(2026, 3, 2), p) for i, p in docs], RUNS)
    assert [r.payload_id for r in quarantined_payloads(runs).collect()] == [1]
    rows = {r.payload_id: r for r in signals_json_scan(runs).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].confidence == 58.4 and rows[2].required_lots is None
    assert rows[3].position is None and rows[3].timestamp_ist == "y"
    board = {r.payload_id: r for r in signal_board(signals_json_scan(runs), _instruments(spark)).collect()}
    assert board[2].state == "signal" and board[2].is_index is True
    assert board[3].state == "gated" and board[3].is_index is None


def test_gate_summary_counts_every_score_once(spark):
    from quantlane.plans.signals import gate_status_table, gate_summary

    evaluated = evaluate_scores(_scores(spark), _instruments(spark))
    summary = {r.run_id: r for r in gate_summary(evaluated).collect()}
    status = gate_status_table(evaluated).toPandas()
    for run_id, rows in status.groupby("run_id"):
        r = summary[run_id]
        assert r.n_scores == len(rows)
        assert r.n_signal + r.n_noise_band + r.n_trend_veto + r.n_no_plan + r.n_error == len(rows)
        assert r.n_signal == (rows.status == "signal").sum()
        assert r.n_noise_band == (rows.status == "noise_band").sum()

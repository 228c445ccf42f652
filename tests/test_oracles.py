"""Spark jobs against independent DuckDB statements over the smallest tables."""

from __future__ import annotations

import pytest

from compare import assert_frames_match, run_sql
from quantlane.operators import gates_sql, indicators_sql, options_sql
from quantlane.plans import bar_checks_sql, jobs, signals_sql, snapshots_sql
from quantlane.sources import bars_sql, instruments_sql, ticks_sql

CASES = [
    (jobs.log_return, indicators_sql.LOG_RETURN_SQL, ["symbol", "ts"], 1e-9),
    (jobs.vol_index_features, indicators_sql.VOL_INDEX_FEATURES_SQL, ["symbol", "ts"], 1e-9),
    (jobs.true_range, indicators_sql.TRUE_RANGE_SQL, ["symbol", "ts"], 1e-9),
    (jobs.ewm_mean, indicators_sql.EWM_MEAN_SQL, ["symbol", "ts"], 1e-9),
    (jobs.atr, indicators_sql.ATR_SQL, ["symbol", "ts"], 1e-9),
    (jobs.rsi, indicators_sql.RSI_SQL, ["symbol", "ts"], 1e-9),
    (jobs.rolling_stats, indicators_sql.ROLLING_STATS_SQL, ["symbol", "ts"], 1e-9),
    (jobs.squeeze_factor, indicators_sql.SQUEEZE_FACTOR_SQL, ["symbol", "ts"], 1e-9),
    (jobs.obv, indicators_sql.OBV_SQL, ["symbol", "ts"], 1e-9),
    (jobs.obv_slope, indicators_sql.OBV_SLOPE_SQL, ["symbol", "ts"], 1e-9),
    (jobs.session_vwap, indicators_sql.SESSION_VWAP_SQL, ["symbol", "ts"], 1e-9),
    (jobs.dist_to_vwap, indicators_sql.DIST_TO_VWAP_SQL, ["symbol", "ts"], 1e-9),
    (jobs.ema_pair, indicators_sql.EMA_PAIR_SQL, ["symbol", "ts"], 1e-9),
    (jobs.trend_alignment, indicators_sql.TREND_ALIGNMENT_SQL, ["symbol", "ts"], 1e-9),
    (jobs.forward_return, indicators_sql.FORWARD_RETURN_SQL, ["symbol", "ts"], 1e-9),
    (jobs.direction_label, indicators_sql.DIRECTION_LABEL_SQL, ["symbol", "ts"], 1e-9),
    (jobs.asof_join, indicators_sql.ASOF_JOIN_SQL, ["symbol", "ts"], 1e-9),
    (jobs.vol_index_scan, bars_sql.VOL_INDEX_SCAN_SQL, ["ts"], 1e-9),
    (jobs.bars_ingest, bars_sql.BARS_INGEST_SQL, ["symbol", "ts"], 1e-9),
    (jobs.normalize_columns, bars_sql.NORMALIZE_COLUMNS_SQL, [], 1e-9),
    (jobs.normalize_time, bars_sql.NORMALIZE_TIME_SQL, [], 1e-9),
    (jobs.bars_validation_report, bars_sql.BARS_VALIDATION_REPORT_SQL, ["symbol"], 1e-9),
    (jobs.bars_scan, bars_sql.BARS_SCAN_SQL, ["symbol", "ts"], 1e-9),
    (jobs.vwap_distance_snapshot, snapshots_sql.VWAP_DISTANCE_SNAPSHOT_SQL, ["symbol"], 1e-9),
    (jobs.tick_vwap_snapshot, snapshots_sql.TICK_VWAP_SNAPSHOT_SQL, ["symbol"], 1e-9),
    (jobs.noise_band_filter, gates_sql.NOISE_BAND_FILTER_SQL, ["score_id"], 1e-9),
    (jobs.direction_confidence, gates_sql.DIRECTION_CONFIDENCE_SQL, ["score_id"], 1e-9),
    (jobs.trend_veto, gates_sql.TREND_VETO_SQL, ["score_id"], 1e-9),
    (jobs.select_contracts, signals_sql.SELECT_CONTRACTS_SQL, ["score_id"], 1e-9),
    (jobs.transaction_costs, options_sql.TRANSACTION_COSTS_SQL, ["request_id"], 1e-9),
    # Rounded money and levels: at an exact half step either neighbour is right.
    (jobs.size_positions, options_sql.SIZE_POSITIONS_SQL, ["request_id"], 0.0101),
    (jobs.exit_levels, options_sql.EXIT_LEVELS_SQL, ["request_id"], 0.1001),
    (jobs.instrument_lookup, instruments_sql.INSTRUMENT_LOOKUP_SQL, ["symbol"], 1e-9),
    (jobs.available_symbols, instruments_sql.AVAILABLE_SYMBOLS_SQL, ["symbol"], 1e-9),
    (jobs.market_hours_filter, ticks_sql.MARKET_HOURS_FILTER_SQL, [], 1e-9),
    (jobs.bars_resample, ticks_sql.BARS_RESAMPLE_SQL, ["symbol", "ts"], 1e-9),
    (jobs.relative_volume, bar_checks_sql.RELATIVE_VOLUME_SQL, ["symbol", "ts"], 1e-9),
    (jobs.bars_vs_ticks_report, bar_checks_sql.BARS_VS_TICKS_REPORT_SQL, ["symbol", "session_date"], 1e-9),
    (jobs.score_calibration, bar_checks_sql.SCORE_CALIBRATION_SQL, ["prob_pct"], 1e-9),
]


@pytest.mark.parametrize("job,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql, key, tol):
    assert_frames_match(job(spark, small_dir).toPandas(), run_sql(small_dir, sql), key, abs_tol=tol)

"""Ready-made jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``bars``, ``vol_index_bars``, ``ticks``, ``instruments``, ``option_specs``,
``trade_requests``, ``direction_scores``, ``signal_runs``) and returns a
DataFrame with the columns described in its docstring. Jobs that store
tables write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane import session
from quantlane.functions.timeutil import ntz_literal, to_exchange_time
from quantlane.operators import gates, options, resample
from quantlane.operators import indicators as ind
from quantlane.operators.smoothing import ewm, with_smoothed_indicators
from quantlane.plans import features as feat
from quantlane.plans import backfill, backtest, bar_checks, daily_refresh, model_search, models, outcomes, signals, snapshots
from quantlane.plans import universe as universe_plan
from quantlane.plans.snapshots import vwap_distance_snapshot as _vwap_snapshot
from quantlane.sources import bars as bar_source
from quantlane.sources import instruments, signal_payloads, ticks
from quantlane.sources.tables import read_table
from quantlane.sources.wide_downloads import read_wide_downloads
from quantlane.sources.vol_index import vol_index_scan as _index_scan

ORDER = feat.ORDER


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars clustered by symbol, ready for per-symbol windows."""
    return bar_source.clean_bars(raw_bars(spark, data_dir), cluster_by_symbol=True)


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index_scan(read_table(spark, data_dir, "vol_index_bars"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_features(clean_bars(spark, data_dir), index_series(spark, data_dir))


# --- sources -----------------------------------------------------------------

def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with NaN and infinite prices as null; every row kept."""
    return bar_source.normalize_columns(raw_bars(spark, data_dir))


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, ts_local (exchange wall clock), session_date for every raw bar row."""
    return bar_source.normalize_time(raw_bars(spark, data_dir))


def vol_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """ts, vix_close: one row per index stamp."""
    return index_series(spark, data_dir)


# --- indicators --------------------------------------------------------------

def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("symbol", "ts", *cols)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, log_return for every clean bar."""
    return _keyed(ind.with_log_return(clean_bars(spark, data_dir), ORDER), "log_return")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, true_range for every clean bar."""
    return _keyed(ind.with_true_range(clean_bars(spark, data_dir), ORDER), "true_range")


def ewm_mean(spark: SparkSession, data_dir: str, alpha: float = 1.0 / 14.0) -> DataFrame:
    """symbol, ts, ewm_close: exponential mean of close seeded by the first close."""
    df = ewm(clean_bars(spark, data_dir), {"ewm_close": (F.col("close"), alpha)}, order_by=ORDER)
    return _keyed(df, "ewm_close")


def _smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_smoothed_indicators(ind.with_true_range(clean_bars(spark, data_dir), ORDER), order_by=ORDER)


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, atr_14."""
    df = ind.with_true_range(clean_bars(spark, data_dir), ORDER)
    df = ewm(df, {"atr_14": (F.col("true_range"), 1.0 / 14.0)}, order_by=ORDER)
    return _keyed(df, "atr_14")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, rsi_14."""
    return _keyed(_smoothed(spark, data_dir), "rsi_14")


def ema_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, ema_fast (span 12), ema_slow (span 75)."""
    return _keyed(_smoothed(spark, data_dir), "ema_fast", "ema_slow")


def trend_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, trend_alignment."""
    return _keyed(ind.with_trend_alignment(_smoothed(spark, data_dir)), "trend_alignment")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, bb_mid, bb_std over the last 20 closes."""
    return _keyed(ind.with_rolling_stats(clean_bars(spark, data_dir), order_by=ORDER), "bb_mid", "bb_std")


def squeeze_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, squeeze_factor."""
    df = ind.with_squeeze_factor(ind.with_rolling_stats(clean_bars(spark, data_dir), order_by=ORDER))
    return _keyed(df, "squeeze_factor")


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, obv."""
    return _keyed(ind.with_obv(clean_bars(spark, data_dir), ORDER), "obv")


def obv_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, obv_slope."""
    return _keyed(ind.with_obv_slope(ind.with_obv(clean_bars(spark, data_dir), ORDER), order_by=ORDER), "obv_slope")


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, session_date, vwap."""
    return _keyed(ind.with_session_vwap(clean_bars(spark, data_dir)), "session_date", "vwap")


def dist_to_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, dist_to_vwap."""
    return _keyed(ind.with_dist_to_vwap(ind.with_session_vwap(clean_bars(spark, data_dir))), "dist_to_vwap")


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, forward_return."""
    return _keyed(ind.with_forward_return(clean_bars(spark, data_dir), order_by=ORDER), "forward_return")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, target."""
    df = ind.with_direction_label(ind.with_forward_return(clean_bars(spark, data_dir), order_by=ORDER))
    return _keyed(df, "target")


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, close, vix_close: each clean bar with the last index close at or before it."""
    return _keyed(feat.with_vix(clean_bars(spark, data_dir), index_series(spark, data_dir)), "close", "vix_close")


def vol_index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, vix_level, vix_change."""
    df = feat.with_vix(clean_bars(spark, data_dir), index_series(spark, data_dir))
    return _keyed(ind.with_vol_index_features(df, ORDER), "vix_level", "vix_change")


# --- snapshots ---------------------------------------------------------------

def vwap_distance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, close, vwap, dist_to_vwap, vix_close for each symbol's latest usable bar."""
    return _vwap_snapshot(clean_bars(spark, data_dir), index_series(spark, data_dir))


# --- ingest and scans --------------------------------------------------------

def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw downloads into the bar store and return its clean bars.

    The store lives under the shared folder (``spark.checkpoint.dir``), keyed
    by input folder. It only grows: a rerun adds the same rows again, which changes nothing for readers.
    """
    session.ensure_checkpoint_dir(spark)
    store = session.job_dir(spark, "bar_store", data_dir)
    bar_source.upsert_store(spark, raw_bars(spark, data_dir), store)
    stored = bar_source.read_store(spark, store)
    if stored is None:
        stored = spark.createDataFrame([], bar_source.STORE_SCHEMA)
    return bar_source.store_clean_bars(stored)


def wide_downloads_ingest(spark: SparkSession, downloads: str) -> DataFrame:
    """Clean bars of the wide CSV downloads in a folder: symbol, ts, session_date, prices and volume.

    Rejected bars are written under the shared folder with their reason.
    """
    base = session.job_dir(spark, "wide_downloads", downloads)
    bars = universe_plan.materialise(
        spark, bar_source.assess_bars(read_wide_downloads(spark, downloads)), os.path.join(base, "bars"))
    universe_plan.materialise(spark, bar_source.store_quarantine(bars), os.path.join(base, "quarantine"))
    return bar_source.store_clean_bars(bars).drop("fetched_at")


def bars_scan(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = 60, symbols=None) -> DataFrame:
    """Clean bars of a universe over a lookback ending at ``as_of`` (default: latest clean bar)."""
    return bar_source.bars_scan(raw_bars(spark, data_dir), as_of, lookback_days, symbols)


def bars_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_rows, n_keys, n_rejected, n_clean, n_missing_slots."""
    return bar_source.validation_report(raw_bars(spark, data_dir))


def market_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade prints made between 09:15 and 15:30 exchange time, unchanged."""
    return ticks.market_hours_filter(read_table(spark, data_dir, "ticks"))


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute OHLCV bars (with print counts) from trade prints.

    Prints that cannot enter a bar are written aside with their reason under
    the shared folder.
    """
    prints = read_table(spark, data_dir, "ticks")
    aside = os.path.join(session.job_dir(spark, "bars_resample", data_dir), "invalid_prints")
    ticks.invalid_prints(prints).write.mode("overwrite").parquet(aside)
    return resample.bars_resample(prints)


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, display_name, lot_size, strike_step, universe_pos for every traded symbol."""
    symbols = clean_bars(spark, data_dir).select("symbol").distinct()
    return instruments.instrument_lookup(symbols, read_table(spark, data_dir, "instruments")).select(
        "symbol", "display_name", "lot_size", "strike_step", "universe_pos"
    )


def available_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_bars, available."""
    return instruments.available_symbols(clean_bars(spark, data_dir), index_series(spark, data_dir),
                      read_table(spark, data_dir, "instruments"))


# --- options and sizing ------------------------------------------------------

def price_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """spec_id, is_call, premium for every option spec."""
    return options.price_options(read_table(spark, data_dir, "option_specs"))


def transaction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete trade request: turnover, the six charges, gross and net profit."""
    return options.transaction_costs(read_table(spark, data_dir, "trade_requests"))


def size_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, has_plan and the plan for the smallest lot count reaching the target."""
    return options.size_positions(read_table(spark, data_dir, "trade_requests"))


def exit_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, option_entry, option_target, option_stop."""
    return options.exit_levels(read_table(spark, data_dir, "trade_requests"))


# --- gates and signals from outside scores ----------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "direction_scores")


def _evaluated(spark: SparkSession, data_dir: str, to_store: bool = False) -> DataFrame:
    return signals.evaluate_scores(
        _scores(spark, data_dir), read_table(spark, data_dir, "instruments"), to_store=to_store)


def noise_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, run_id, symbol, prob_up outside the 46-54% band."""
    return gates.noise_band_filter(_scores(spark, data_dir))


def direction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, direction, confidence for scores outside the noise band."""
    return gates.direction_confidence(gates.noise_band_filter(_scores(spark, data_dir)))


def trend_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, run_id, symbol, direction, confidence, trend_alignment of scores the trend allows."""
    return gates.trend_veto(_scores(spark, data_dir))


def select_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, symbol, direction, strike_step, strike, option_type, lot_size."""
    return signals.select_contracts(_evaluated(spark, data_dir))


def signal_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, run_id, symbol, status."""
    return signals.gate_status_table(_evaluated(spark, data_dir))


def signal_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published signal records of the scores that pass every gate."""
    return signals.signal_records(_evaluated(spark, data_dir))


def rank_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, score_id, rank."""
    return signals.rank_signals(_evaluated(spark, data_dir))


def signals_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked flat signal table of every run; also writes it and the per-score status.

    Outputs go to new folders under the shared folder, so a rerun returns
    exactly its own rows. Scores are evaluated once into a table that both
    outputs read.
    """
    out = session.job_dir(spark, "signals_from_scores", data_dir)
    run_date = to_exchange_time(F.col("run_ts")).cast("date")
    evaluated = universe_plan.materialise(
        spark, _evaluated(spark, data_dir).withColumn("run_date", run_date), os.path.join(out, "evaluated"))
    flat = signals.flat_signals(signals.ranked_signals(evaluated).withColumn("run_date", run_date), ["run_date"])
    status = signals.gate_status_table(evaluated, ["run_date"])
    universe_plan.materialise(spark, status, os.path.join(out, "status"))
    return universe_plan.materialise(spark, flat, os.path.join(out, "signals")).drop("run_date")


def signals_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, timestamp_ist, n_signals, payload; writes one document per run and JSON lines."""
    scores = _scores(spark, data_dir)
    out = session.job_dir(spark, "signals_json_sink", data_dir)
    payloads = signals.run_payloads(scores, signals.ranked_signals(_evaluated(spark, data_dir)))
    payloads = universe_plan.materialise(spark, payloads, os.path.join(out, "runs"))
    signal_payloads.write_run_documents(payloads, os.path.join(out, "documents"))
    signal_payloads.write_json_lines(payloads, os.path.join(out, "payloads"))
    return payloads.drop("run_date")


def signals_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per saved signal (or one empty row per signal-less document).

    Documents that are not valid JSON are written aside with their
    payload_id under the shared folder.
    """
    runs = read_table(spark, data_dir, "signal_runs")
    aside = os.path.join(session.job_dir(spark, "signals_json_scan", data_dir), "invalid_payloads")
    signal_payloads.quarantined_payloads(runs).write.mode("overwrite").parquet(aside)
    return signal_payloads.signals_json_scan(runs)


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows of the saved payloads."""
    return signals.signal_board(signal_payloads.signals_json_scan(read_table(spark, data_dir, "signal_runs")), read_table(spark, data_dir, "instruments"))


# --- feature table and its views ---------------------------------------------

def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feature table over all clean bars, also written keyed by symbol and ts."""
    out = os.path.join(session.job_dir(spark, "features", data_dir), "features")
    table = features(spark, data_dir).sortWithinPartitions("symbol", "ts")
    return universe_plan.materialise(spark, table, out).select(*feat.FEATURE_TABLE_COLUMNS)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's downloads changed in the feature table, which is kept and never rebuilt.

    Columns as in :func:`quantlane.plans.daily_refresh.refresh_report`. Dates applied by earlier runs stay.
    """
    store = os.path.join(session.job_dir(spark, "daily_refresh", data_dir), "features")
    index = universe_plan.materialise(spark, index_series(spark, data_dir), f"{store}_index")
    daily_refresh.refresh_all(spark, raw_bars(spark, data_dir), index, store)
    return daily_refresh.refresh_report(spark, store)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_bars, n_kept, n_dropped."""
    return feat.clean_features_report(clean_bars(spark, data_dir), features(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, features (nine doubles), target."""
    return feat.feature_matrix(features(spark, data_dir))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, row_index, n_rows."""
    return feat.order_series(features(spark, data_dir)).select("symbol", "ts", "row_index", "n_rows")


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, row_index, split."""
    return feat.purged_split(features(spark, data_dir)).select("symbol", "ts", "row_index", "split")


def class_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_train, n_labels, eligible."""
    return feat.class_guard(feat.purged_split(features(spark, data_dir)))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, spot, trend_alignment and the eight numeric features of the last feature row."""
    return feat.latest_snapshot(features(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_returns, sigma."""
    return feat.realized_volatility(features(spark, data_dir))


# --- models ------------------------------------------------------------------

def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:

    path = os.path.join(session.job_dir(spark, "model_inputs", data_dir), "split")
    return universe_plan.materialise(spark, models.split_matrix(features(spark, data_dir)), path)


def fit_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_train, base_score, trees: one boosted model per eligible symbol, stored as a table."""
    path = os.path.join(session.job_dir(spark, "direction_models", data_dir), "models")
    return universe_plan.materialise(spark, models.fit_direction_models(_split_rows(spark, data_dir)), path)


def score_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, prob_up for each eligible symbol's latest feature row."""
    split = _split_rows(spark, data_dir)
    return models.score_direction(split, models.fit_direction_models(split))


def direction_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, n_train, n_test, accuracy, log_loss on held-out rows."""
    # Training counts and scores both read the stored models, so each is fitted once.
    return models.direction_model_eval(_split_rows(spark, data_dir), fit_direction_models(spark, data_dir))


def direction_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """max_depth, learning_rate, n_symbols, n_rows, log_loss, base_log_loss, rank of each setting of the model."""
    path = os.path.join(session.job_dir(spark, "direction_model_search", data_dir), "settings")
    return universe_plan.materialise(spark, model_search.compare_settings(_split_rows(spark, data_dir)), path)


# --- the batch signal job ----------------------------------------------------

def _universe(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = 60,
              score_unlabeled: bool = False):
    raw = raw_bars(spark, data_dir)
    all_clean = bar_source.clean_bars(raw)
    base = session.job_dir(spark, "signal_job", data_dir)
    # One pass over all clean bars gives both each symbol's bar count and the
    # latest bar time that the default as_of needs.
    counts = universe_plan.materialise(
        spark,
        all_clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"), F.max("ts").alias("last_ts")),
        os.path.join(base, "bar_counts"),
    )
    if as_of is None:
        # Without any clean bar every symbol ends as 'no_data', whatever the time.
        as_of = counts.agg(F.max("last_ts")).first()[0] or datetime(1970, 1, 1)
    lookback = bar_source.clean_bars(bar_source.scan_window(raw, as_of, lookback_days), cluster_by_symbol=True)
    lookback = lookback.where(F.col("ts") > lookback_start(as_of, lookback_days))
    work = os.path.join(base, as_of.strftime("%Y%m%dT%H%M%S"))
    universe = universe_plan.evaluate_universe(spark, lookback, index_series(spark, data_dir),
                                               read_table(spark, data_dir, "instruments"), work, all_bars=all_clean,
                                               score_unlabeled=score_unlabeled, bar_counts=counts)
    return universe, as_of, work


def lookback_start(as_of, lookback_days: int):
    """The exclusive start of a lookback ending at ``as_of``, as a wall-clock literal."""
    return ntz_literal(as_of - timedelta(days=lookback_days))


def symbol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, status for every symbol in instruments or in clean bars."""
    return universe_plan.symbol_status(_universe(spark, data_dir)[0])


def generate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One priced, sized signal row per symbol whose status is 'signal'."""
    return universe_plan.generate_signals(_universe(spark, data_dir)[0])


def publish_signals(spark: SparkSession, data_dir: str, as_of=None, score_unlabeled: bool = False) -> DataFrame:
    """timestamp_ist, n_signals, payload; writes the payload document and the status table.

    ``score_unlabeled`` scores each symbol's newest bar instead of its last
    labeled one (see :func:`quantlane.plans.universe.evaluate_universe`).
    """
    universe, as_of, work = _universe(spark, data_dir, as_of, score_unlabeled=score_unlabeled)
    universe = universe_plan.materialise(spark, universe, os.path.join(work, "universe"))
    universe_plan.symbol_status(universe).write.mode("overwrite").parquet(os.path.join(work, "symbol_status"))
    payload = universe_plan.publish_payload(universe, as_of)
    out = os.path.join(os.path.dirname(work), "payload")
    payload.select("payload").coalesce(1).write.mode("overwrite").text(out)
    return payload


def signal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's status and ranked signal at every past refresh, keyed by run_id and symbol.

    Each symbol gets one model per session, fitted on earlier sessions only; see
    :mod:`quantlane.plans.backfill`.
    """
    base = session.job_dir(spark, "signal_backfill", data_dir)
    table = feat.build_features(clean_bars(spark, data_dir), index_series(spark, data_dir), require_label=False)
    table = universe_plan.materialise(spark, table, os.path.join(base, "features"))
    scores = universe_plan.materialise(spark, backfill.score_sessions(table), os.path.join(base, "scores"))
    replayed = backfill.replay_signals(table, scores, read_table(spark, data_dir, "instruments"))
    return universe_plan.materialise(spark, replayed, os.path.join(base, "runs"))


# --- bars built from trade prints ----------------------------------------------

def tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of market-hours bars resampled from trade prints."""
    return snapshots.tick_features(read_table(spark, data_dir, "ticks"), index_series(spark, data_dir))


def tick_vwap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traded symbol, latest usable tick-built close vs. session VWAP, with the index value."""
    return snapshots.tick_vwap_snapshot(read_table(spark, data_dir, "ticks"), index_series(spark, data_dir))


def gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_id, n_scores, n_signal, n_noise_band, n_trend_veto, n_no_plan, n_error, mean_confidence."""
    return signals.gate_summary(_evaluated(spark, data_dir))


def direction_model_eval_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, session_date, n_test, accuracy, log_loss for every held-out session."""
    split = _split_rows(spark, data_dir)
    return models.direction_model_eval_by_session(split, models.fit_direction_models(split))


def tick_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, session_date, n_prints, n_late, delay percentiles, late_share of the trade prints."""
    return ticks.arrival_report(read_table(spark, data_dir, "ticks"))


# --- signals and scores against later prices ------------------------------------

def past_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score that passes all gates, with its contract, unrounded premium and quantity, stored once."""
    path = os.path.join(session.job_dir(spark, "past_signals", data_dir), "signals")
    found = _evaluated(spark, data_dir, to_store=True).select(
        "score_id", "run_id", "run_ts", "symbol", "strike", "option_type", "sigma", "premium",
        (F.col("lots").cast("long") * F.col("lot_size").cast("long")).alias("required_qty"), "status")
    return universe_plan.materialise(spark, found, path).where("status = 'signal'").drop("status")


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_id, run_id, symbol, outcome, exit_ts, exit_premium, net_profit of every past signal."""
    bars = bar_source.clean_bars(raw_bars(spark, data_dir))
    return outcomes.signal_outcomes(past_signals(spark, data_dir), bars)


def trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, what an account would have earned that traded past signals, one at a time for each symbol.

    Columns as in :func:`quantlane.plans.backtest.account_by_date`. The trades are written under the shared folder.
    """
    found = past_signals(spark, data_dir)
    ended = outcomes.signal_outcomes(found, bar_source.clean_bars(raw_bars(spark, data_dir)))
    path = os.path.join(session.job_dir(spark, "trading_backtest", data_dir), "trades")
    return backtest.account_by_date(universe_plan.materialise(spark, backtest.taken_trades(found, ended), path))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """prob_pct, n_scores, n_matched, mean_prob_up, up_share, mean_forward_return."""
    return outcomes.score_calibration(_scores(spark, data_dir), forward_return(spark, data_dir))


# --- checks of bars ---------------------------------------------------------------

def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol, ts, volume, n_earlier, usual_volume, relative_volume for every clean bar."""
    return bar_checks.relative_volume(bar_source.clean_bars(raw_bars(spark, data_dir)))


def bars_vs_ticks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and session, how vendor bars differ from bars made from trade prints.

    The bars that leave out prints or are short of volume are written under the
    shared folder with both sources' values.
    """
    prints = resample.bars_resample(read_table(spark, data_dir, "ticks"))
    base = session.job_dir(spark, "bars_vs_ticks", data_dir)
    matched = universe_plan.materialise(spark, bar_checks.match_with_prints(
        bar_source.clean_bars(raw_bars(spark, data_dir)), prints), os.path.join(base, "matched"))
    universe_plan.materialise(spark, bar_checks.wrong_bars(matched), os.path.join(base, "wrong_bars"))
    return bar_checks.bars_vs_prints_report(matched)

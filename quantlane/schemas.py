"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

VOL_INDEX_BARS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("strike_step", T.IntegerType()),
    T.StructField("universe_pos", T.LongType()),
])

OPTION_SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("strike", T.DoubleType()),
    T.StructField("time_to_expiry", T.DoubleType()),
    T.StructField("risk_free_rate", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("option_type", T.StringType()),
])

TRADE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("entry_price", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("lots", T.IntegerType()),
    T.StructField("target_net_profit", T.DoubleType()),
    T.StructField("target_move_pct", T.DoubleType()),
])

DIRECTION_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("prob_up", T.DoubleType()),
    T.StructField("trend_alignment", T.IntegerType()),
    T.StructField("spot", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
])

SIGNAL_RUNS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "ticks": TICKS,
    "bars": RAW_BARS,
    "vol_index_bars": VOL_INDEX_BARS,
    "instruments": INSTRUMENTS,
    "option_specs": OPTION_SPECS,
    "trade_requests": TRADE_REQUESTS,
    "direction_scores": DIRECTION_SCORES,
    "signal_runs": SIGNAL_RUNS,
}

EXECUTION_PLAN = T.StructType([
    T.StructField("required_lots", T.IntegerType()),
    T.StructField("required_qty", T.LongType()),
    T.StructField("capital_required", T.DoubleType()),
    T.StructField("gross_profit", T.DoubleType()),
    T.StructField("total_taxes_fees", T.DoubleType()),
    T.StructField("net_profit", T.DoubleType()),
])

PLAN_FIELDS = tuple(f.name for f in EXECUTION_PLAN.fields)

# Published signal record, in output key order.
SIGNAL_FIELDS = (
    "ticker", "spot", "direction", "contract", "confidence",
    "option_entry", "option_target", "option_stop", "lot_size", "execution_plan",
)

"""From direction probabilities to ranked, priced and sized signal records and payloads.

Every step after the instrument lookup is a projection of one score row, so
any number of refresh runs and symbols is handled in one pass. Only the
ranking and the payload need the rows of one run together, and a run holds
at most one score per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.timeutil import format_stamp, to_exchange_time
from quantlane.operators import gates
from quantlane.operators import options as opt
from quantlane.schemas import PLAN_FIELDS, SIGNAL_FIELDS
from quantlane.sources.instruments import instrument_lookup


def evaluate_scores(scores: DataFrame, instruments: DataFrame, *, low: float = config.NOISE_LOW,
                    high: float = config.NOISE_HIGH, time_to_expiry: float = config.TIME_TO_EXPIRY,
                    rate: float = config.RISK_FREE_RATE, target: float = config.TARGET_NET_PROFIT,
                    move: float = config.TARGET_MOVE, floor: float = config.PRICE_FLOOR,
                    to_store: bool = False) -> DataFrame:
    """Every score with its direction, contract, premium, lot count, plan and status.

    ``scores`` needs ``symbol, prob_up, trend_alignment, spot, sigma``; other
    columns pass through. The premium is priced for the contract the
    direction implies; sizing uses the unrounded premium.

    With ``to_store`` all formulas are compiled, which is much faster for many scores. Then store the rows before
    filtering them: a filter on the status would repeat the formulas in every place that uses their values.
    """
    df = instrument_lookup(scores, instruments)
    p = F.col("prob_up")
    df = df.withColumns({
        "direction": F.when(p.isNotNull(), gates.direction(p, high)),
        "confidence": gates.confidence(p, high),
        "strike_step_used": opt.strike_step("spot", "strike_step"),
    })
    df = df.withColumns({
        "strike": opt.atm_strike("spot", "strike_step_used"),
        "option_type": F.when(F.col("direction").isNotNull(), opt.option_type("direction")),
    })
    contract = (F.col("spot"), F.col("strike").cast("double"), F.lit(time_to_expiry), F.lit(rate), F.col("sigma"),
                F.col("option_type") == "CE", floor)
    sizing = ("premium", "lot_size", F.lit(target), F.lit(move))
    if to_store:
        df = opt.with_required_lots(opt.with_premium(df, "premium", *contract), "lots", *sizing)
    else:
        df = df.withColumn("premium", opt.premium(*contract)).withColumn("lots", opt.required_lots(*sizing))
    df = df.withColumn("status", gates.gate_status(p, "trend_alignment", "premium", "lots", low, high))
    return df.withColumn("execution_plan", opt.plan_struct("premium", "lot_size", "lots", F.lit(move)))


def gate_status_table(evaluated: DataFrame, extra=()) -> DataFrame:
    """score_id, run_id, symbol, status (plus any ``extra`` columns)."""
    return evaluated.select("score_id", "run_id", "symbol", "status", *extra)


def select_contracts(evaluated: DataFrame) -> DataFrame:
    """score_id, symbol, direction, strike_step, strike, option_type, lot_size for scores with a probability."""
    return evaluated.where(F.col("prob_up").isNotNull()).select(
        "score_id", "symbol", "direction", F.col("strike_step_used").alias("strike_step"),
        "strike", "option_type", "lot_size",
    )


def record_columns(move: float = config.TARGET_MOVE) -> dict[str, Column]:
    """The published fields of a signal, from an evaluated row."""
    levels = opt.exit_levels_columns(F.col("premium"), F.lit(move))
    return {
        "ticker": F.col("display_name"),
        "spot": F.round("spot", 2),
        "direction": F.col("direction"),
        "contract": F.concat_ws(" ", F.col("strike").cast("string"), F.col("option_type")),
        "confidence": F.round(F.col("confidence") * 100.0, 1),
        **levels,
        "lot_size": F.col("lot_size"),
        "execution_plan": F.col("execution_plan"),
    }


def signal_records(evaluated: DataFrame, move: float = config.TARGET_MOVE, keys=("score_id", "run_id")) -> DataFrame:
    """Rows that pass every gate, shaped as published signal records."""
    cols = record_columns(move)
    return evaluated.where(F.col("status") == "signal").select(
        *keys, *[cols[k].alias(k) for k in SIGNAL_FIELDS]
    )


def rank_within(df: DataFrame, partition: str = "run_id") -> Column:
    """1-based rank by rounded confidence (desc), then listing order, then symbol."""
    w = Window.partitionBy(partition).orderBy(
        F.col("confidence").desc(), F.col("universe_pos").asc_nulls_last(), F.col("symbol").asc()
    )
    return F.row_number().over(w).cast("int")


def ranked_signals(evaluated: DataFrame, move: float = config.TARGET_MOVE) -> DataFrame:
    """Signal records with their rank inside each run, and the ranking inputs."""
    cols = record_columns(move)
    sig = evaluated.where(F.col("status") == "signal").select(
        "run_id", "run_ts", "score_id", "symbol", "universe_pos",
        *[cols[k].alias(k) for k in SIGNAL_FIELDS],
    )
    return sig.withColumn("rank", rank_within(sig))


def rank_signals(evaluated: DataFrame) -> DataFrame:
    """run_id, score_id, rank."""
    return ranked_signals(evaluated).select("run_id", "score_id", "rank")


def flat_signals(ranked: DataFrame, extra=()) -> DataFrame:
    """The ranked signal table: one flat row per signal, plan fields as columns."""
    return ranked.select(
        "run_id", "rank", "score_id", "symbol",
        *[c for c in SIGNAL_FIELDS if c != "execution_plan"],
        *[F.col(f"execution_plan.{f}").alias(f) for f in PLAN_FIELDS],
        *extra,
    )


def payload_json(stamp: Column, signals: Column) -> Column:
    """The published document ``{"meta": {"timestamp_ist": ...}, "signals": [...]}``."""
    doc = F.struct(F.struct(stamp.alias("timestamp_ist")).alias("meta"), signals.alias("signals"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def run_payloads(scores: DataFrame, ranked: DataFrame, zone: str = config.EXCHANGE_ZONE) -> DataFrame:
    """run_id, timestamp_ist, n_signals, payload: one document per run, signals in rank order.

    Runs whose scores produced no signal still get a document with an empty
    array. A run's array holds at most one entry per symbol.
    """
    runs = scores.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    record = F.struct(*[F.col(k) for k in SIGNAL_FIELDS])
    per_run = ranked.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), record.alias("r")))).alias("_sigs")
    ).select("run_id", F.transform("_sigs", lambda e: e["r"]).alias("signals"))
    empty = F.array().cast(per_run.schema["signals"].dataType)
    joined = runs.join(per_run, "run_id", "left").withColumn("signals", F.coalesce(F.col("signals"), empty))
    stamp = format_stamp(to_exchange_time("run_ts", zone))
    return joined.select(
        "run_id",
        stamp.alias("timestamp_ist"),
        F.size("signals").cast("int").alias("n_signals"),
        payload_json(stamp, F.col("signals")).alias("payload"),
        to_exchange_time("run_ts", zone).cast("date").alias("run_date"),
    )


def signal_board(scan_rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Dashboard rows: one card per saved signal, or a 'gated' row for a run without signals.

    ``is_index`` marks tickers that are the display name of a market index
    (an instrument whose symbol starts with '^'); it is null on gated rows.
    """
    from quantlane.sources.instruments import display_name

    index_names = (
        instruments.where(F.col("symbol").startswith(config.INDEX_PREFIX))
        .select(display_name(F.col("symbol"), F.col("display_name")).alias("_index_name"))
        .distinct()
    )
    gated = F.col("position").isNull()
    joined = scan_rows.join(index_names, scan_rows["ticker"] == index_names["_index_name"], "left")
    return joined.select(
        "payload_id", "position", "timestamp_ist",
        F.when(gated, F.lit("gated")).otherwise(F.lit("signal")).alias("state"),
        "ticker",
        F.when(~gated, F.col("_index_name").isNotNull()).alias("is_index"),
        "direction", "confidence", "contract", "required_lots", "required_qty", "capital_required",
        "total_taxes_fees", "net_profit", "option_entry", "option_target", "option_stop",
    )


GATE_STATUSES = ("signal", "noise_band", "trend_veto", "no_plan", "error")


def gate_summary(evaluated: DataFrame) -> DataFrame:
    """Per refresh run: how many scores stop at each gate, and the mean published confidence.

    One pass grouped by run: each status is a conditional count, so no
    pivot values need to be discovered first.
    """
    status = F.col("status")
    signal = status == "signal"
    counts = [F.count(F.when(status == s, F.lit(1))).cast("long").alias(f"n_{s}") for s in GATE_STATUSES]
    return evaluated.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_scores"),
        *counts,
        F.avg(F.when(signal, F.round(F.col("confidence") * 100.0, 1))).alias("mean_confidence"),
    )

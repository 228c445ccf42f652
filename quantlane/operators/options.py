"""At-the-money strike selection, Black-Scholes pricing, fees and position sizing.

Everything is a column expression evaluated in the JVM over any number of
contracts or trades; no Python runs per row. Expensive intermediate values
(the premium, the normal CDF argument, the lot count) are bound once with
:func:`quantlane.functions.numeric.let`, so composing pricing, sizing and
gating keeps the expression tree linear in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane import config
from quantlane.functions.numeric import let_fields, plain_norm_cdf


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- strikes -----------------------------------------------------------------

def strike_step(spot: Column | str, fixed_step: Column | str | None = None) -> Column:
    """The instrument's fixed step, else 100 above 2000, 50 above 1000, else 10."""
    s = _col(spot)
    tiered = F.lit(config.STRIKE_STEP_FLOOR)
    for threshold, step in reversed(config.STRIKE_STEP_TIERS):
        tiered = F.when(s > threshold, F.lit(step)).otherwise(tiered)
    tiered = tiered.cast("int")
    return tiered if fixed_step is None else F.coalesce(_col(fixed_step).cast("int"), tiered)


def atm_strike(spot: Column | str, step: Column | str) -> Column:
    """Nearest multiple of the step, the quotient rounded half to even, as a whole number."""
    st = _col(step)
    return (F.rint(F.try_divide(_col(spot), st)) * st).cast("long")


def option_type(direction: Column | str) -> Column:
    """'CE' (call) for a bullish view, 'PE' (put) for a bearish one."""
    return F.when(_col(direction) == "BULLISH", F.lit("CE")).otherwise(F.lit("PE"))


# --- pricing -----------------------------------------------------------------

def premium(spot, strike, t, r, sigma, is_call, floor: float = config.PRICE_FLOOR) -> Column:
    """European Black-Scholes premium without dividends, floored at ``floor``.

    With ``sigma <= 0`` or ``t <= 0`` the premium is the intrinsic value,
    with no floor. Null when spot or sigma is null, or when spot or strike is
    not positive on the formula path (the log and ratio are undefined there).
    """
    return let_fields(
        lambda S, K, t, r, v, call: _premium(S, K, t, r, v, call, floor),
        S=_col(spot), K=_col(strike).cast("double"), t=_col(t), r=_col(r), v=_col(sigma), call=_col(is_call),
    )


def _premium(S, K, t, r, v, call, floor):
    d1 = _d1(S, K, t, r, v)
    value = let_fields(lambda d1, d2: _black_scholes(S, K, t, r, call, d1, d2), d1=d1, d2=d1 - v * F.sqrt(t))
    return _floored(S, K, t, v, call, value, floor)


def _d1(S, K, t, r, v):
    """Null where the formula is undefined, so that it can be evaluated for every row."""
    usable = (S > 0) & (K > 0) & (v > 0) & (t > 0)
    return F.when(usable, F.try_divide(F.log(S / K) + (r + v * v * 0.5) * t, v * F.sqrt(t)))


def _black_scholes(S, K, t, r, call, d1, d2):
    disc = K * F.exp(-r * t)
    call_value = S * plain_norm_cdf(d1) - disc * plain_norm_cdf(d2)
    put_value = disc * plain_norm_cdf(-d2) - S * plain_norm_cdf(-d1)
    return F.when(call, call_value).otherwise(put_value)


def _floored(S, K, t, v, call, value, floor):
    """The premium from the formula's value and the rules around it."""
    intrinsic = F.when(call, F.greatest(F.lit(0.0), S - K)).otherwise(F.greatest(F.lit(0.0), K - S))
    return (
        F.when(S.isNull() | v.isNull(), F.lit(None).cast("double"))
        .when((v <= 0) | (t <= 0), intrinsic)
        .when((S > 0) & (K > 0), F.greatest(F.lit(floor), value))
    )


def with_premium(df: DataFrame, name: str, spot, strike, t, r, sigma, is_call,
                 floor: float = config.PRICE_FLOOR) -> DataFrame:
    """``df`` with the premium of :func:`premium` as a column.

    One projection per value that later steps use several times keeps the formulas in compiled code, which matters
    where many rows are priced. Java only interprets long methods, so the formula is stated once for calls and
    puts: a put is worth the call's formula with all signs turned. Without nulls its code is a third as long.
    """
    given = {"_S": _col(spot), "_K": _col(strike).cast("double"), "_t": _col(t), "_r": _col(r), "_v": _col(sigma),
             "_call": _col(is_call)}
    S, K, t, r, v, call, d1, d2 = (F.col(c) for c in (*given, "_d1", "_d2"))
    priced = df.withColumns(given).withColumn("_d1", _d1(S, K, t, r, v)).withColumn("_d2", d1 - v * F.sqrt(t))
    priced = priced.withColumns({
        f"_x{i}": F.coalesce(F.when(call, d).otherwise(-d), F.lit(0.0)) for i, d in ((1, d1), (2, d2))})
    priced = priced.withColumns({f"_a{i}": F.abs(f"_x{i}") for i in (1, 2)})
    priced = priced.withColumns({f"_n{i}": plain_norm_cdf(F.col(f"_x{i}"), F.col(f"_a{i}")) for i in (1, 2)})
    priced = priced.withColumn("_value", S * F.col("_n1") - K * F.exp(-r * t) * F.col("_n2"))
    value = F.when(d2.isNotNull(), F.when(call, F.col("_value")).otherwise(-F.col("_value")))
    return priced.withColumn(name, _floored(S, K, t, v, call, value, floor)).drop(
        *given, "_d1", "_d2", *[f"_{k}{i}" for k in "xan" for i in (1, 2)], "_value")


def price_options(specs: DataFrame, floor: float = config.PRICE_FLOOR) -> DataFrame:
    """spec_id, is_call, premium. Only option_type exactly 'CE' is a call."""
    specs = specs.withColumn("is_call", F.coalesce(F.col("option_type") == "CE", F.lit(False)))
    return with_premium(specs, "premium", "spot", "strike", "time_to_expiry", "risk_free_rate", "sigma", "is_call",
                        floor).select("spec_id", "is_call", "premium")


# --- fees and sizing ----------------------------------------------------------

def trade_costs(entry_price, lot_size, lots, move) -> dict[str, Column]:
    """Round-trip turnover, the six charges and profit for ``lots`` lots at a ``move`` gain."""
    p, lot, n, m = (_col(x) for x in (entry_price, lot_size, lots, move))
    return round_trip_costs(p, p * (F.lit(1.0) + m), n.cast("long") * lot.cast("long"))


def round_trip_costs(buy_price, sell_price, quantity) -> dict[str, Column]:
    """Turnover, the six charges and profit of ``quantity`` bought at one price and sold at another."""
    qty = _col(quantity)
    buy = _col(buy_price) * qty
    sell = _col(sell_price) * qty
    turnover = buy + sell
    gross = sell - buy
    brokerage = F.lit(config.BROKERAGE)
    stt = sell * config.STT_RATE
    exchange = turnover * config.EXCHANGE_RATE
    regulator = turnover * config.REGULATOR_RATE
    stamp = buy * config.STAMP_RATE
    gst = (brokerage + exchange + regulator) * config.GST_RATE
    total = brokerage + stt + exchange + regulator + stamp + gst
    return {
        "qty": qty, "buy_turnover": buy, "sell_turnover": sell, "gross_profit": gross,
        "brokerage": brokerage, "stt": stt, "exchange_fee": exchange, "regulator_fee": regulator,
        "stamp_duty": stamp, "gst": gst, "total_taxes_fees": total, "net_profit": gross - total,
    }


def transaction_costs(trades: DataFrame) -> DataFrame:
    """Cost breakdown for each request with price, lot size, lots and move all present."""
    complete = trades.where(
        F.col("entry_price").isNotNull() & F.col("lot_size").isNotNull()
        & F.col("lots").isNotNull() & F.col("target_move_pct").isNotNull()
    )
    costs = trade_costs("entry_price", "lot_size", "lots", "target_move_pct")
    return complete.select("request_id", *[v.alias(k) for k, v in costs.items()])


def _cost_rate(move: Column) -> Column:
    """Charges per unit of buy turnover, apart from the fixed brokerage."""
    per_turnover = config.EXCHANGE_RATE + config.REGULATOR_RATE
    return (
        F.lit(config.STT_RATE) * (F.lit(1.0) + move)
        + F.lit((1.0 + config.GST_RATE) * per_turnover) * (F.lit(2.0) + move)
        + F.lit(config.STAMP_RATE)
    )


def required_lots(entry_price, lot_size, target, move, max_lots: int = config.MAX_LOTS) -> Column:
    """Smallest lot count in ``1..max_lots`` whose net profit reaches ``target``, else null.

    Net profit is linear in the lot count: ``net(L) = L * k - F`` with ``k``
    the per-lot margin and ``F`` the fixed brokerage with its tax. The closed
    form gives a candidate; its neighbours are checked with the exact cost
    formula so floating-point error at a boundary cannot move the answer.
    """
    return let_fields(
        lambda p, lot, T, m: _required_lots(p, lot, T, m, max_lots),
        p=_col(entry_price).cast("double"), lot=_col(lot_size).cast("long"),
        T=_col(target).cast("double"), m=_col(move).cast("double"),
    )


def with_required_lots(df: DataFrame, name: str, entry_price, lot_size, target, move,
                       max_lots: int = config.MAX_LOTS) -> DataFrame:
    """``df`` with the lot count of :func:`required_lots` as a column, in compiled code like :func:`with_premium`."""
    given = {"_p": _col(entry_price).cast("double"), "_lot": _col(lot_size).cast("long"),
             "_T": _col(target).cast("double"), "_m": _col(move).cast("double")}
    p, lot, T, m = (F.col(c) for c in given)
    sized = df.withColumns(given)
    sized = sized.withColumn("_guess", _lots_guess(p, lot, T, m, max_lots))
    return sized.withColumn(name, _checked_lots(F.col("_guess"), p, lot, T, m, max_lots)).drop(*given, "_guess")


def _required_lots(p, lot, T, m, max_lots):
    return let_fields(lambda guess: _checked_lots(guess, p, lot, T, m, max_lots),
                      guess=_lots_guess(p, lot, T, m, max_lots))


def _lots_guess(p, lot, T, m, max_lots):
    fixed = config.BROKERAGE * (1.0 + config.GST_RATE)
    k = p * lot.cast("double") * (m - _cost_rate(m))
    guess = F.when(k > 0, F.least(F.ceil((T + fixed) / k), F.lit(max_lots + 2))).otherwise(F.lit(1))
    return F.greatest(guess.cast("long"), F.lit(1))


def _checked_lots(guess, p, lot, T, m, max_lots):
    """The first of the guess and its neighbours that reaches the target by the exact formula."""
    def ok(L: Column) -> Column:
        net = trade_costs(p, lot, L, m)["net_profit"]
        return (L >= 1) & (L <= max_lots) & (net >= T)

    lower, upper = guess - 1, guess + 1
    pick = F.when(ok(lower), lower).when(ok(guess), guess).when(ok(upper), upper)
    missing = p.isNull() | lot.isNull() | m.isNull() | T.isNull()
    return F.when(~missing, pick).cast("int")


def plan_struct(entry_price, lot_size, lots, move) -> Column:
    """Lots, quantity, capital, gross, fees and net for ``lots`` lots; null without lots."""
    return let_fields(_plan, p=_col(entry_price).cast("double"), lot=_col(lot_size), n=_col(lots), m=_col(move))


def _plan(p, lot, n, m):
    return F.when(n.isNotNull(), F.struct(*[v.alias(k) for k, v in _plan_columns(p, lot, n, m).items()]))


def _plan_columns(p, lot, n, m) -> dict[str, Column]:
    costs = trade_costs(p, lot, n, m)
    return {
        "required_lots": n.cast("int"),
        "required_qty": costs["qty"],
        "capital_required": F.round(costs["buy_turnover"], 2),
        "gross_profit": F.round(costs["gross_profit"], 2),
        "total_taxes_fees": F.round(costs["total_taxes_fees"], 2),
        "net_profit": F.round(costs["net_profit"], 2),
    }


def size_positions(trades: DataFrame, max_lots: int = config.MAX_LOTS) -> DataFrame:
    """request_id, has_plan and the plan columns for the smallest lot count reaching the target."""
    p, lot, T, m, n = (F.col(c) for c in ("p", "lot", "T", "m", "n"))
    sized = trades.select(
        "request_id", F.col("entry_price").cast("double").alias("p"), F.col("lot_size").cast("long").alias("lot"),
        F.col("target_net_profit").cast("double").alias("T"), F.col("target_move_pct").cast("double").alias("m"),
    )
    sized = with_required_lots(sized, "n", p, lot, T, m, max_lots)
    plan = {k: F.when(n.isNotNull(), v).alias(k) for k, v in _plan_columns(p, lot, n, m).items()}
    return sized.select("request_id", n.isNotNull().alias("has_plan"), *plan.values())


def exit_levels_columns(entry_price, move, stop: float = config.STOP_FACTOR) -> dict[str, Column]:
    """Entry, target and stop prices to 1 decimal, each from the unrounded premium."""
    p, m = _col(entry_price), _col(move)
    return {
        "option_entry": F.round(p, 1),
        "option_target": F.round(p * (F.lit(1.0) + m), 1),
        "option_stop": F.round(p * stop, 1),
    }


def exit_levels(trades: DataFrame) -> DataFrame:
    """request_id, option_entry, option_target, option_stop for requests with a price."""
    cols = exit_levels_columns("entry_price", "target_move_pct")
    return trades.where(F.col("entry_price").isNotNull()).select(
        "request_id", *[v.alias(k) for k, v in cols.items()]
    )

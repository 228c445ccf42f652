"""Reference SQL (DuckDB) for fees, sizing and exit levels.

Rounding goes through an exact decimal of the double, so a value just
below a half step rounds down as it does in exact arithmetic.

Sizing is a brute-force search over every lot count from 1 to 500, so it
checks the closed form used by the Spark operator independently.
"""

def _round(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


_COSTS = """
    40 + sell * 0.0015 + (buy + sell) * 0.0003503 + (buy + sell) * 0.000001 + buy * 0.00003
       + (40 + (buy + sell) * 0.0003503 + (buy + sell) * 0.000001) * 0.18"""

TRANSACTION_COSTS_SQL = f"""
WITH t AS (
    SELECT request_id, CAST(lots AS BIGINT) * lot_size AS qty,
           entry_price * (CAST(lots AS BIGINT) * lot_size) AS buy,
           (entry_price * (1 + target_move_pct)) * (CAST(lots AS BIGINT) * lot_size) AS sell
    FROM trade_requests
    WHERE entry_price IS NOT NULL AND lot_size IS NOT NULL AND lots IS NOT NULL AND target_move_pct IS NOT NULL
)
SELECT request_id, qty, buy AS buy_turnover, sell AS sell_turnover, sell - buy AS gross_profit,
       CAST(40 AS DOUBLE) AS brokerage, sell * 0.0015 AS stt, (buy + sell) * 0.0003503 AS exchange_fee,
       (buy + sell) * 0.000001 AS regulator_fee, buy * 0.00003 AS stamp_duty,
       (40 + (buy + sell) * 0.0003503 + (buy + sell) * 0.000001) * 0.18 AS gst,
       {_COSTS.strip()} AS total_taxes_fees,
       (sell - buy) - ({_COSTS.strip()}) AS net_profit
FROM t
"""

SIZE_POSITIONS_SQL = f"""
WITH cand AS (
    SELECT t.request_id, t.target_net_profit, r.L, CAST(r.L AS BIGINT) * t.lot_size AS qty,
           t.entry_price * (CAST(r.L AS BIGINT) * t.lot_size) AS buy,
           (t.entry_price * (1 + t.target_move_pct)) * (CAST(r.L AS BIGINT) * t.lot_size) AS sell
    FROM trade_requests t, range(1, 501) r(L)
    WHERE t.entry_price IS NOT NULL AND t.lot_size IS NOT NULL AND t.target_move_pct IS NOT NULL
),
c AS (SELECT *, sell - buy AS gross, {_COSTS.strip()} AS fees FROM cand),
best AS (
    SELECT request_id, min(L) AS L FROM c WHERE gross - fees >= target_net_profit GROUP BY request_id
)
SELECT t.request_id, b.L IS NOT NULL AS has_plan, CAST(b.L AS INTEGER) AS required_lots,
       c.qty AS required_qty, {_round("c.buy", 2)} AS capital_required, {_round("c.gross", 2)} AS gross_profit,
       {_round("c.fees", 2)} AS total_taxes_fees, {_round("c.gross - c.fees", 2)} AS net_profit
FROM trade_requests t
LEFT JOIN best b ON b.request_id = t.request_id
LEFT JOIN c ON c.request_id = b.request_id AND c.L = b.L
"""

EXIT_LEVELS_SQL = f"""
SELECT request_id, {_round("entry_price", 1)} AS option_entry,
       {_round("entry_price * (1 + target_move_pct)", 1)} AS option_target,
       {_round("entry_price * 0.85", 1)} AS option_stop
FROM trade_requests
WHERE entry_price IS NOT NULL
"""

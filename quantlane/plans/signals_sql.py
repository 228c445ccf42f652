"""Reference SQL (DuckDB) for contract selection over direction scores."""

SELECT_CONTRACTS_SQL = """
WITH s AS (
    SELECT d.score_id, d.symbol, d.spot,
           CASE WHEN d.prob_up >= 0.54 THEN 'BULLISH' ELSE 'BEARISH' END AS direction,
           CAST(coalesce(i.strike_step,
                         CASE WHEN d.spot > 2000 THEN 100 WHEN d.spot > 1000 THEN 50 ELSE 10 END) AS INTEGER) AS step,
           CAST(coalesce(i.lot_size, 25) AS INTEGER) AS lot_size
    FROM direction_scores d LEFT JOIN instruments i ON i.symbol = d.symbol
    WHERE d.prob_up IS NOT NULL
)
SELECT score_id, symbol, direction, step AS strike_step,
       CAST(round_even(spot / step, 0) * step AS BIGINT) AS strike,
       CASE WHEN direction = 'BULLISH' THEN 'CE' ELSE 'PE' END AS option_type,
       lot_size
FROM s
"""

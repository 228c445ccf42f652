"""Reference SQL (DuckDB) for the instrument lookup and symbol availability."""

from quantlane.sources.bars_sql import CLEAN_BARS_CTE, INDEX_CTE

INSTRUMENT_LOOKUP_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
s AS (SELECT DISTINCT symbol FROM clean)
SELECT s.symbol, coalesce(i.display_name, replace(s.symbol, '.NS', '')) AS display_name,
       CAST(coalesce(i.lot_size, 25) AS INTEGER) AS lot_size, i.strike_step, i.universe_pos
FROM s LEFT JOIN instruments i ON i.symbol = s.symbol
"""

AVAILABLE_SYMBOLS_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
{INDEX_CTE.strip()},
n AS (SELECT symbol, count(*) AS n_bars FROM clean GROUP BY symbol),
u AS (SELECT symbol FROM instruments UNION SELECT symbol FROM n)
SELECT u.symbol, CAST(coalesce(n.n_bars, 0) AS BIGINT) AS n_bars,
       coalesce(n.n_bars, 0) > 0 AND (SELECT count(*) FROM idx) > 0 AS available
FROM u LEFT JOIN n ON n.symbol = u.symbol
"""

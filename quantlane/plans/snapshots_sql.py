"""Reference SQL (DuckDB) for the VWAP-distance snapshots."""

from quantlane.sources.bars_sql import CLEAN_BARS_CTE, INDEX_CTE
from quantlane.sources.ticks_sql import PRINTS_CTE


def _snapshot(bars_cte: str) -> str:
    return f"""
WITH {bars_cte.strip()},
{INDEX_CTE.strip()},
v AS (
    SELECT symbol, ts, close,
           sum(close * volume) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts ROWS UNBOUNDED PRECEDING)
           / (sum(volume) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts ROWS UNBOUNDED PRECEDING) + 1e-8)
           AS vwap
    FROM clean
),
d AS (SELECT *, CASE WHEN vwap <> 0 THEN (close - vwap) / vwap END AS dist_to_vwap FROM v),
u AS (
    SELECT * FROM d WHERE dist_to_vwap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
)
SELECT u.symbol, u.ts, u.close, u.vwap, u.dist_to_vwap, i.vix_close
FROM u ASOF LEFT JOIN idx i ON u.ts >= i.ts
"""


VWAP_DISTANCE_SNAPSHOT_SQL = _snapshot(CLEAN_BARS_CTE)

TICK_VWAP_SNAPSHOT_SQL = _snapshot(PRINTS_CTE + ",\nclean AS (SELECT * FROM tick_bars)")

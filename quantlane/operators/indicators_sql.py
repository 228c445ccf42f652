"""Reference SQL (DuckDB) for the per-symbol indicators.

Window indicators are plain window SQL; the smoothed ones are recursive CTEs
that apply the recursion one row at a time, independent of the blocked scan.
"""

from quantlane.sources.bars_sql import CLEAN_BARS_CTE, INDEX_CTE

_WITH_CLEAN = f"WITH {CLEAN_BARS_CTE.strip()}"
_WITH_CLEAN_INDEX = f"WITH {CLEAN_BARS_CTE.strip()},\n{INDEX_CTE.strip()}"

LOG_RETURN_SQL = f"""
{_WITH_CLEAN}
SELECT symbol, ts, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY ts)) AS log_return
FROM clean
"""

TRUE_RANGE_SQL = f"""
{_WITH_CLEAN},
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc FROM clean)
SELECT symbol, ts,
       CASE WHEN pc IS NULL THEN high - low
            ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS true_range
FROM p
"""

ROLLING_STATS_SQL = f"""
{_WITH_CLEAN},
w AS (
    SELECT symbol, ts,
           count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
           avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
           stddev_samp(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s
    FROM clean
)
SELECT symbol, ts, CASE WHEN n = 20 THEN m END AS bb_mid, CASE WHEN n = 20 THEN s END AS bb_std FROM w
"""

SQUEEZE_FACTOR_SQL = f"""
{_WITH_CLEAN},
w AS (
    SELECT symbol, ts,
           count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
           avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
           stddev_samp(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s
    FROM clean
)
SELECT symbol, ts, CASE WHEN n = 20 THEN s / (m + 1e-8) END AS squeeze_factor FROM w
"""

OBV_SQL = f"""
{_WITH_CLEAN},
s AS (SELECT symbol, ts, volume,
             coalesce(sign(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS sg FROM clean)
SELECT symbol, ts,
       CAST(sum(sg * volume) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS obv
FROM s
"""

OBV_SLOPE_SQL = f"""
{_WITH_CLEAN},
s AS (SELECT symbol, ts, volume,
             coalesce(sign(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts)), 0) AS sg FROM clean),
o AS (SELECT symbol, ts,
             CAST(sum(sg * volume) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS obv
      FROM s)
SELECT symbol, ts, obv - lag(obv, 5) OVER (PARTITION BY symbol ORDER BY ts) AS obv_slope FROM o
"""

SESSION_VWAP_SQL = f"""
{_WITH_CLEAN}
SELECT symbol, ts, session_date,
       sum(close * volume) OVER (PARTITION BY symbol, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING)
       / (sum(volume) OVER (PARTITION BY symbol, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING) + 1e-8) AS vwap
FROM clean
"""

DIST_TO_VWAP_SQL = f"""
{_WITH_CLEAN},
v AS (
    SELECT symbol, ts, close,
           sum(close * volume) OVER (PARTITION BY symbol, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING)
           / (sum(volume) OVER (PARTITION BY symbol, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING) + 1e-8) AS vwap
    FROM clean
)
SELECT symbol, ts, CASE WHEN vwap <> 0 THEN (close - vwap) / vwap END AS dist_to_vwap FROM v
"""

FORWARD_RETURN_SQL = f"""
{_WITH_CLEAN}
SELECT symbol, ts, ln(lead(close, 3) OVER (PARTITION BY symbol ORDER BY ts) / close) AS forward_return
FROM clean
"""

DIRECTION_LABEL_SQL = f"""
{_WITH_CLEAN},
f AS (SELECT symbol, ts, ln(lead(close, 3) OVER (PARTITION BY symbol ORDER BY ts) / close) AS r FROM clean)
SELECT symbol, ts, CAST(CASE WHEN r > 0 THEN 1 ELSE 0 END AS INTEGER) AS target FROM f
"""

ASOF_JOIN_SQL = f"""
{_WITH_CLEAN_INDEX}
SELECT c.symbol, c.ts, c.close, i.vix_close
FROM clean c ASOF LEFT JOIN idx i ON c.ts >= i.ts
"""

VOL_INDEX_FEATURES_SQL = f"""
{_WITH_CLEAN_INDEX},
j AS (SELECT c.symbol, c.ts, i.vix_close FROM clean c ASOF LEFT JOIN idx i ON c.ts >= i.ts)
SELECT symbol, ts, vix_close AS vix_level,
       vix_close / lag(vix_close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS vix_change
FROM j
"""


def _recursive(select_inputs: str, seeds: str, steps: str, outputs: str) -> str:
    """A per-symbol recursion over rows numbered 0.. in time order."""
    return f"""
WITH RECURSIVE {CLEAN_BARS_CTE.strip()},
n AS (
    SELECT symbol, ts, close, {select_inputs},
           row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS rn
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS pc FROM clean)
),
r AS (
    SELECT symbol, rn, ts, close, {seeds} FROM n WHERE rn = 0
    UNION ALL
    SELECT n.symbol, n.rn, n.ts, n.close, {steps}
    FROM r JOIN n ON n.symbol = r.symbol AND n.rn = r.rn + 1
)
SELECT symbol, ts, {outputs} FROM r
"""


_INPUTS = (
    "CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr, "
    "CASE WHEN close - pc > 0 THEN close - pc ELSE 0 END AS up, "
    "CASE WHEN close - pc < 0 THEN pc - close ELSE 0 END AS down"
)
_SEEDS = "tr AS atr, CAST(0 AS DOUBLE) AS gain, CAST(0 AS DOUBLE) AS loss, close AS fast, close AS slow"
_STEPS = (
    "(13.0 / 14) * r.atr + (1.0 / 14) * n.tr, "
    "(13.0 / 14) * r.gain + (1.0 / 14) * n.up, "
    "(13.0 / 14) * r.loss + (1.0 / 14) * n.down, "
    "(11.0 / 13) * r.fast + (2.0 / 13) * n.close, "
    "(74.0 / 76) * r.slow + (2.0 / 76) * n.close"
)

EWM_MEAN_SQL = _recursive(
    "CAST(0 AS DOUBLE) AS unused",
    "close AS e",
    "(13.0 / 14) * r.e + (1.0 / 14) * n.close",
    "e AS ewm_close",
)
ATR_SQL = _recursive(_INPUTS, _SEEDS, _STEPS, "atr AS atr_14")
RSI_SQL = _recursive(_INPUTS, _SEEDS, _STEPS, "100 - 100 / (1 + gain / (loss + 1e-8)) AS rsi_14")
EMA_PAIR_SQL = _recursive(_INPUTS, _SEEDS, _STEPS, "fast AS ema_fast, slow AS ema_slow")
TREND_ALIGNMENT_SQL = _recursive(
    _INPUTS, _SEEDS, _STEPS,
    "CAST(CASE WHEN close > fast AND fast > slow THEN 1 WHEN close < fast AND fast < slow THEN -1 ELSE 0 END AS INTEGER)"
    " AS trend_alignment",
)

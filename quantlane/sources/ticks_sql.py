"""Reference SQL (DuckDB) for trade prints.

``isfinite(x) OR isinf(x)`` spells "not NaN": it holds for every number
but NaN, whatever the NaN's bit pattern.
"""

MARKET_HOURS_FILTER_SQL = """
SELECT tick_id, symbol, ts, price, size, received_at FROM ticks
WHERE CAST(timezone('Asia/Kolkata', ts) AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'
"""

# Valid prints, one per tick id, tagged with exchange time and 5-minute window.
PRINTS_CTE = """
prints AS (
    SELECT DISTINCT ON (tick_id) tick_id, symbol, timezone('Asia/Kolkata', ts) AS lt, price, size
    FROM ticks
    WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND price > 0 AND size IS NOT NULL AND size >= 0
),
windows AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, lt) AS ts, lt, tick_id, price, size FROM prints
),
tick_bars AS (
    SELECT symbol, ts,
           arg_min(price, struct_pack(lt, tick_id)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, struct_pack(lt, tick_id)) AS close,
           CAST(sum(size) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_ticks
    FROM windows GROUP BY symbol, ts
)"""

BARS_RESAMPLE_SQL = f"""
WITH {PRINTS_CTE.strip()}
SELECT symbol, ts, open, high, low, close, volume, n_ticks FROM tick_bars
"""

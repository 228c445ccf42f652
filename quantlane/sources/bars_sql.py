"""Reference SQL (DuckDB) for clean bars and the index series.

The tables are views named after the input tables. These statements state
independently what the Spark readers compute; tests compare the two.
"""

# Latest fetch per (symbol, ts), validated, in exchange wall-clock time.
CLEAN_BARS_CTE = """
ranked_fetch AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) AS fetch_rank
    FROM bars
),
clean AS (
    SELECT symbol,
           timezone('Asia/Kolkata', ts) AS ts,
           CAST(timezone('Asia/Kolkata', ts) AS DATE) AS session_date,
           open, high, low, close, volume, fetched_at
    FROM ranked_fetch
    WHERE fetch_rank = 1
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND high >= low
      AND volume IS NOT NULL AND volume >= 0
)"""

# Index closes: valid, positive, one row per wall-clock stamp (largest close).
INDEX_CTE = """
idx AS (
    SELECT timezone('Asia/Kolkata', ts) AS ts, max(close) AS vix_close
    FROM vol_index_bars
    WHERE isfinite(close) AND close > 0
    GROUP BY 1
)"""

VOL_INDEX_SCAN_SQL = f"""
WITH {INDEX_CTE.strip()}
SELECT ts, vix_close FROM idx
"""

BARS_INGEST_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()}
SELECT symbol, ts, session_date, open, high, low, close, volume, fetched_at FROM clean
"""

NORMALIZE_COLUMNS_SQL = """
SELECT symbol, ts,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume, fetched_at
FROM bars
"""

NORMALIZE_TIME_SQL = """
SELECT symbol, ts, timezone('Asia/Kolkata', ts) AS ts_local,
       CAST(timezone('Asia/Kolkata', ts) AS DATE) AS session_date
FROM bars
"""

BARS_VALIDATION_REPORT_SQL = f"""
WITH ranked_fetch AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC) AS fetch_rank
    FROM bars
),
latest AS (
    SELECT symbol, timezone('Asia/Kolkata', ts) AS ts,
           (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
            AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
            AND volume IS NOT NULL AND volume >= 0) AS ok
    FROM ranked_fetch WHERE fetch_rank = 1
),
raw AS (
    SELECT symbol, count(*) AS n_rows, count(DISTINCT ts) AS n_keys FROM bars GROUP BY symbol
),
keys AS (
    SELECT symbol, sum(CASE WHEN ok THEN 0 ELSE 1 END) AS n_rejected, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS n_clean
    FROM latest GROUP BY symbol
),
sessions AS (SELECT DISTINCT CAST(ts AS DATE) AS d FROM latest WHERE ok),
slots AS (
    SELECT d + INTERVAL 9 HOUR + INTERVAL 15 MINUTE + INTERVAL (5 * k) MINUTE AS slot
    FROM sessions, range(75) t(k)
),
filled AS (
    SELECT l.symbol, count(*) AS n_filled
    FROM latest l JOIN slots s ON l.ts = s.slot
    WHERE l.ok
    GROUP BY l.symbol
)
SELECT r.symbol, r.n_rows, r.n_keys,
       CAST(k.n_rejected AS BIGINT) AS n_rejected, CAST(k.n_clean AS BIGINT) AS n_clean,
       (SELECT count(*) FROM slots) - coalesce(f.n_filled, 0) AS n_missing_slots
FROM raw r JOIN keys k USING (symbol) LEFT JOIN filled f USING (symbol)
"""

BARS_SCAN_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
bound AS (SELECT max(ts) AS as_of FROM clean)
SELECT symbol, ts, session_date, open, high, low, close, volume
FROM clean, bound
WHERE ts > as_of - INTERVAL 60 DAY AND ts <= as_of
"""

"""Reference SQL (DuckDB) for arrival delays, over the whole tables at once."""

STREAM_LAG_REPORT_SQL = """
WITH arrivals AS (
    SELECT DISTINCT 'bars' AS feed, symbol, ts, fetched_at AS arrived, CAST(NULL AS BIGINT) AS tick_id,
           (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 - 300 AS delay_s,
           epoch_us(fetched_at) - epoch_us(ts) > 900000000 AS late
    FROM bars
    UNION ALL
    SELECT DISTINCT ON (tick_id) 'ticks', symbol, ts, received_at, tick_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6,
           timezone('Asia/Kolkata', received_at)
               > time_bucket(INTERVAL 5 MINUTE, timezone('Asia/Kolkata', ts)) + INTERVAL 15 MINUTE
    FROM ticks
)
SELECT feed, time_bucket(INTERVAL 5 MINUTE, timezone('Asia/Kolkata', arrived)) AS batch_ts, count(*) AS n_rows,
       avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s, count(*) FILTER (late) AS n_late,
       count(*) FILTER (late) / count(*) AS late_share
FROM arrivals GROUP BY ALL
"""

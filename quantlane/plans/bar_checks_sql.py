"""Reference SQL (DuckDB) for reports on bars and on scores against later prices."""

from quantlane.operators.indicators_sql import FORWARD_RETURN_SQL
from quantlane.sources.bars_sql import CLEAN_BARS_CTE
from quantlane.sources.ticks_sql import BARS_RESAMPLE_SQL

# Every earlier bar at the same time of day is met one by one.
RELATIVE_VOLUME_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
usual AS (
    SELECT b.symbol, b.ts, any_value(b.volume) AS volume, count(e.ts) AS n_earlier, avg(e.volume) AS usual_volume
    FROM clean b LEFT JOIN clean e
      ON e.symbol = b.symbol AND CAST(e.ts AS TIME) = CAST(b.ts AS TIME)
     AND e.session_date BETWEEN b.session_date - 60 AND b.session_date - 1
    GROUP BY b.symbol, b.ts
)
SELECT *, CASE WHEN usual_volume <> 0 THEN volume / usual_volume END AS relative_volume FROM usual
"""

BARS_VS_TICKS_REPORT_SQL = f"""
WITH {CLEAN_BARS_CTE.strip()},
prints AS ({BARS_RESAMPLE_SQL.strip()}),
matched AS (
    SELECT coalesce(v.symbol, p.symbol) AS symbol, CAST(coalesce(v.ts, p.ts) AS DATE) AS session_date,
           v.ts AS v_ts, p.ts AS p_ts, p.high > v.high OR p.low < v.low AS outside,
           v.volume < p.volume AS short, abs(v.close - p.close) / p.close AS gap
    FROM clean v FULL JOIN prints p ON v.symbol = p.symbol AND v.ts = p.ts
)
SELECT symbol, session_date,
       count(*) FILTER (v_ts IS NOT NULL AND p_ts IS NOT NULL) AS n_matched,
       count(*) FILTER (p_ts IS NULL) AS n_vendor_only,
       count(*) FILTER (v_ts IS NULL) AS n_prints_only,
       count(*) FILTER (outside) AS n_outside_range,
       count(*) FILTER (short) AS n_volume_short,
       max(gap) AS max_close_gap
FROM matched GROUP BY ALL
"""

# Bins from the decimal text of the probability, with the same tolerance.
SCORE_CALIBRATION_SQL = f"""
WITH returns AS ({FORWARD_RETURN_SQL.strip()}),
scored AS (
    SELECT s.prob_up, r.forward_return,
           CAST(floor(CAST(s.prob_up AS DECIMAL(38, 18)) * 100 + 0.0000001) AS INTEGER) AS prob_pct
    FROM direction_scores s
    LEFT JOIN returns r ON r.symbol = s.symbol AND r.ts = timezone('Asia/Kolkata', s.ts)
    WHERE s.prob_up IS NOT NULL AND NOT isnan(s.prob_up)
)
SELECT prob_pct, count(*) AS n_scores, count(forward_return) AS n_matched,
       avg(prob_up) FILTER (forward_return IS NOT NULL) AS mean_prob_up,
       avg(CAST(forward_return > 0 AS INTEGER)) AS up_share, avg(forward_return) AS mean_forward_return
FROM scored GROUP BY prob_pct
"""

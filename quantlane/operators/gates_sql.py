"""Reference SQL (DuckDB) for the noise band, direction and trend gates."""

NOISE_BAND_FILTER_SQL = """
SELECT score_id, run_id, symbol, prob_up FROM direction_scores
WHERE prob_up IS NOT NULL AND (prob_up <= 0.46 OR prob_up >= 0.54)
"""

DIRECTION_CONFIDENCE_SQL = """
SELECT score_id,
       CASE WHEN prob_up >= 0.54 THEN 'BULLISH' ELSE 'BEARISH' END AS direction,
       CASE WHEN prob_up >= 0.54 THEN prob_up ELSE 1 - prob_up END AS confidence
FROM direction_scores
WHERE prob_up IS NOT NULL AND (prob_up <= 0.46 OR prob_up >= 0.54)
"""

TREND_VETO_SQL = """
WITH d AS (
    SELECT score_id, run_id, symbol, trend_alignment,
           CASE WHEN prob_up >= 0.54 THEN 'BULLISH' ELSE 'BEARISH' END AS direction,
           CASE WHEN prob_up >= 0.54 THEN prob_up ELSE 1 - prob_up END AS confidence
    FROM direction_scores
    WHERE prob_up IS NOT NULL AND (prob_up <= 0.46 OR prob_up >= 0.54)
)
SELECT score_id, run_id, symbol, direction, confidence, trend_alignment FROM d
WHERE trend_alignment IS NOT NULL
  AND NOT (direction = 'BULLISH' AND trend_alignment = -1)
  AND NOT (direction = 'BEARISH' AND trend_alignment = 1)
"""

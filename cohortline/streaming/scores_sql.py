"""DuckDB SQL queries for the final results of the external score streaming jobs."""

from cohortline.plans.common_sql import risk_tier_sql

_VALID_SCORES = f"""(
    SELECT DISTINCT *, {risk_tier_sql("score")} AS risk_tier
    FROM outside_scores WHERE score BETWEEN 0 AND 1)"""

TIER_CHANGES = f"""
SELECT *, if(from_tier = 'Low' OR to_tier = 'High', 'up', 'down') AS direction FROM (
    SELECT score_id, scorer, subject_id, lag(score_id) OVER series AS previous_score_id,
        lag(risk_tier) OVER series AS from_tier, risk_tier AS to_tier
    FROM {_VALID_SCORES} WINDOW series AS (PARTITION BY scorer, subject_id ORDER BY scored_at, score_id))
WHERE from_tier <> to_tier"""

MONTHLY_CALIBRATION = f"""
SELECT scorer, strftime(scored_at, '%Y-%m') AS month, risk_tier, count(*) AS n_scores,
    count(ckd_risk) AS n_labelled, 100 * avg(ckd_risk) AS actual_ckd_pct,
    100 * avg(score) FILTER (ckd_risk IS NOT NULL) AS mean_pred_prob_pct,
    avg((score - ckd_risk) ** 2) AS brier
FROM {_VALID_SCORES}
LEFT JOIN (SELECT subject_id, ckd_risk FROM subjects WHERE ckd_risk IN (0, 1)) USING (subject_id)
GROUP BY ALL"""

"""DuckDB reference queries for the risk equation jobs."""

from cohortline.plans.common_sql import (
    CKD_LOGIT,
    DIABETES_LOGIT,
    RANK_SUM_AUC,
    SPLIT_LABEL,
    SUBJECTS,
    midrank,
    sigmoid,
    risk_tier_sql,
)

DIABETES_SCORE = f"""
SELECT subject_id, {DIABETES_LOGIT} AS diabetes_logit, {sigmoid("diabetes_logit")} AS diabetes_prob,
    (diabetes_prob > 0.35e0)::INT AS diabetes_label
FROM {SUBJECTS}"""

CKD_SCORE = f"""
SELECT subject_id, {CKD_LOGIT} AS ckd_logit, {sigmoid("ckd_logit")} AS ckd_prob,
    (ckd_prob > 0.3e0)::INT AS ckd_label
FROM {SUBJECTS}"""

EQUATION_EVALUATION = f"""
WITH scored AS (
    SELECT {SPLIT_LABEL} AS split, ckd_risk, {CKD_LOGIT} AS z, {risk_tier_sql(sigmoid("z"))} AS tier
    FROM {SUBJECTS} WHERE z IS NOT NULL AND ckd_risk IN (0, 1)
)
SELECT split, count(*) AS n, count(*) FILTER (ckd_risk = 1) AS positives, {RANK_SUM_AUC} AS auc,
    avg(((z > 0)::INT = ckd_risk)::INT) AS accuracy, count(*) FILTER (tier = 'Low') AS n_low,
    count(*) FILTER (tier = 'Moderate') AS n_moderate, count(*) FILTER (tier = 'High') AS n_high
FROM (SELECT *, {midrank("z", "split")} AS midrank FROM scored) GROUP BY split"""

LIFESTYLE_SCENARIOS = f"""
WITH scenarios(scenario) AS (VALUES ('observed'), ('running'), ('sleep'), ('diet'), ('all')),
kept AS (
    SELECT * FROM {SUBJECTS} WHERE {DIABETES_LOGIT} + htn + sodium_mg IS NOT NULL
), changed AS (
    SELECT * REPLACE (
        if(scenario IN ('running', 'all'), greatest(weekly_km, 20), weekly_km) AS weekly_km,
        if(scenario IN ('sleep', 'all'), greatest(sleep_hrs, 7), sleep_hrs) AS sleep_hrs,
        if(scenario IN ('diet', 'all'), least(sugar_g, 100), sugar_g) AS sugar_g,
        if(scenario IN ('diet', 'all'), greatest(fiber_g, 15), fiber_g) AS fiber_g)
    FROM scenarios LEFT JOIN kept ON true
), relabelled AS (
    SELECT * REPLACE (({sigmoid(DIABETES_LOGIT)} > 0.35e0)::INT AS diabetes_risk) FROM changed
), totals AS (
    SELECT scenario, count(subject_id) AS n, count(*) FILTER (diabetes_risk = 1) AS diabetes_cases,
        count(*) FILTER ({sigmoid(CKD_LOGIT)} > 0.3e0) AS ckd_cases,
        avg({sigmoid(CKD_LOGIT)}) AS mean_ckd_prob
    FROM relabelled GROUP BY scenario
)
SELECT scenario, n, diabetes_cases, ckd_cases,
    (SELECT ckd_cases FROM totals WHERE scenario = 'observed') - ckd_cases AS ckd_averted,
    mean_ckd_prob
FROM totals"""

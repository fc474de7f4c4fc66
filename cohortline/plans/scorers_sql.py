"""DuckDB reference queries for the jobs that evaluate external scorers."""

from cohortline.plans.common_sql import (
    COHORT,
    RANK_SUM_AUC,
    mean,
    midrank,
    pct,
    risk_tier_sql,
)

RISK_TIER = f"""
SELECT scorer, subject_id, score_id, score, {risk_tier_sql("score")} AS risk_tier
FROM outside_scores WHERE score BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY scorer, subject_id ORDER BY scored_at DESC, score_id DESC) = 1"""

_LABELLED_SCORES_CTE = f"""
judged AS (SELECT * FROM ({RISK_TIER}) JOIN {COHORT} USING (subject_id) WHERE ckd_risk IN (0, 1))"""

_CONFUSION_COUNTS = """
    count(*) FILTER (hit AND ckd_risk = 1) AS tp, count(*) FILTER (hit AND ckd_risk = 0) AS fp,
    count(*) FILTER (NOT hit AND ckd_risk = 1) AS fn,
    count(*) FILTER (NOT hit AND ckd_risk = 0) AS tn"""

TIER_CALIBRATION = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT scorer, risk_tier,
    row_number() OVER (PARTITION BY scorer ORDER BY risk_tier)::INT AS position, count(*) AS n,
    {pct("ckd_risk")} AS actual_ckd_pct, {pct("score")} AS mean_pred_prob_pct,
    {mean("weekly_km")} AS avg_weekly_km, {mean("bmi")} AS avg_bmi,
    {mean("sleep_hrs")} AS avg_sleep, {mean("stress_score")} AS avg_stress
FROM judged GROUP BY scorer, risk_tier"""

ROC_AUC = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT scorer, count(*) FILTER (ckd_risk = 1) AS positives,
    count(*) FILTER (ckd_risk = 0) AS negatives, {RANK_SUM_AUC} AS auc
FROM (SELECT *, {midrank("score", "scorer")} AS midrank FROM judged) GROUP BY scorer"""

ACCURACY = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT scorer, count(*) AS n, {_CONFUSION_COUNTS}, (tp + tn) / n AS accuracy,
    greatest(tp + fn, fp + tn) / n AS majority_accuracy
FROM (SELECT *, score > 0.5 AS hit FROM judged) GROUP BY scorer"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORES_CTE}, tried AS (SELECT *, unnest(range(101))::INT AS threshold_pct FROM judged)
SELECT scorer, threshold_pct, {_CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS sensitivity,
    tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv,
    (tp + tn) / count(*) AS accuracy
FROM (SELECT *, score > threshold_pct / 100e0 AS hit FROM tried) GROUP BY scorer, threshold_pct"""

CALIBRATION_DECILES = f"""
WITH {_LABELLED_SCORES_CTE}, ranked AS (
    SELECT scorer, score, row_number() OVER (PARTITION BY scorer ORDER BY score) AS place,
        count(*) OVER (PARTITION BY scorer) AS m
    FROM judged
), cuts AS (
    SELECT DISTINCT scorer, score AS cut FROM ranked
    WHERE list_contains([(k * m + 9) // 10 FOR k IN range(1, 10)], place)
), bucketed AS (
    SELECT *, (SELECT count(*) FROM cuts WHERE cuts.scorer = judged.scorer AND cut <= score)::INT
        AS bucket
    FROM judged
)
SELECT scorer, bucket, count(*) AS n, sum(ckd_risk)::BIGINT AS cases, avg(score) AS mean_score,
    avg(ckd_risk) AS observed_rate, avg((score - ckd_risk) ** 2) AS brier,
    sum(sum(ckd_risk)) OVER (PARTITION BY scorer ORDER BY bucket DESC)
        / nullif(sum(sum(ckd_risk)) OVER (PARTITION BY scorer), 0) AS case_capture
FROM bucketed GROUP BY scorer, bucket"""

SUBGROUP_PERFORMANCE = f"""
WITH {_LABELLED_SCORES_CTE}, grouped AS (
    SELECT scorer, score, ckd_risk, unnest(['sex', 'site_id', 'runner_cat']) AS dimension,
        coalesce(unnest([sex::VARCHAR, site_id::VARCHAR, runner_cat]), 'unknown') AS group_label
    FROM judged
)
SELECT scorer, dimension, group_label, count(*) AS n, sum(ckd_risk)::BIGINT AS positives,
    {RANK_SUM_AUC} AS auc, avg(((score > 0.5)::INT = ckd_risk)::INT) AS accuracy
FROM (SELECT *, {midrank("score", "scorer, dimension, group_label")} AS midrank FROM grouped)
GROUP BY scorer, dimension, group_label"""

TIER_RECLASSIFICATION = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.risk_tier AS tier_a, b.risk_tier AS tier_b,
    count(*) AS n, sum(a.ckd_risk)::BIGINT AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY a.scorer, b.scorer) AS pair_share
FROM judged a JOIN judged b ON a.subject_id = b.subject_id AND a.scorer < b.scorer
GROUP BY a.scorer, b.scorer, a.risk_tier, b.risk_tier"""

HIGHEST_RISK_BY_SITE = f"""
SELECT scorer, site_id,
    row_number() OVER (PARTITION BY scorer, site_id ORDER BY score DESC, subject_id)::INT AS rank,
    subject_id, score, count(*) OVER (PARTITION BY scorer, site_id) AS n_high
FROM ({RISK_TIER}) JOIN subjects USING (subject_id) WHERE score >= 0.45e0 QUALIFY rank <= 10"""

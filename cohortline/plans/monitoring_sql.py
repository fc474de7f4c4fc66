"""DuckDB reference queries for the monitoring jobs."""

from cohortline.plans.common_sql import COHORT, SPLIT_LABEL, enriched_sql
from cohortline.plans.features_sql import ASSEMBLE_FEATURES, FEATURE_NAMES

_UNPIVOT_OUTCOMES = """
    unnest(['obese', 'htn', 'diabetes_risk', 'ckd_risk']) AS outcome,
    unnest([obese, htn, diabetes_risk, ckd_risk]) AS state"""

DISEASE_INCIDENCE = f"""
WITH baselines AS (
    SELECT subject_id, recorded_at AS started, runner_cat, {_UNPIVOT_OUTCOMES} FROM {COHORT}
), corrected AS (
    SELECT * FROM subject_updates
    QUALIFY row_number() OVER (PARTITION BY subject_id, recorded_at ORDER BY update_id DESC) = 1
), visits AS (
    SELECT subject_id, outcome, runner_cat, v.state,
        (epoch_us(recorded_at) - epoch_us(started)) / (365.25e0 * 86400e6) AS years
    FROM (SELECT subject_id, recorded_at, withdrawn, {_UNPIVOT_OUTCOMES} FROM corrected) v
    JOIN baselines b USING (subject_id, outcome)
    WHERE b.state = 0 AND runner_cat IS NOT NULL AND recorded_at > started
    QUALIFY NOT bool_or(withdrawn) OVER (PARTITION BY subject_id, outcome ORDER BY recorded_at)
), spells AS (
    SELECT outcome, runner_cat, max(state) AS onset,
        coalesce(min(years) FILTER (state = 1), max(years)) AS years
    FROM visits WHERE state IN (0, 1) GROUP BY subject_id, outcome, runner_cat
), rates AS (
    SELECT outcome, runner_cat, count(*) AS n, sum(onset)::BIGINT AS onsets,
        sum(years) AS person_years, 100 * onsets / person_years AS rate_per_100,
        1 - product(CASE WHEN years <= 1 THEN 1 - onset / at_risk ELSE 1 END) AS one_year_risk
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY outcome, runner_cat ORDER BY years DESC, onset) at_risk
        FROM spells)
    GROUP BY outcome, runner_cat
)
SELECT r.* EXCLUDE (one_year_risk), r.rate_per_100 / nullif(s.rate_per_100, 0) AS rate_ratio,
    r.one_year_risk
FROM rates r LEFT JOIN rates s ON s.outcome = r.outcome AND s.runner_cat = 'Sedentary'"""

_UNPIVOT_FEATURES = f"""
    unnest({FEATURE_NAMES}) AS feature, unnest([{", ".join(FEATURE_NAMES)}]::DOUBLE[]) + 0 AS x"""

FEATURE_DRIFT = f"""
WITH baseline AS (
    SELECT {_UNPIVOT_FEATURES} FROM ({ASSEMBLE_FEATURES})
    WHERE subject_id IN (
        SELECT subject_id FROM subjects WHERE ckd_risk IN (0, 1) AND {SPLIT_LABEL} = 'train')
), arrivals AS (
    SELECT strftime(received_at, '%Y-%m') AS month, {_UNPIVOT_FEATURES}
    FROM (SELECT DISTINCT ON (update_id) * FROM {enriched_sql("subject_updates")} WHERE NOT withdrawn)
), pooled AS (
    SELECT month, feature, x, true AS is_new FROM arrivals
    UNION ALL
    SELECT month, feature, x, false
    FROM baseline JOIN (SELECT DISTINCT month, feature FROM arrivals) USING (feature)
), shares AS (
    SELECT *,
        count(x) FILTER (is_new) OVER up_to / nullif(count(x) FILTER (is_new) OVER cell, 0) AS new,
        count(x) FILTER (NOT is_new) OVER up_to
            / nullif(count(x) FILTER (NOT is_new) OVER cell, 0) AS old
    FROM pooled WINDOW cell AS (PARTITION BY month, feature), up_to AS (cell ORDER BY x)
)
SELECT month, feature, count(x) FILTER (is_new) AS n, count(*) - count(x) AS n_missing,
    CASE WHEN count(DISTINCT x) FILTER (NOT is_new) > 1
         THEN (favg(x) FILTER (is_new) - favg(x) FILTER (NOT is_new))
              / stddev_samp(x) FILTER (NOT is_new) END AS mean_shift,
    max(abs(new - old)) AS ks_distance
FROM shares GROUP BY month, feature"""

"""DuckDB reference queries for the subgroup comparison jobs."""

from cohortline.plans.common_sql import (
    COHORT,
    COLUMN_NAMES,
    SPLIT_LABEL,
    STUDY_COLUMNS,
    SUBJECTS,
    round_half_up,
)

_OUTCOMES = ["obese", "htn", "diabetes_risk", "ckd_risk"]
_FLAGS = ["flag_short_sleep", "flag_high_stress", "flag_high_sugar", "flag_low_fiber"]

# `observed` unpivots to one row per subject and outcome, keeping rows whose value y is 0 or 1.
_OBSERVED_OUTCOMES_CTES = f"""
outcomes AS (SELECT unnest({_OUTCOMES}) AS outcome),
observed AS (
    SELECT * FROM {COHORT} UNPIVOT (y FOR outcome IN ({", ".join(_OUTCOMES)})) WHERE y IN (0, 1)
)"""

SUBGROUP_FILTER = f"""
WITH s AS (SELECT subject_id, {STUDY_COLUMNS} FROM {SUBJECTS})
SELECT 'high_runners' AS subgroup, * FROM s WHERE weekly_km >= 40
UNION ALL SELECT 'sedentary', * FROM s WHERE weekly_km = 0
UNION ALL SELECT 'runners', * FROM s WHERE is_runner = 1"""

SUBGROUP_COUNTS = f"""
WITH s AS (SELECT *, {SPLIT_LABEL} AS split FROM {SUBJECTS}), counts AS (
    SELECT 'all' AS subgroup, count(*) AS n FROM s
    UNION ALL SELECT 'runners', count(*) FROM s WHERE is_runner = 1
    UNION ALL SELECT 'high_runners', count(*) FROM s WHERE weekly_km >= 40
    UNION ALL SELECT 'sedentary', count(*) FROM s WHERE weekly_km = 0
    UNION ALL SELECT 'train', count(*) FROM s WHERE split = 'train'
    UNION ALL SELECT 'test', count(*) FROM s WHERE split = 'test'
)
SELECT *, {round_half_up("100 * n / nullif(max(n) OVER (), 0)")} AS pct FROM counts"""

SUBGROUP_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS subgroup, count(*) AS n, {round_half_up("avg(bmi)")} AS bmi,
        {round_half_up("avg(sleep_hrs)")} AS sleep, {round_half_up("avg(stress_score)")} AS stress,
        {round_half_up("100 * avg(ckd_risk)")} AS ckd_pct, {round_half_up("100 * avg(obese)")} AS obese_pct,
        {round_half_up("100 * avg(diabetes_risk)")} AS diabetes_pct
    FROM {SUBJECTS} WHERE {condition}"""
    for name, condition in [
        ("High Runners", "weekly_km >= 40"),
        ("Sedentary", "weekly_km = 0"),
    ]
)

SUBGROUP_BALANCE = f"""
WITH cells AS (
    SELECT * FROM (SELECT weekly_km AS km, COLUMNS({COLUMN_NAMES})::DOUBLE FROM {SUBJECTS})
    UNPIVOT (v FOR column_name IN ({STUDY_COLUMNS}))
)
SELECT column_name, count(v) FILTER (km >= 40) AS n_high, avg(v) FILTER (km >= 40) AS mean_high,
    stddev_samp(v) FILTER (km >= 40) AS sd_high, count(v) FILTER (km = 0) AS n_sedentary,
    avg(v) FILTER (km = 0) AS mean_sedentary, stddev_samp(v) FILTER (km = 0) AS sd_sedentary,
    (mean_high - mean_sedentary) / nullif(sqrt((sd_high ** 2 + sd_sedentary ** 2) / 2), 0)
        AS std_difference
FROM (SELECT unnest({COLUMN_NAMES}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name"""

_CONTRASTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS contrast, '{outcome}' AS outcome,
        count({outcome}) FILTER ({exposed}) AS n_exposed,
        count({outcome}) FILTER ({baseline}) AS n_baseline,
        100 * avg({outcome}) FILTER ({exposed}) AS p, 100 * avg({outcome}) FILTER ({baseline}) AS q
    FROM s"""
    for name, exposed, baseline in [
        ("activity", "weekly_km >= 40", "weekly_km = 0"),
        (
            "sleep_stress",
            "sleep_hrs < 7 AND stress_score >= 7",
            "sleep_hrs >= 7 AND stress_score < 7",
        ),
    ]
    for outcome in ("ckd_risk", "diabetes_risk", "obese")
)

SUBGROUP_CONTRAST = f"""
WITH s AS {SUBJECTS}
SELECT contrast, outcome, n_exposed, n_baseline, {round_half_up("p")} AS exposed_pct,
    {round_half_up("q")} AS baseline_pct, {round_half_up("p - q")} AS difference_pp
FROM ({_CONTRASTS})"""

ACTIVITY_TREND = f"""
WITH {_OBSERVED_OUTCOMES_CTES}, levelled AS (
    SELECT outcome, y, CASE WHEN weekly_km = 0 THEN 0 WHEN weekly_km < 20 THEN 1
                            WHEN weekly_km < 40 THEN 2 ELSE 3 END AS level
    FROM observed WHERE weekly_km IS NOT NULL
), steps AS (
    SELECT outcome, avg(y) <= lag(avg(y)) OVER (PARTITION BY outcome ORDER BY level) AS falls
    FROM levelled GROUP BY outcome, level
)
SELECT outcome, count(y) AS n,
    CASE WHEN count(DISTINCT level) > 1 THEN 100 * regr_slope(y, level) END AS slope_pp,
    CASE WHEN count(DISTINCT level) > 1 AND count(DISTINCT y) > 1
         THEN sqrt(count(y)) * corr(y, level) END AS trend_z,
    (SELECT bool_and(falls) FROM steps WHERE steps.outcome = outcomes.outcome) AS never_rises
FROM outcomes LEFT JOIN levelled USING (outcome) GROUP BY outcomes.outcome"""

SLEEP_STRESS_INTERACTION = f"""
WITH {_OBSERVED_OUTCOMES_CTES}, cells AS (
    SELECT outcome, flag_short_sleep + 2 * flag_high_stress AS cell, count(*) AS size, avg(y) AS p
    FROM observed WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT outcome, coalesce(sum(size), 0)::BIGINT AS n,
    100 * max(p) FILTER (cell = 0) AS neither_pct, 100 * max(p) FILTER (cell = 1) AS sleep_only_pct,
    100 * max(p) FILTER (cell = 2) AS stress_only_pct, 100 * max(p) FILTER (cell = 3) AS both_pct,
    both_pct - sleep_only_pct - stress_only_pct + neither_pct AS interaction_pp,
    CASE WHEN count(cell) = 4 THEN 100 * sqrt(sum(p * (1 - p) / size)) END AS std_error
FROM outcomes LEFT JOIN cells USING (outcome) GROUP BY outcome"""


def _diet_effects_sql(band_col: str, band_expr: str, baseline: str) -> str:
    return f"""
    WITH {_OBSERVED_OUTCOMES_CTES}, gaps AS (
        SELECT {band_expr} AS {band_col}, diet_flag, outcome, count(*) FILTER (x = 1) AS n_flagged,
            count(*) FILTER (x = 0) AS n_unflagged, 100 * avg(y) FILTER (x = 1) AS flagged_pct,
            100 * avg(y) FILTER (x = 0) AS unflagged_pct,
            flagged_pct - unflagged_pct AS difference_pp
        FROM observed UNPIVOT (x FOR diet_flag IN (flag_high_sugar, flag_low_fiber))
        WHERE {band_col} IS NOT NULL GROUP BY {band_col}, diet_flag, outcome
    )
    SELECT gaps.*, gaps.difference_pp - base.difference_pp AS modification_pp
    FROM gaps LEFT JOIN (FROM gaps WHERE {band_col} = '{baseline}') base USING (diet_flag, outcome)"""


DIET_EFFECT_BY_ACTIVITY = _diet_effects_sql("runner_cat", "runner_cat", "Sedentary")

DIET_EFFECT_BY_EXPERIENCE = _diet_effects_sql(
    "experience",
    """CASE WHEN run_years = 0 THEN 'No years' WHEN run_years < 5 THEN 'Under 5 years'
            WHEN run_years < 10 THEN '5-9 years' WHEN run_years >= 10 THEN '10+ years' END""",
    "No years",
)

FLAG_ODDS_RATIOS = f"""
WITH {_OBSERVED_OUTCOMES_CTES}, by_site AS (
    SELECT flag, outcome, count(*) FILTER (x = 1 AND y = 1) AS a,
        count(*) FILTER (x = 1 AND y = 0) AS b, count(*) FILTER (x = 0 AND y = 1) AS c,
        count(*) FILTER (x = 0 AND y = 0) AS d, count(*) AS t
    FROM observed UNPIVOT (x FOR flag IN ({", ".join(_FLAGS)})) GROUP BY flag, outcome, site_id
)
SELECT flag, outcome, coalesce(sum(a), 0)::BIGINT AS flagged_cases,
    coalesce(sum(b), 0)::BIGINT AS flagged_noncases, coalesce(sum(c), 0)::BIGINT AS unflagged_cases,
    coalesce(sum(d), 0)::BIGINT AS unflagged_noncases,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_or,
    sum(a * d / t) / nullif(sum(b * c / t), 0) AS site_or
FROM (SELECT unnest({_FLAGS}) AS flag, outcome FROM outcomes)
LEFT JOIN by_site USING (flag, outcome) GROUP BY flag, outcome"""

STANDARDIZED_PREVALENCE = f"""
WITH {_OBSERVED_OUTCOMES_CTES}, kept AS (
    SELECT *, least(greatest(floor(age / 10), 2), 6) AS decade FROM observed
    WHERE weekly_km IS NOT NULL AND age IS NOT NULL AND sex IN (0, 1)
), cells AS (
    SELECT outcome, runner_cat, sex, decade, count(*) AS size, avg(y) AS p FROM kept GROUP BY ALL
), weights AS (
    SELECT outcome, sex, decade, count(*) AS weight FROM kept GROUP BY ALL
)
SELECT outcome, runner_cat, sum(size)::BIGINT AS n, count(*)::INT AS n_strata,
    100 * sum(size * p) / sum(size) AS crude_pct,
    100 * sum(weight * p) / sum(weight) AS standardized_pct
FROM cells JOIN weights USING (outcome, sex, decade) GROUP BY outcome, runner_cat"""

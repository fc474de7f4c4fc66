"""DuckDB reference queries for the descriptive reporting jobs."""

from itertools import combinations

from cohortline.plans.common_sql import (
    COHORT,
    COLUMN_NAMES,
    SUBJECTS,
    activity_outcomes_sql,
    round_half_up,
    mean,
    pct,
)

SAMPLE_OVERVIEW = f"""
SELECT count(*) AS n, {mean("age")} AS mean_age, {mean("bmi")} AS mean_bmi,
    {mean("weekly_km")} AS mean_weekly_km, {mean("sleep_hrs")} AS mean_sleep,
    {mean("stress_score")} AS mean_stress
FROM {SUBJECTS}"""

CATEGORY_DISTRIBUTION = f"""
SELECT runner_cat, row_number() OVER (ORDER BY n DESC, runner_cat NULLS FIRST)::INT AS position, n,
    {round_half_up("100 * n / (SELECT count(*) FROM subjects)")} AS pct
FROM (SELECT runner_cat, count(*) AS n FROM {COHORT} GROUP BY runner_cat)"""

DISEASE_PREVALENCE = f"""
SELECT {pct("obese")} AS obesity_pct, {pct("htn")} AS hypertension_pct,
    {pct("diabetes_risk")} AS diabetes_risk_pct, {pct("ckd_risk")} AS ckd_risk_pct
FROM subjects"""

RUNNER_PREVALENCE = f"""
SELECT count(*) AS n, count(*) FILTER (is_runner = 1) AS runners,
    {round_half_up("100 * runners / nullif(n, 0)")} AS runner_prevalence_pct
FROM subjects"""

OUTCOMES_BY_ACTIVITY = activity_outcomes_sql(COHORT)

SLEEP_STRESS_GRID = f"""
SELECT flag_short_sleep, flag_high_stress,
    row_number() OVER (ORDER BY flag_short_sleep NULLS FIRST, flag_high_stress NULLS FIRST)::INT
        AS position,
    count(*) AS n, {pct("ckd_risk")} AS ckd_risk_pct, {pct("diabetes_risk")} AS diabetes_pct,
    {pct("obese")} AS obesity_pct
FROM {COHORT} GROUP BY flag_short_sleep, flag_high_stress"""

DIET_BY_ACTIVITY = f"""
SELECT runner_cat, row_number() OVER (ORDER BY runner_cat NULLS FIRST)::INT AS position,
    {mean("calories", 0)} AS mean_calories, {mean("protein_g")} AS mean_protein_g,
    {mean("sugar_g")} AS mean_sugar_g, {mean("fiber_g")} AS mean_fiber_g,
    {mean("sodium_mg", 0)} AS mean_sodium_mg
FROM {COHORT} GROUP BY runner_cat"""

DOSE_RESPONSE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY weekly_km) AS place, count(*) OVER () AS m
    FROM {SUBJECTS} WHERE weekly_km IS NOT NULL
), cuts AS (
    SELECT DISTINCT weekly_km AS cut FROM ranked
    WHERE place IN ((m + 4) // 5, (2 * m + 4) // 5, (3 * m + 4) // 5, (4 * m + 4) // 5)
), bucketed AS (
    SELECT *, (SELECT count(*) FROM cuts WHERE cut <= weekly_km)::INT AS km_bucket FROM ranked
)
SELECT km_bucket, row_number() OVER (ORDER BY km_bucket)::INT AS position,
    {mean("weekly_km")} AS avg_km_wk, {mean("bmi")} AS mean_bmi, {mean("sbp")} AS mean_sbp,
    {pct("ckd_risk")} AS ckd_pct, {mean("sleep_hrs")} AS sleep_hrs,
    {mean("stress_score")} AS stress, count(*) AS n
FROM bucketed GROUP BY km_bucket"""


def _unpivot_report_sql(report_name: str, report_sql: str, *group_keys: str) -> str:
    if group_keys:
        label_expr = " || '/' || ".join(
            f"coalesce({key}::VARCHAR, 'unknown')" for key in group_keys
        )
        select_list = f"position, {label_expr} AS group_label, COLUMNS(* EXCLUDE (position, {', '.join(group_keys)}))"
    else:
        select_list = "1 AS position, 'all' AS group_label, COLUMNS(*)"
    return f"""
        SELECT '{report_name}' AS report, position, group_label, measure, value
        FROM (SELECT {select_list}::DOUBLE FROM ({report_sql}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, group_label))))"""


EXPLORATORY_REPORT = " UNION ALL ".join(
    [
        _unpivot_report_sql("sample_overview", SAMPLE_OVERVIEW),
        _unpivot_report_sql(
            "category_distribution", CATEGORY_DISTRIBUTION, "runner_cat"
        ),
        _unpivot_report_sql("disease_prevalence", DISEASE_PREVALENCE),
        _unpivot_report_sql("outcomes_by_activity", OUTCOMES_BY_ACTIVITY, "runner_cat"),
        _unpivot_report_sql(
            "sleep_stress_grid",
            SLEEP_STRESS_GRID,
            "flag_short_sleep",
            "flag_high_stress",
        ),
        _unpivot_report_sql("diet_by_activity", DIET_BY_ACTIVITY, "runner_cat"),
        _unpivot_report_sql("dose_response", DOSE_RESPONSE, "km_bucket"),
    ]
)

ORDERED_REPORT = (
    f"SELECT DISTINCT report, position, group_label FROM ({EXPLORATORY_REPORT})"
)

_CORRELATION_PAIRS = ", ".join(
    f"""{{column_a: '{a}', column_b: '{b}', n: regr_count({a}, {b})::BIGINT,
         correlation: CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
                           THEN corr({a}, {b}) END}}"""
    for a, b in combinations(COLUMN_NAMES, 2)
)

MEASURE_CORRELATIONS = f"""
SELECT unnest(pairs, recursive := true) FROM (SELECT [{_CORRELATION_PAIRS}] AS pairs FROM {SUBJECTS})"""

OUTCOME_SUBTOTALS = f"""
WITH labelled AS (
    SELECT *, coalesce(runner_cat, 'unknown') AS r, coalesce(bmi_cat, 'unknown') AS b,
        CASE sex WHEN 0 THEN 'female' WHEN 1 THEN 'male' ELSE 'unknown' END AS s
    FROM {COHORT}
)
SELECT coalesce(r, 'all') AS runner_cat, coalesce(b, 'all') AS bmi_cat,
    coalesce(s, 'all') AS sex_label, count(*) AS n, 100 * avg(obese) AS obesity_pct,
    100 * avg(htn) AS hypertension_pct, 100 * avg(diabetes_risk) AS diabetes_pct,
    100 * avg(ckd_risk) AS ckd_risk_pct
FROM labelled GROUP BY CUBE (r, b, s) HAVING count(*) > 0"""

OUTCOMES_BY_SITE = f"""
WITH placed AS (SELECT * FROM {SUBJECTS} LEFT JOIN sites USING (site_id)),
areas AS (SELECT area, 100 * avg(ckd_risk) AS area_ckd_pct FROM placed GROUP BY area)
SELECT site_id, site_name, area, count(*) AS n,
    100 * count(*) FILTER (is_runner = 1) / count(*) AS runner_pct, 100 * avg(ckd_risk) AS ckd_pct,
    100 * avg(ckd_risk) FILTER (weekly_km >= 40) AS high_ckd_pct,
    100 * avg(ckd_risk) FILTER (weekly_km = 0) AS sedentary_ckd_pct,
    high_ckd_pct - sedentary_ckd_pct AS difference_pp, area_ckd_pct
FROM placed LEFT JOIN areas USING (area) GROUP BY site_id, site_name, area, area_ckd_pct"""

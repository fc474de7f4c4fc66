"""DuckDB reference queries for the feature engineering jobs."""

from cohortline.plans.common_sql import (
    COHORT,
    DERIVED_COLUMNS,
    SPLIT_HASH,
    SPLIT_LABEL,
    STUDY_COLUMNS,
)

ENRICH_SUBJECTS = f"SELECT subject_id, {STUDY_COLUMNS}, {DERIVED_COLUMNS} FROM {COHORT}"

ACTIVITY_BAND = f"SELECT subject_id, weekly_km, runner_cat FROM {COHORT}"

BMI_BAND = f"SELECT subject_id, bmi, bmi_cat FROM {COHORT}"

THRESHOLD_FLAGS = f"""
SELECT subject_id, flag_short_sleep, flag_high_stress, flag_high_sugar, flag_low_fiber
FROM {COHORT}"""

LIFESTYLE_SCORE = f"SELECT subject_id, lifestyle_score FROM {COHORT}"

LOG_FEATURES = (
    f"SELECT subject_id, log_weekly_km, log_calories, log_sodium FROM {COHORT}"
)

TRAIN_TEST_SPLIT = (
    f"SELECT subject_id, {SPLIT_HASH} AS draw, {SPLIT_LABEL} AS split FROM subjects"
)

FEATURE_NAMES = """
    log_weekly_km run_days_wk pace_min_km run_years race_level
    sleep_hrs sleep_quality stress_score mental_score flag_short_sleep flag_high_stress
    log_calories protein_g sugar_g fiber_g log_sodium flag_high_sugar flag_low_fiber
    bmi waist_cm sbp dbp age sex pir lifestyle_score obese htn diabetes_risk""".split()

ASSEMBLE_FEATURES = f"""
SELECT subject_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_NAMES)}
FROM {COHORT} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)}"""

_MISSING_FEATURES = " UNION ALL ".join(
    f"SELECT subject_id, '{name}' FROM cohort WHERE {name} IS NULL"
    for name in FEATURE_NAMES
)

MODEL_ATTRITION = f"""
WITH cohort AS {COHORT}, gaps(subject_id, requirement) AS (
    {_MISSING_FEATURES} UNION ALL
    SELECT subject_id, 'ckd_risk' FROM cohort WHERE ckd_risk IS NULL OR ckd_risk NOT IN (0, 1)
)
SELECT requirement, count(*) AS n_failing, count(*) FILTER (n_gaps = 1) AS n_only
FROM (SELECT *, count(*) OVER (PARTITION BY subject_id) AS n_gaps FROM gaps) GROUP BY requirement"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"""CASE WHEN min({name}) FILTER (fitting) OVER () < max({name}) FILTER (fitting) OVER ()
             THEN ({name} - avg({name}) FILTER (fitting) OVER ())
                  / stddev_samp({name}) FILTER (fitting) OVER ()
             ELSE 0 END AS {name}"""
    for name in FEATURE_NAMES
)

STANDARDIZE_FEATURES = f"""
WITH sided AS (
    SELECT *, {SPLIT_LABEL} AS split, split = 'train' AND ckd_risk IN (0, 1) AS fitting
    FROM ({ASSEMBLE_FEATURES}) JOIN (SELECT subject_id, ckd_risk FROM subjects) USING (subject_id)
)
SELECT subject_id, split, {_STANDARDIZED_COLUMNS} FROM sided"""

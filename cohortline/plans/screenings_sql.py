"""DuckDB reference queries for the screening jobs."""

from cohortline.plans.common_sql import (
    CKD_LOGIT,
    DIABETES_LOGIT,
    MEASURE_NAMES,
    STUDY_COLUMNS,
    cleaned_sql,
    clip_sql,
    sigmoid,
)

_SCREENINGS = cleaned_sql(
    "screenings",
    [name for name in MEASURE_NAMES if name not in ("weekly_km", "waist_cm")]
    + ["waist_base", "dbp_base", "diabetes_offset", "ckd_offset"],
)


def _zero_if_non_runner(expr: str) -> str:
    return f"CASE is_runner WHEN 1 THEN {expr} WHEN 0 THEN 0 END"


_CAPPED_RACE_LEVEL = _zero_if_non_runner(
    """CASE WHEN race_level IS NOT NULL AND run_years IS NOT NULL
            THEN least(race_level, trunc(run_years / 4)) + 0e0 END"""
)

ACTIVITY_VOLUME = f"""
SELECT *, run_days_wk * run_km_session AS weekly_km FROM (
    SELECT screening_id, is_runner, {_zero_if_non_runner("run_days_wk")} AS run_days_wk,
        {_zero_if_non_runner("run_km_session")} AS run_km_session, {_zero_if_non_runner("pace_min_km")} AS pace_min_km,
        {_zero_if_non_runner("run_years")} AS run_years
    FROM {_SCREENINGS})"""

TENURE_CAPPED_LEVEL = f"""
SELECT screening_id, race_level + 0e0 AS claimed_level, {_CAPPED_RACE_LEVEL} AS race_level
FROM {_SCREENINGS}"""

CLINICAL_LABELS = f"""
SELECT screening_id, (bmi >= 30)::INT AS obese, (sbp >= 130 OR dbp >= 80)::INT AS htn
FROM {_SCREENINGS}"""

_ADJUSTED_MENTAL_SCORE = (
    "mental_score + 0.1e0 * run_days_wk + 0.05e0 * sleep_hrs - 0.1e0 * stress_score"
)
_ADJUSTED_BMI = (
    "bmi - 0.04e0 * weekly_km + 0.02e0 * age - 0.03e0 * fiber_g + 0.01e0 * sugar_g"
)
_ADJUSTED_SBP = (
    "sbp + 0.25e0 * age + 0.4e0 * bmi - 0.8e0 * run_days_wk + 0.5e0 * stress_score"
)

_ADJUSTMENT_CTES = f"""
answers AS (
    SELECT * REPLACE (
        {clip_sql("age", 18, 80)} AS age,
        {clip_sql("pir", 0.5, 5)} AS pir,
        {clip_sql("sleep_quality", 1, 10)} AS sleep_quality,
        {clip_sql("sugar_g", 10, 300)} AS sugar_g,
        {clip_sql("sodium_mg", 500, 7000)} AS sodium_mg,
        {_zero_if_non_runner("run_days_wk")} AS run_days_wk,
        {_zero_if_non_runner(clip_sql("run_km_session", 1, 42))} AS run_km_session,
        {_zero_if_non_runner(clip_sql("pace_min_km", 3.5, 12) + " - 0.05e0 * run_days_wk")} AS pace_min_km,
        {_zero_if_non_runner("run_years")} AS run_years,
        {_CAPPED_RACE_LEVEL} AS race_level)
    FROM {_SCREENINGS}
), habits AS (
    SELECT * REPLACE (
        {clip_sql("sleep_hrs + 0.08e0 * run_days_wk", 4, 10)} AS sleep_hrs,
        {clip_sql("stress_score - 0.15e0 * run_days_wk", 1, 10)} AS stress_score,
        {clip_sql("calories + 30 * weekly_km", 1200, 5000)} AS calories,
        {clip_sql("protein_g + 0.8e0 * weekly_km", 20, 300)} AS protein_g,
        {clip_sql("fiber_g + 0.3e0 * run_days_wk", 2, 60)} AS fiber_g)
    FROM (SELECT *, run_days_wk * run_km_session AS weekly_km FROM answers)
), body AS (
    SELECT * REPLACE ({clip_sql(_ADJUSTED_MENTAL_SCORE, 1, 10)} AS mental_score, {clip_sql(_ADJUSTED_BMI, 15, 50)} AS bmi)
    FROM habits
), pressure AS (
    SELECT * REPLACE ({clip_sql(_ADJUSTED_SBP, 80, 200)} AS sbp),
        {clip_sql("waist_base + 2.8e0 * bmi", 55, 150)} AS waist_cm
    FROM body
), adjusted AS (
    SELECT * REPLACE ({clip_sql("dbp_base + 0.62e0 * sbp", 50, 120)} AS dbp) FROM pressure
)"""

CLIPPED_ADJUSTMENT = f"""
WITH {_ADJUSTMENT_CTES}
SELECT screening_id, age, pir, sleep_quality, sugar_g, sodium_mg, run_km_session, pace_min_km,
    sleep_hrs, stress_score, mental_score, calories, protein_g, fiber_g, bmi, waist_cm, sbp, dbp
FROM adjusted"""

SCREENINGS_TO_SUBJECTS = f"""
WITH {_ADJUSTMENT_CTES}, labelled AS (
    SELECT *, (bmi >= 30)::INT AS obese, (sbp >= 130 OR dbp >= 80)::INT AS htn,
        ({sigmoid(DIABETES_LOGIT + " + coalesce(diabetes_offset, 0)")} > 0.35e0)::INT
            AS diabetes_risk
    FROM adjusted
), complete AS (
    SELECT *, ({sigmoid(CKD_LOGIT + " + coalesce(ckd_offset, 0)")} > 0.3e0)::INT AS ckd_risk
    FROM labelled
)
SELECT screening_id, {STUDY_COLUMNS} FROM complete"""

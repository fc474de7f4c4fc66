"""Shared SQL fragments for the DuckDB reference queries, which read the input tables as views."""

STUDY_COLUMNS = """
    age, sex, pir, is_runner, run_days_wk, run_km_session, weekly_km, pace_min_km, run_years,
    race_level, sleep_hrs, sleep_quality, stress_score, mental_score, calories, protein_g, sugar_g,
    fiber_g, sodium_mg, bmi, waist_cm, sbp, dbp, obese, htn, diabetes_risk, ckd_risk"""
COLUMN_NAMES = STUDY_COLUMNS.replace(",", " ").split()
_CODE_COLUMNS = ("sex", "is_runner", "obese", "htn", "diabetes_risk", "ckd_risk")
MEASURE_NAMES = [name for name in COLUMN_NAMES if name not in _CODE_COLUMNS]

DERIVED_COLUMNS = """
    runner_cat, bmi_cat, flag_short_sleep, flag_high_stress, flag_high_sugar, flag_low_fiber,
    lifestyle_score, log_weekly_km, log_calories, log_sodium"""

SPLIT_HASH = "('0x' || md5('20260301:' || subject_id)[:8])::BIGINT"
SPLIT_LABEL = (
    f"CASE WHEN {SPLIT_HASH} / 4294967296e0 < 0.8e0 THEN 'train' ELSE 'test' END"
)

DIABETES_LOGIT = """(-4.5e0 + 0.12e0 * bmi + 0.03e0 * age + 0.008e0 * sugar_g - 0.04e0 * fiber_g
    - 0.012e0 * weekly_km + 0.05e0 * stress_score - 0.08e0 * sleep_hrs)"""
CKD_LOGIT = """(-5e0 + 0.04e0 * age + 0.08e0 * bmi + 0.9e0 * htn + 1.1e0 * diabetes_risk
    + 0.0003e0 * sodium_mg - 0.008e0 * weekly_km - 0.06e0 * sleep_hrs + 0.04e0 * stress_score)"""


def cleaned_sql(table: str, measure_cols: list[str] = MEASURE_NAMES) -> str:
    """Return a subquery that replaces non-finite measure values with null."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in measure_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def enriched_sql(table: str) -> str:
    """Return a subquery that cleans study records and adds the ten derived columns."""
    return f"""(
        SELECT *,
            CASE WHEN weekly_km = 0 THEN 'Sedentary'
                 WHEN weekly_km < 20 THEN 'Low (<20km/wk)'
                 WHEN weekly_km < 40 THEN 'Moderate (20-40km/wk)'
                 WHEN weekly_km >= 40 THEN 'High (40+km/wk)' END AS runner_cat,
            CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal'
                 WHEN bmi < 30 THEN 'Overweight' WHEN bmi >= 30 THEN 'Obese' END AS bmi_cat,
            (sleep_hrs < 7)::INT AS flag_short_sleep,
            (stress_score >= 7)::INT AS flag_high_stress,
            (sugar_g > 100)::INT AS flag_high_sugar,
            (fiber_g < 15)::INT AS flag_low_fiber,
            {clip_sql("weekly_km / 20 + (sleep_hrs - 5) + fiber_g / 10 - stress_score / 5", 0, 10)}
                AS lifestyle_score,
            CASE WHEN weekly_km > -1 THEN ln(1 + weekly_km) END AS log_weekly_km,
            CASE WHEN calories > 0 THEN ln(calories) END AS log_calories,
            CASE WHEN sodium_mg > 0 THEN ln(sodium_mg) END AS log_sodium
        FROM {cleaned_sql(table)})"""


def clip_sql(value: str, low: float, high: float) -> str:
    """Return SQL that clips a value to ``[low, high]``, preserving nulls."""
    return f"CASE WHEN ({value}) IS NOT NULL THEN least({high}e0, greatest({low}e0, {value})) END"


def round_half_up(value: str, digits: int = 1) -> str:
    """Return SQL that rounds half away from zero, with a tolerance of 1e-9 for ties."""
    return f"sign({value}) * floor((abs({value}) + 1e-9) * 1e{digits} + 0.5e0) / 1e{digits} + 0e0"


def mean(column: str, digits: int = 1) -> str:
    """Return SQL for a column's rounded mean."""
    return round_half_up(f"avg({column})", digits)


def pct(column: str) -> str:
    """Return SQL for a column's mean as a rounded percentage."""
    return round_half_up(f"100 * avg({column})")


def sigmoid(logit: str) -> str:
    """Return SQL that converts a logit to a probability."""
    return f"(1 / (1 + exp(-({logit}))))"


def risk_tier_sql(score: str) -> str:
    """Return SQL that maps a probability to its risk tier."""
    return f"""CASE WHEN {score} < 0.2e0 THEN 'Low' WHEN {score} < 0.45e0 THEN 'Moderate'
                    ELSE 'High' END"""


def midrank(score: str, partition_by: str) -> str:
    """Return SQL that ranks rows by score within each partition, giving ties their average rank."""
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY {score})
        + (count(*) OVER (PARTITION BY {partition_by}, {score}) - 1) / 2e0"""


def activity_outcomes_sql(cohort: str) -> str:
    """Return the query for the outcomes-by-activity report over an enriched table."""
    return f"""
        SELECT runner_cat, row_number() OVER (ORDER BY runner_cat NULLS FIRST)::INT AS position,
            count(*) AS n, {mean("bmi")} AS mean_bmi, {mean("sbp")} AS mean_sbp,
            {mean("sleep_hrs")} AS mean_sleep_hrs, {mean("stress_score")} AS mean_stress,
            {pct("obese")} AS obesity_pct, {pct("ckd_risk")} AS ckd_risk_pct,
            {pct("diabetes_risk")} AS diabetes_pct
        FROM {cohort} GROUP BY runner_cat"""


SUBJECTS = cleaned_sql("subjects")
COHORT = enriched_sql("subjects")

# ROC AUC via the Mann-Whitney U statistic. Requires a `midrank` column.
RANK_SUM_AUC = """(sum(midrank * ckd_risk) - sum(ckd_risk) * (sum(ckd_risk) + 1) / 2e0)
    / nullif(sum(ckd_risk) * sum(1 - ckd_risk), 0)"""

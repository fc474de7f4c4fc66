"""Row-level rules for the kidney study: valid ranges, adjustments and risk equations."""

from cohortline.functions.numeric import indicator, truncated
from cohortline.operators.audit import Domain, Rule
from cohortline.operators.rules import Adjustment, RiskEquation

_BINARY_DOMAIN = Domain(0, 1, whole=True)
_RATING_DOMAIN = Domain(1, 10)

# The valid values of each study column.
DOMAINS = {
    "age": Domain(18, 80),
    "sex": _BINARY_DOMAIN,
    "pir": Domain(0.5, 5),
    "is_runner": _BINARY_DOMAIN,
    "run_days_wk": Domain(0, 6, whole=True),
    "run_km_session": Domain(1, 42, or_zero=True),
    "weekly_km": Domain(1, 252, or_zero=True),
    "pace_min_km": Domain(3.2, 11.95, or_zero=True),
    "run_years": Domain(0, 19, whole=True),
    "race_level": Domain(0, 4, whole=True),
    "sleep_hrs": Domain(4, 10),
    "sleep_quality": _RATING_DOMAIN,
    "stress_score": _RATING_DOMAIN,
    "mental_score": _RATING_DOMAIN,
    "calories": Domain(1200, 5000),
    "protein_g": Domain(20, 300),
    "sugar_g": Domain(10, 300),
    "fiber_g": Domain(2, 60),
    "sodium_mg": Domain(500, 7000),
    "bmi": Domain(15, 50),
    "waist_cm": Domain(55, 150),
    "sbp": Domain(80, 200),
    "dbp": Domain(50, 120),
    "obese": _BINARY_DOMAIN,
    "htn": _BINARY_DOMAIN,
    "diabetes_risk": _BINARY_DOMAIN,
    "ckd_risk": _BINARY_DOMAIN,
}

WEEKLY_KM = "run_days_wk * run_km_session"
RUNNING_COLUMNS = ("run_days_wk", "run_km_session", "pace_min_km", "run_years")
YEARS_PER_RACE_LEVEL = 4

# Clinical thresholds for obesity and hypertension.
CLINICAL_LABELS = {
    "obese": indicator("bmi >= 30"),
    "htn": indicator("sbp >= 130 OR dbp >= 80"),
}


def _build_clipped_adjustment(
    column: str, base: str | None = None, **weights: float
) -> Adjustment:
    return Adjustment(column, DOMAINS[column].low, DOMAINS[column].high, weights, base)


# Adjustments to raw form answers, applied before non-runners' answers are set to zero.
ANSWER_ADJUSTMENTS = (
    _build_clipped_adjustment("age"),
    _build_clipped_adjustment("pir"),
    _build_clipped_adjustment("sleep_quality"),
    _build_clipped_adjustment("sugar_g"),
    _build_clipped_adjustment("sodium_mg"),
    _build_clipped_adjustment("run_km_session"),
    Adjustment("pace_min_km", 3.5, 12, {"run_days_wk": -0.05}, clip_first=True),
)

# Linear adjustments for the effects of running and other measures, in dependency order.
MEASURE_ADJUSTMENTS = (
    _build_clipped_adjustment("sleep_hrs", run_days_wk=0.08),
    _build_clipped_adjustment("stress_score", run_days_wk=-0.15),
    _build_clipped_adjustment(
        "mental_score", run_days_wk=0.1, sleep_hrs=0.05, stress_score=-0.1
    ),
    _build_clipped_adjustment("calories", weekly_km=30),
    _build_clipped_adjustment("protein_g", weekly_km=0.8),
    _build_clipped_adjustment("fiber_g", run_days_wk=0.3),
    _build_clipped_adjustment(
        "bmi", weekly_km=-0.04, age=0.02, fiber_g=-0.03, sugar_g=0.01
    ),
    _build_clipped_adjustment("waist_cm", base="waist_base", bmi=2.8),
    _build_clipped_adjustment(
        "sbp", age=0.25, bmi=0.4, run_days_wk=-0.8, stress_score=0.5
    ),
    _build_clipped_adjustment("dbp", base="dbp_base", sbp=0.62),
)

# The coefficients and cutoffs of the two fixed risk equations.
DIABETES_EQUATION = RiskEquation(
    intercept=-4.5,
    weights={
        "bmi": 0.12,
        "age": 0.03,
        "sugar_g": 0.008,
        "fiber_g": -0.04,
        "weekly_km": -0.012,
        "stress_score": 0.05,
        "sleep_hrs": -0.08,
    },
    cutoff=0.35,
)
CKD_EQUATION = RiskEquation(
    intercept=-5.0,
    weights={
        "age": 0.04,
        "bmi": 0.08,
        "htn": 0.9,
        "diabetes_risk": 1.1,
        "sodium_mg": 0.0003,
        "weekly_km": -0.008,
        "sleep_hrs": -0.06,
        "stress_score": 0.04,
    },
    cutoff=0.30,
)

CONSISTENCY_RULES = {
    "weekly_km": Rule(
        "weekly_km", WEEKLY_KM, ["run_days_wk", "run_km_session"], tolerance=0.01
    ),
    "non_runner": Rule("weekly_km", "if(is_runner = 0, 0, NULL)", ["is_runner"]),
    "race_level": Rule(
        "race_level",
        truncated(f"run_years / {YEARS_PER_RACE_LEVEL}"),
        ["run_years"],
        upper_limit=True,
    ),
    "obese": Rule("obese", CLINICAL_LABELS["obese"], ["bmi"]),
    "htn": Rule("htn", CLINICAL_LABELS["htn"], ["sbp", "dbp"]),
}

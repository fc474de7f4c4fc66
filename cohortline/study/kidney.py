"""The study of running habits, lifestyle and the risk of chronic kidney disease (CKD)."""

from cohortline.functions.bands import Bands
from cohortline.functions.numeric import clip
from cohortline.functions.split import HashSplit
from cohortline.operators.classifiers import ForestSettings, Logistic
from cohortline.operators.reports import Measure, Report
from cohortline.study.spec import Study

SEED = 20260301

# The 27 study columns and their types, in schema order.
COLUMNS = {
    "age": "double",
    "sex": "int",
    "pir": "double",
    "is_runner": "int",
    "run_days_wk": "double",
    "run_km_session": "double",
    "weekly_km": "double",
    "pace_min_km": "double",
    "run_years": "double",
    "race_level": "double",
    "sleep_hrs": "double",
    "sleep_quality": "double",
    "stress_score": "double",
    "mental_score": "double",
    "calories": "double",
    "protein_g": "double",
    "sugar_g": "double",
    "fiber_g": "double",
    "sodium_mg": "double",
    "bmi": "double",
    "waist_cm": "double",
    "sbp": "double",
    "dbp": "double",
    "obese": "int",
    "htn": "int",
    "diabetes_risk": "int",
    "ckd_risk": "int",
}

OUTCOMES = ("obese", "htn", "diabetes_risk", "ckd_risk")
PRIMARY_OUTCOMES = ("ckd_risk", "diabetes_risk", "obese")

# Bin edges and labels for weekly distance (km), body mass index and predicted risk.
ACTIVITY_BANDS = Bands(
    [20, 40],
    ["Low (<20km/wk)", "Moderate (20-40km/wk)", "High (40+km/wk)"],
    "Sedentary",
)
BMI_BANDS = Bands([18.5, 25, 30], ["Underweight", "Normal", "Overweight", "Obese"])
RISK_TIERS = Bands([0.20, 0.45], ["Low", "Moderate", "High"])

# Thresholds for flagging lifestyle risk factors.
FLAGS = {
    "flag_short_sleep": "sleep_hrs < 7",
    "flag_high_stress": "stress_score >= 7",
    "flag_high_sugar": "sugar_g > 100",
    "flag_low_fiber": "fiber_g < 15",
}

# Running, sleep and fibre raise the score and stress lowers it; 10 is the healthiest.
LIFESTYLE_SCORE = clip(
    "weekly_km / 20 + (sleep_hrs - 5) + fiber_g / 10 - stress_score / 5", 0, 10
)

# Log transforms for skewed features.
LOG_TRANSFORMS = {
    "log_weekly_km": "log1p(weekly_km)",
    "log_calories": "ln(calories)",
    "log_sodium": "ln(sodium_mg)",
}

RUNNER = "is_runner = 1"
HIGH_RUNNER = "weekly_km >= 40"
SEDENTARY = "weekly_km = 0"
ACTIVITY_GROUPS = {"high": HIGH_RUNNER, "sedentary": SEDENTARY}

# The 29 model features in vector order, and the feature groups that analyses include or exclude.
FEATURES = tuple("""
    log_weekly_km run_days_wk pace_min_km run_years race_level
    sleep_hrs sleep_quality stress_score mental_score flag_short_sleep flag_high_stress
    log_calories protein_g sugar_g fiber_g log_sodium flag_high_sugar flag_low_fiber
    bmi waist_cm sbp dbp age sex pir lifestyle_score obese htn diabetes_risk
    """.split())
RUNNING_FEATURES = (*FEATURES[:5], "lifestyle_score")
CLINICAL_FEATURES = ("bmi", "waist_cm", "sbp", "dbp", "obese", "htn", "diabetes_risk")
DEMOGRAPHIC_FEATURES = ("age", "sex", "pir")
NON_CLINICAL_FEATURES = tuple(
    name for name in FEATURES if name not in CLINICAL_FEATURES
)

COUNT = Measure("n", "count")

UNROUNDED_PREVALENCES = (
    Measure("obesity_pct", "percent", "obese", digits=None),
    Measure("hypertension_pct", "percent", "htn", digits=None),
    Measure("diabetes_pct", "percent", "diabetes_risk", digits=None),
    Measure("ckd_risk_pct", "percent", "ckd_risk", digits=None),
)

REPORTS = {
    "sample_overview": Report(
        [
            COUNT,
            Measure("mean_age", "mean", "age"),
            Measure("mean_bmi", "mean", "bmi"),
            Measure("mean_weekly_km", "mean", "weekly_km"),
            Measure("mean_sleep", "mean", "sleep_hrs"),
            Measure("mean_stress", "mean", "stress_score"),
        ]
    ),
    "category_distribution": Report(
        [COUNT, Measure("pct", "share")], by=["runner_cat"], largest_first=True
    ),
    "disease_prevalence": Report(
        [
            Measure("obesity_pct", "percent", "obese"),
            Measure("hypertension_pct", "percent", "htn"),
            Measure("diabetes_risk_pct", "percent", "diabetes_risk"),
            Measure("ckd_risk_pct", "percent", "ckd_risk"),
        ]
    ),
    "outcomes_by_activity": Report(
        [
            COUNT,
            Measure("mean_bmi", "mean", "bmi"),
            Measure("mean_sbp", "mean", "sbp"),
            Measure("mean_sleep_hrs", "mean", "sleep_hrs"),
            Measure("mean_stress", "mean", "stress_score"),
            Measure("obesity_pct", "percent", "obese"),
            Measure("ckd_risk_pct", "percent", "ckd_risk"),
            Measure("diabetes_pct", "percent", "diabetes_risk"),
        ],
        by=["runner_cat"],
    ),
    "sleep_stress_grid": Report(
        [
            COUNT,
            Measure("ckd_risk_pct", "percent", "ckd_risk"),
            Measure("diabetes_pct", "percent", "diabetes_risk"),
            Measure("obesity_pct", "percent", "obese"),
        ],
        by=["flag_short_sleep", "flag_high_stress"],
    ),
    "diet_by_activity": Report(
        [
            Measure("mean_calories", "mean", "calories", digits=0),
            Measure("mean_protein_g", "mean", "protein_g"),
            Measure("mean_sugar_g", "mean", "sugar_g"),
            Measure("mean_fiber_g", "mean", "fiber_g"),
            Measure("mean_sodium_mg", "mean", "sodium_mg", digits=0),
        ],
        by=["runner_cat"],
    ),
    "dose_response": Report(
        [
            Measure("avg_km_wk", "mean", "weekly_km"),
            Measure("mean_bmi", "mean", "bmi"),
            Measure("mean_sbp", "mean", "sbp"),
            Measure("ckd_pct", "percent", "ckd_risk"),
            Measure("sleep_hrs", "mean", "sleep_hrs"),
            Measure("stress", "mean", "stress_score"),
            COUNT,
        ],
        by=["km_bucket"],
        skip_missing=True,
    ),
}


def tier_measures(probability_column: str) -> list[Measure]:
    """Return the risk tier report measures: observed vs. predicted risk and lifestyle averages."""
    return [
        COUNT,
        Measure("actual_ckd_pct", "percent", "ckd_risk"),
        Measure("mean_pred_prob_pct", "percent", probability_column),
        Measure("avg_weekly_km", "mean", "weekly_km"),
        Measure("avg_bmi", "mean", "bmi"),
        Measure("avg_sleep", "mean", "sleep_hrs"),
        Measure("avg_stress", "mean", "stress_score"),
    ]


STUDY = Study(
    key="subject_id",
    schema={"subject_id": "bigint", **COLUMNS},
    bands={"runner_cat": ("weekly_km", ACTIVITY_BANDS), "bmi_cat": ("bmi", BMI_BANDS)},
    flags=FLAGS,
    formulas={"lifestyle_score": LIFESTYLE_SCORE, **LOG_TRANSFORMS},
    buckets={"km_bucket": ("weekly_km", 5)},
    reports=REPORTS,
    subgroups={"High Runners": HIGH_RUNNER, "Sedentary": SEDENTARY},
    subgroup_measures=[
        COUNT,
        Measure("bmi", "mean", "bmi"),
        Measure("sleep", "mean", "sleep_hrs"),
        Measure("stress", "mean", "stress_score"),
        Measure("ckd_pct", "percent", "ckd_risk"),
        Measure("obese_pct", "percent", "obese"),
        Measure("diabetes_pct", "percent", "diabetes_risk"),
    ],
    summary_shares={"runner_prevalence_pct": RUNNER},
    features=FEATURES,
    label="ckd_risk",
    probability="ckd_pred_prob",
    split=HashSplit(SEED, train_share=0.8),
    logistic=Logistic(penalty=0.01, l1_share=0.1, iterations=100),
    forest=ForestSettings(trees=50, depth=6, features_per_node=6, seed=SEED),
    tiers=RISK_TIERS,
    tier_measures=tier_measures("ckd_pred_prob"),
    # Export columns in output order. Identifiers are excluded.
    export="""
        age sex bmi bmi_cat runner_cat weekly_km sleep_hrs stress_score mental_score
        lifestyle_score obese htn diabetes_risk ckd_risk ckd_pred_prob
        """.split(),
)

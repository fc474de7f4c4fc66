"""Jobs that apply the study's two fixed risk equations to the stored cohort."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.expressions import double, struct_array, text
from cohortline.functions.numeric import clip_lower, clip_upper, is_binary
from cohortline.operators.evaluation import area_under_roc, is_correct
from cohortline.operators.rules import RiskEquation, apply_equation
from cohortline.study.kidney import RISK_TIERS, STUDY
from cohortline.study.row_rules import CKD_EQUATION, DIABETES_EQUATION
from cohortline.study.tables import read_subjects

# Column overrides that clip each input to its recommended limit.
_RUNNING_OVERRIDES = {"weekly_km": clip_lower("weekly_km", 20)}
_SLEEP_OVERRIDES = {"sleep_hrs": clip_lower("sleep_hrs", 7)}
_DIET_OVERRIDES = {
    "sugar_g": clip_upper("sugar_g", 100),
    "fiber_g": clip_lower("fiber_g", 15),
}
SCENARIOS = {
    "observed": {},
    "running": _RUNNING_OVERRIDES,
    "sleep": _SLEEP_OVERRIDES,
    "diet": _DIET_OVERRIDES,
    "all": _RUNNING_OVERRIDES | _SLEEP_OVERRIDES | _DIET_OVERRIDES,
}


def diabetes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's logit, probability and label from the fixed diabetes equation."""
    scored = apply_equation(
        read_subjects(spark, data_dir), DIABETES_EQUATION, "diabetes"
    )
    return scored.selectExpr(
        "subject_id", "diabetes_logit", "diabetes_prob", "diabetes_label"
    )


def ckd_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's logit, probability and label from the fixed CKD equation."""
    scored = apply_equation(read_subjects(spark, data_dir), CKD_EQUATION, "ckd")
    return scored.selectExpr("subject_id", "ckd_logit", "ckd_prob", "ckd_label")


def equation_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed CKD equation on the train and test sets, as a baseline for fitted models.

    Subjects are ranked by logit to avoid ties where the probability saturates at 0 or 1.
    """
    subjects = read_subjects(spark, data_dir).filter(is_binary("ckd_risk"))
    scored = apply_equation(
        subjects.dropna(subset=list(CKD_EQUATION.weights)), CKD_EQUATION, "ckd"
    )
    scored = scored.selectExpr("*", f"{STUDY.split.side('subject_id')} AS split")
    tiers = {
        f"n_{name.lower()}": f"int({RISK_TIERS.level('ckd_prob')} = {level})"
        for level, name in enumerate(RISK_TIERS.names)
    }
    sum_exprs = {"correct": is_correct("ckd_risk", "ckd_logit", threshold=0), **tiers}
    return area_under_roc(
        scored, "ckd_risk", "ckd_logit", ["split"], sum_exprs
    ).selectExpr(
        "split",
        "positives + negatives AS n",
        "positives",
        "auc",
        "correct / n AS accuracy",
        *tiers,
    )


def _substitute_inputs(
    equation: RiskEquation, overrides: Mapping[str, str]
) -> RiskEquation:
    weights = {
        overrides.get(column, column): weight
        for column, weight in equation.weights.items()
    }
    return replace(equation, weights=weights)


def lifestyle_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predicted cases if every subject met the running, sleep or diet recommendations.

    Overrides also affect CKD risk through the diabetes label. All scenarios share one scan.
    """
    input_cols = sorted(
        {*DIABETES_EQUATION.weights, *CKD_EQUATION.weights} - {"diabetes_risk"}
    )
    risk_exprs = []
    for name, overrides in SCENARIOS.items():
        ckd_equation = _substitute_inputs(
            CKD_EQUATION, {**overrides, "diabetes_risk": f"diabetes_{name}"}
        )
        risk_exprs.append(
            f"{_substitute_inputs(DIABETES_EQUATION, overrides).label()} AS diabetes_{name}"
        )
        risk_exprs.append(f"{ckd_equation.probability()} AS ckd_{name}")

    def count_ckd_cases(scenario: str) -> str:
        return f"count_if(ckd_{scenario} > {double(CKD_EQUATION.cutoff)})"

    totals = struct_array(
        {
            "scenario": text(name),
            "n": "count(*)",
            "diabetes_cases": f"count_if(diabetes_{name} = 1)",
            "ckd_cases": count_ckd_cases(name),
            "ckd_averted": f"{count_ckd_cases('observed')} - {count_ckd_cases(name)}",
            "mean_ckd_prob": f"avg(ckd_{name})",
        }
        for name in SCENARIOS
    )
    subjects = (
        read_subjects(spark, data_dir).dropna(subset=input_cols).selectExpr(*risk_exprs)
    )
    return subjects.selectExpr(f"{totals} AS totals").selectExpr("inline(totals)")

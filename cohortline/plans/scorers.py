"""Jobs that evaluate kidney-risk probabilities from external risk calculators (scorers).

A scorer's current score for a subject is its latest score in [0, 1]. Invalid scores are filtered
out before deduplication, so they never supersede an earlier valid one. Scorer names are matched
exactly.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.bands import group_label
from cohortline.functions.expressions import struct_array, text
from cohortline.functions.numeric import is_binary
from cohortline.operators import calibration, evaluation
from cohortline.operators.ordered import latest, top_n_with_count
from cohortline.operators.reports import Report, run_report
from cohortline.sources.tables import conform_to_schema
from cohortline.study.kidney import ACTIVITY_BANDS, RISK_TIERS, tier_measures
from cohortline.study.tables import (
    SCHEMAS,
    SCORE_VERSION_COLUMNS,
    VALID_SCORE,
    read_raw_table,
    read_table,
)

FOLLOW_UPS_PER_SITE = 10


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Join current scores, deduplicated by scorer and subject, to the labelled subjects."""
    subjects_df = read_table(
        spark, data_dir, "subjects", "subject_id", "ckd_risk", *columns
    )
    return risk_tier(spark, data_dir).join(
        subjects_df.filter(is_binary("ckd_risk")), "subject_id"
    )


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid score and its risk tier for each subject and scorer."""
    # Filter the raw column before conforming to the schema to allow predicate pushdown.
    raw_df = read_raw_table(spark, data_dir, "outside_scores")
    valid_df = conform_to_schema(raw_df.filter(VALID_SCORE), SCHEMAS["outside_scores"])
    return latest(valid_df, ["subject_id", "scorer"], SCORE_VERSION_COLUMNS).selectExpr(
        "scorer",
        "subject_id",
        "score_id",
        "score",
        f"{RISK_TIERS.label('score')} AS risk_tier",
    )


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed risk, predicted risk and lifestyle averages by scorer and risk tier."""
    scores_df = _read_labelled_scores(
        spark, data_dir, "weekly_km", "bmi", "sleep_hrs", "stress_score"
    )
    return run_report(
        scores_df, Report(tier_measures("score"), by=["risk_tier"]), within=["scorer"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve."""
    scores_df = _read_labelled_scores(spark, data_dir)
    return evaluation.area_under_roc(scores_df, "ckd_risk", "score", ["scorer"])


def roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's binned ROC curve (about 1,000 points) and its AUC."""
    return evaluation.roc_curve(
        _read_labelled_scores(spark, data_dir), "ckd_risk", "score", ["scorer"]
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix and accuracy at 0.5, with a majority-class baseline."""
    return evaluation.confusion_matrix(
        _read_labelled_scores(spark, data_dir), "ckd_risk", "score", ["scorer"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at thresholds from 0% to 100%, for choosing tier cutoffs."""
    scores_df = _read_labelled_scores(spark, data_dir)
    return evaluation.sweep_thresholds(scores_df, "ckd_risk", "score", ["scorer"])


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's calibration and cumulative case capture rate by exact decile."""
    scores_df = _read_labelled_scores(spark, data_dir)
    return calibration.calibration_by_quantile(
        scores_df, "ckd_risk", "score", ["scorer"]
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration per scorer so that tier cutoffs are comparable across scorers."""
    scores_df = _read_labelled_scores(spark, data_dir)
    return calibration.fit_isotonic_steps(scores_df, "ckd_risk", "score", ["scorer"])


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's AUC and accuracy by sex, by site and by activity band."""
    dimensions = {
        "sex": "sex",
        "site_id": "site_id",
        "runner_cat": ACTIVITY_BANDS.label("weekly_km"),
    }
    subgroups_expr = struct_array(
        {"dimension": text(name), "group_label": group_label(expr)}
        for name, expr in dimensions.items()
    )
    scores_df = _read_labelled_scores(spark, data_dir, "sex", "site_id", "weekly_km")
    group_keys = ["scorer", "dimension", "group_label"]
    return evaluation.area_under_roc(
        scores_df.selectExpr(
            "scorer", "ckd_risk", "score", f"inline({subgroups_expr})"
        ),
        "ckd_risk",
        "score",
        group_keys,
        sums={"correct": evaluation.is_correct("ckd_risk", "score")},
    ).selectExpr(
        *group_keys,
        "positives + negatives AS n",
        "positives",
        "auc",
        "correct / n AS accuracy",
    )


def tier_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects and cases in each risk tier transition for every pair of scorers."""
    scores_df = _read_labelled_scores(spark, data_dir)
    return calibration.reclassification(
        scores_df, "subject_id", "scorer", "risk_tier", "ckd_risk"
    )


def highest_risk_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten High-tier subjects by score for each scorer and site."""
    high_risk_df = risk_tier(spark, data_dir).filter(
        f"risk_tier = {text(RISK_TIERS.names[-1])}"
    )
    subjects_df = read_table(spark, data_dir, "subjects", "subject_id", "site_id")
    site_scores_df = high_risk_df.join(subjects_df, "subject_id")
    return top_n_with_count(
        site_scores_df,
        ["scorer", "site_id"],
        ["score DESC", "subject_id"],
        FOLLOW_UPS_PER_SITE,
        "n_high",
    ).selectExpr("scorer", "site_id", "rank", "subject_id", "score", "n_high")

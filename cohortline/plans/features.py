"""Feature engineering jobs that derive per-subject columns and prepare model inputs."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.numeric import is_binary
from cohortline.operators.audit import audit_attrition
from cohortline.operators.features import (
    select_complete_rows,
    is_complete,
    compute_moments,
    standardize,
)
from cohortline.operators.quantiles import approximate_cuts, assign_buckets
from cohortline.study.kidney import FEATURES, FLAGS, LOG_TRANSFORMS, STUDY
from cohortline.study.tables import read_cohort, read_table


def enrich_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input table for reports and models: the study columns plus ten derived columns."""
    return read_cohort(spark, data_dir)


def activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each subject's weekly distance as sedentary, low, moderate or high."""
    return read_cohort(spark, data_dir).selectExpr(
        "subject_id", "weekly_km", "runner_cat"
    )


def bmi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each subject's BMI, from underweight to obese."""
    return read_cohort(spark, data_dir).selectExpr("subject_id", "bmi", "bmi_cat")


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag short sleep, high stress, high sugar intake and low fibre intake."""
    return read_cohort(spark, data_dir).selectExpr("subject_id", *FLAGS)


def lifestyle_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine running, sleep, fibre and stress into one score from 0 to 10."""
    return read_cohort(spark, data_dir).selectExpr("subject_id", "lifestyle_score")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the skewed measures: distance, calories and sodium."""
    return read_cohort(spark, data_dir).selectExpr("subject_id", *LOG_TRANSFORMS)


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subjects with a non-null weekly distance to up to five approximate quantile buckets.

    Almost a third of the distances are 0, so the first boundary is usually 0 and bucket 0 is empty.
    """
    column, num_buckets = STUDY.buckets["km_bucket"]
    distances = read_table(spark, data_dir, "subjects", "subject_id", column)
    boundaries = approximate_cuts(distances, [column], num_buckets)[column]
    return assign_buckets(distances, column, boundaries, "km_bucket")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's split hash and deterministic 80/20 train/test assignment."""
    return read_table(spark, data_dir, "subjects", "subject_id").selectExpr(
        "subject_id",
        f"{STUDY.split.draw('subject_id')} AS draw",
        f"{STUDY.split.side('subject_id')} AS split",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 29 model features in order, dropping subjects with any missing feature."""
    return select_complete_rows(read_cohort(spark, data_dir), FEATURES, ["subject_id"])


def model_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects excluded from the models by each missing feature or label.

    ``n_only`` counts subjects excluded by that input alone; dropping or imputing it recovers them.
    """
    requirements = {name: is_complete([name]) for name in FEATURES} | {
        STUDY.label: is_binary(STUDY.label)
    }
    return audit_attrition(read_cohort(spark, data_dir), requirements)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise train and test features using statistics from labelled training rows only."""
    cohort = read_cohort(spark, data_dir)
    passthrough_cols = ["subject_id", f"{STUDY.split.side('subject_id')} AS split"]
    moments = compute_moments(STUDY.training_rows(cohort), FEATURES)
    return standardize(
        select_complete_rows(cohort, FEATURES, passthrough_cols), FEATURES, moments
    )

"""Monitoring jobs that compare the update feed with the stored cohort."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.bands import month_label
from cohortline.functions.expressions import with_exprs
from cohortline.operators.drift import compute_drift
from cohortline.operators.ordered import latest
from cohortline.operators.survival import compute_follow_up, compute_incidence
from cohortline.study.kidney import ACTIVITY_BANDS, FEATURES, OUTCOMES, STUDY
from cohortline.study.tables import RECORD_VERSION_COLUMNS, read_cohort, read_table


def disease_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incidence rates by baseline activity band among initially disease-free subjects."""
    baselines = (
        read_cohort(spark, data_dir, "recorded_at")
        .filter("recorded_at IS NOT NULL AND runner_cat IS NOT NULL")
        .select("subject_id", "recorded_at", "runner_cat", *OUTCOMES)
    )
    columns = ["subject_id", *RECORD_VERSION_COLUMNS, "withdrawn", *OUTCOMES]
    updates = read_table(spark, data_dir, "subject_updates", *columns)
    visits = latest(updates, ["subject_id", "recorded_at"], ["update_id"])
    follow_up = compute_follow_up(
        baselines, visits, "subject_id", "recorded_at", OUTCOMES
    )
    return compute_incidence(
        follow_up, "runner_cat", reference=ACTIVITY_BANDS.zero_label
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift of incoming records from the training set to show when to retrain."""
    updates = read_table(spark, data_dir, "subject_updates").filter("NOT withdrawn")
    enriched = STUDY.enrich(updates.dropDuplicates(["update_id"]))
    incoming = with_exprs(enriched, {"month": month_label("received_at")})
    return compute_drift(
        STUDY.training_rows(read_cohort(spark, data_dir)), incoming, "month", FEATURES
    )

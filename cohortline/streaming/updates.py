"""Streaming jobs for the feed of new, corrected and withdrawn subject records."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.bands import month_label
from cohortline.operators import reports
from cohortline.operators.merge import key_range_predicate, version_changes
from cohortline.operators.ordered import latest
from cohortline.sources.workspace import resolve_output_dir, persisted
from cohortline.streaming.feeds import FeedJob, read_feed
from cohortline.study.kidney import (
    COUNT,
    UNROUNDED_PREVALENCES,
    OUTCOMES,
    REPORTS,
    STUDY,
)
from cohortline.study.saved_models import FOREST, has_model, load_model, save_models
from cohortline.study.tables import (
    RECORD_VERSION_COLUMNS,
    SCHEMAS,
    to_update_records,
    read_cohort,
    table_path,
)

IS_LATE_ARRIVAL = "received_at > recorded_at + INTERVAL 168 HOURS"


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    name = "subject_updates"
    return STUDY.enrich(read_feed(spark, table_path(data_dir, name), SCHEMAS[name]))


def _read_active_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        _read_updates(spark, data_dir)
        .filter("NOT withdrawn")
        .selectExpr("update_id", *columns)
    )


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming records and append their derived columns to ``enriched_updates``."""
    derived_columns = [*STUDY.bands, *STUDY.flags, *STUDY.formulas]
    job = FeedJob(spark, resolve_output_dir(spark, output_dir), "enriched_updates")
    return job.append_once(
        _read_active_records(spark, data_dir, "subject_id", *derived_columns),
        "update_id",
    )


def stream_monthly_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``monthly_prevalence``: disease prevalence by month and activity band.

    Records count toward their measurement month even if they arrive late. ``n_late`` counts those
    that arrived more than a week late.
    """
    by = ["month", "runner_cat"]
    measures = [
        COUNT,
        reports.Measure("n_late", "cases", "late"),
        *UNROUNDED_PREVALENCES,
    ]
    columns = [
        f"{month_label('recorded_at')} AS month",
        "runner_cat",
        f"{IS_LATE_ARRIVAL} AS late",
        *OUTCOMES,
    ]
    return FeedJob(
        spark, resolve_output_dir(spark, output_dir), "monthly_prevalence"
    ).keep_report(
        _read_active_records(spark, data_dir, *columns),
        "update_id",
        by,
        terms=lambda records: reports.group_totals(records, measures, by),
        measures=reports.measure_columns(measures),
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each incoming record's predicted probability and risk tier to ``scored_updates``.

    The random forest is fitted on the cohort and saved on the first run. Later runs load it, so
    all rows are scored by the same model even if the cohort has changed.
    """
    job = FeedJob(spark, resolve_output_dir(spark, output_dir), "scored_updates")
    models_dir = job.state_path("models")
    if has_model(spark, models_dir, FOREST):
        forest = load_model(spark, models_dir, FOREST)
    else:
        forest = STUDY.fit_forest(read_cohort(spark, data_dir))
        save_models(spark, {FOREST: forest}, models_dir)

    def score_records(records: DataFrame) -> DataFrame:
        scorable_expr = f"{STUDY.probability} IS NOT NULL AS scorable"
        return STUDY.score(records, forest).selectExpr(
            "update_id",
            "subject_id",
            STUDY.label,
            scorable_expr,
            STUDY.probability,
            "risk_tier",
        )

    records = _read_active_records(
        spark, data_dir, "subject_id", STUDY.label, *STUDY.features
    )
    return job.append_once(records, "update_id", score_records)


def stream_activity_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``activity_outcomes`` from new, corrected and withdrawn records.

    The report's totals are kept as state. Each batch adds the latest record versions and retracts
    those they supersede, so it writes only its changes. The first batch scans the full cohort;
    later batches look up their subjects in a sorted copy. ``subjects`` must not change after the
    first run.
    """
    job = FeedJob(spark, resolve_output_dir(spark, output_dir), "activity_outcomes")
    report = REPORTS["outcomes_by_activity"]
    value_columns = reports.measured_columns(report.measures)
    columns = [
        "subject_id",
        *RECORD_VERSION_COLUMNS,
        "withdrawn",
        *report.by,
        *value_columns,
    ]
    baseline_df = to_update_records(
        read_cohort(spark, data_dir, "recorded_at")
    ).selectExpr(*columns)
    changes_table = job.state("changes")
    totals_table = job.state("totals")

    def get_latest_versions(changes: DataFrame) -> DataFrame:
        return latest(
            changes.filter("sign = 1"), ["subject_id"], RECORD_VERSION_COLUMNS
        )

    def read_history_in_key_range(updates: DataFrame, batch_id: int) -> DataFrame:
        applied_updates = (
            changes_table.history(before=batch_id)
            .filter("sign = 1")
            .selectExpr(*columns)
        )
        history = job.lookup_copy("cohort", baseline_df, "subject_id").unionByName(
            applied_updates
        )
        return history.filter(key_range_predicate(updates, "subject_id"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_totals = totals_table.latest(before=batch_id)
        with persisted(
            latest(batch, ["subject_id"], RECORD_VERSION_COLUMNS)
        ) as updates:
            history = (
                baseline_df
                if previous_totals is None
                else read_history_in_key_range(updates, batch_id)
            )
            changes = version_changes(
                history, updates, "subject_id", RECORD_VERSION_COLUMNS
            )
            changes = changes_table.write(batch_id, changes)
        previous_totals = (
            reports.retractable_totals(baseline_df, report)
            if previous_totals is None
            else previous_totals
        )
        delta = reports.retractable_totals(
            changes.filter("NOT withdrawn"), report, "sign"
        )
        updated_totals = totals_table.write(
            batch_id, reports.apply_totals_delta(previous_totals, delta, report)
        )
        report_df = reports.finalize_report(
            reports.combine_totals(updated_totals, report.by), report
        )
        job.table.write(batch_id, report_df)
        changes_table.compact(batch_id, "subject_id", get_latest_versions)

    job.catch_up(_read_updates(spark, data_dir).selectExpr(*columns), process_batch)
    return job.table.latest()

"""Streaming jobs for the feed of kidney-risk scores from external calculators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortline.functions.bands import month_label
from cohortline.functions.expressions import exprs
from cohortline.functions.numeric import is_binary, percent
from cohortline.operators.merge import (
    filter_by_keys,
    get_adjacent_history,
    key_range_predicate,
)
from cohortline.operators.ordered import with_previous_row
from cohortline.sources.versions import VERSION_COLUMN
from cohortline.sources.workspace import resolve_output_dir
from cohortline.streaming.feeds import FeedJob, first_deliveries, read_feed
from cohortline.study.kidney import RISK_TIERS
from cohortline.study.tables import (
    SCHEMAS,
    SCORE_VERSION_COLUMNS,
    VALID_SCORE,
    read_table,
    table_path,
)

_TIER_CHANGES_TABLE = "tier_changes"
_SERIES_KEYS = ["subject_id", "scorer"]
_CALIBRATION_KEYS = ["scorer", "month", "risk_tier"]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    name = "outside_scores"
    return read_feed(spark, table_path(data_dir, name), SCHEMAS[name]).filter(
        VALID_SCORE
    )


def stream_tier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every risk tier change per subject and scorer to ``tier_changes``.

    Scores are ordered by event time, so a late score can add, update or retract the tier change of
    the next score. Each batch writes only new changes and these revisions, which
    ``read_tier_changes`` merges on read.
    """
    job = FeedJob(spark, resolve_output_dir(spark, output_dir), _TIER_CHANGES_TABLE)
    scores_table = job.state("scores")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Duplicates share a subject_id, so the pruned history also suffices for deduplication.
        if (history := scores_table.history(before=batch_id)) is not None:
            history = history.filter(key_range_predicate(batch, "subject_id"))
        with first_deliveries(batch, "score_id", history) as deduplicated_df:
            new_scores = scores_table.write(batch_id, deduplicated_df)
        series = new_scores.selectExpr("*", "true AS is_new")
        if history is not None:
            adjacent_scores = get_adjacent_history(
                history.drop(VERSION_COLUMN),
                new_scores,
                _SERIES_KEYS,
                SCORE_VERSION_COLUMNS,
            )
            series = series.unionByName(
                adjacent_scores.selectExpr("*", "false AS is_new")
            )
        job.table.write(batch_id, _compute_tier_change_updates(series))
        scores_table.compact(batch_id, "subject_id")
        job.table.compact(batch_id, "score_id")

    job.catch_up(_read_valid_scores(spark, data_dir), process_batch)
    return read_tier_changes(spark, job.folder)


def _compute_tier_change_updates(series: DataFrame) -> DataFrame:
    """Return tier changes for new scores and revisions for existing ones that follow a new one."""
    tier_delta = f"{RISK_TIERS.level('score')} - {RISK_TIERS.level('previous.score')}"
    return (
        with_previous_row(series, _SERIES_KEYS, SCORE_VERSION_COLUMNS)
        .filter(f"if(is_new, {tier_delta} != 0, previous.is_new)")
        .selectExpr(
            "score_id",
            "scorer",
            "subject_id",
            "previous.score_id AS previous_score_id",
            f"{RISK_TIERS.label('previous.score')} AS from_tier",
            f"{RISK_TIERS.label('score')} AS to_tier",
            f"CASE WHEN {tier_delta} > 0 THEN 'up' WHEN {tier_delta} < 0 THEN 'down' END AS direction",
            "NOT is_new AS is_revision",
        )
    )


def read_tier_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``stream_tier_changes`` output with revisions applied. Safe to call while it runs."""
    changelog = FeedJob(spark, output_dir, _TIER_CHANGES_TABLE).table.history()
    revisions = changelog.filter("is_revision").selectExpr(
        "score_id AS revised_id", f"{VERSION_COLUMN} AS revised_in"
    )
    is_superseded = expr(f"score_id = revised_id AND {VERSION_COLUMN} < revised_in")
    current_df = changelog.filter("direction IS NOT NULL").join(
        revisions, is_superseded, "anti"
    )
    return current_df.drop("is_revision", VERSION_COLUMN)


def stream_calibration_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``calibration``: observed vs. predicted risk by scorer, month and tier.

    Includes every valid score, not just each subject's latest, to expose drift by month. Labels
    come from a snapshot taken on the first run and sorted by subject.
    """
    subjects = read_table(spark, data_dir, "subjects", "subject_id", "ckd_risk")
    job = FeedJob(spark, resolve_output_dir(spark, output_dir), "calibration")
    labels = job.lookup_copy(
        "labels", subjects.filter(is_binary("ckd_risk")), "subject_id"
    )
    return job.keep_report(
        _read_valid_scores(spark, data_dir),
        "score_id",
        _CALIBRATION_KEYS,
        terms=lambda scores: _compute_calibration_totals(scores, labels),
        measures=[
            "n_scores",
            "n_labelled",
            f"{percent('cases', 'n_labelled')} AS actual_ckd_pct",
            f"{percent('predicted', 'n_labelled')} AS mean_pred_prob_pct",
            "try_divide(squared_error, n_labelled) AS brier",
        ],
    )


def _compute_calibration_totals(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute per-subject partial sums for each scorer, month and risk tier.

    Scores are pre-aggregated per subject for both possible labels before joining the labels, so a
    subject with many scores cannot skew the join.
    """
    group_exprs = (
        f"{month_label('scored_at')} AS month",
        f"{RISK_TIERS.label('score')} AS risk_tier",
    )
    subject_totals = scores.groupBy("subject_id", "scorer", *exprs(*group_exprs)).agg(
        *exprs(
            "count(*) AS n_scores",
            "sum(score) AS predicted",
            "sum((1 - score) * (1 - score)) AS error_if_case",
            "sum(score * score) AS error_if_not",
        )
    )
    subject_ids = scores.select("subject_id").distinct()
    labels_in_range = labels.filter(key_range_predicate(scores, "subject_id"))
    labels = filter_by_keys(
        labels_in_range, "subject_id", subject_ids, at_most=scores.count()
    )
    return subject_totals.join(labels, "subject_id", "left").selectExpr(
        *_CALIBRATION_KEYS,
        "n_scores",
        "if(ckd_risk IS NULL, 0, n_scores) AS n_labelled",
        "ckd_risk * n_scores AS cases",
        "if(ckd_risk IS NULL, NULL, predicted) AS predicted",
        "CASE ckd_risk WHEN 1 THEN error_if_case WHEN 0 THEN error_if_not END AS squared_error",
    )

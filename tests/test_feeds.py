"""Test that streams and merges give the same results across batching, redelivery and restarts."""

import os
from datetime import datetime
from itertools import count, product

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cohortline.operators import merge
from cohortline.plans import ingest, ingest_sql
from cohortline.sources import versions
from cohortline.sources.tables import MissingColumnsError
from cohortline.sources.versions import VersionedTable
from cohortline.streaming import feeds, scores, scores_sql, updates, updates_sql
from cohortline.study.kidney import STUDY
from cohortline.study.spec import Study
from cohortline.study.tables import read_cohort, read_raw_table, read_table, table_path
from tests import brute_force, made_up
from tests.comparison import (
    assert_matches_sql,
    check_cases_concurrently,
    collect_sorted_rows,
)

JOBS = {
    updates.stream_enrich_updates: ("subject_updates", updates_sql.ENRICHED_UPDATES),
    updates.stream_monthly_prevalence: (
        "subject_updates",
        updates_sql.MONTHLY_PREVALENCE,
    ),
    updates.stream_activity_outcomes: (
        "subject_updates",
        updates_sql.ACTIVITY_OUTCOMES,
    ),
    scores.stream_tier_changes: ("outside_scores", scores_sql.TIER_CHANGES),
    scores.stream_calibration_monitor: (
        "outside_scores",
        scores_sql.MONTHLY_CALIBRATION,
    ),
    ingest.merge_subject_updates: ("subject_updates", ingest_sql.MERGE_SUBJECT_UPDATES),
}


class Crash(Exception):
    """Raised by tests to simulate a crash."""


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "data"), str(tmp_path / "output")


class FeedJobHarness:
    """Runs a job in isolated directories with a subjects table and an initially empty feed."""

    def __init__(self, spark, base_dir, job):
        tables = made_up.generate_adversarial_tables(seed=2, size=120)
        self.spark = spark
        self.job = job
        self.folder = base_dir / job.__name__
        self.feed, self.statement = JOBS[job]
        self.waiting = tables[self.feed]
        made_up.append_table_file(self.folder, "subjects", tables["subjects"])
        (self.folder / f"{self.feed}.parquet").mkdir()

    def deliver(self, row_slice):
        made_up.append_table_file(self.folder, self.feed, self.waiting[row_slice])

    def run(self):
        return self.job(self.spark, str(self.folder), str(self.folder / "output"))

    def run_and_check(self):
        assert_matches_sql(self.run(), self.statement, str(self.folder))


def test_results_match_sql_after_each_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    harnesses = {job: FeedJobHarness(spark, tmp_path, job) for job in JOBS}
    first, second, third = (slice(start, None, 3) for start in range(3))
    for slices, broadcast_limit in [
        ([first], 999),
        ([second], 999),
        ([third, first], 0),
        ([], 0),
    ]:
        monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", broadcast_limit)
        for harness, row_slice in product(harnesses.values(), slices):
            harness.deliver(row_slice)
        check_cases_concurrently(JOBS, lambda job: harnesses[job].run_and_check())


def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    original_write = VersionedTable.write
    crashed_versions = set()

    def write_and_crash_once(table, version, df):
        result = original_write(table, version, df)
        if (table.path, version) not in crashed_versions and version <= 1:
            crashed_versions.add((table.path, version))
            raise Crash("injected crash")
        return result

    def check(job):
        harness = FeedJobHarness(spark, tmp_path, job)
        harness.deliver(slice(0, None, 2))
        harness.deliver(slice(1, None, 2))
        for crash_count in count():
            try:
                harness.run_and_check()
                break
            except (Crash, StreamingQueryException) as error:
                assert "injected crash" in str(error)
        assert crash_count >= 2

    monkeypatch.setattr(VersionedTable, "write", write_and_crash_once)
    monkeypatch.setattr(feeds, "BYTES_PER_BATCH", 1)
    check_cases_concurrently(JOBS, check)


def test_jobs_can_start_with_empty_feed(spark, tmp_path):
    def check(job):
        harness = FeedJobHarness(spark, tmp_path, job)
        starts_from_cohort = job in (
            updates.stream_activity_outcomes,
            ingest.merge_subject_updates,
        )
        assert harness.run().isEmpty() != starts_from_cohort
        harness.deliver(slice(None))
        harness.run_and_check()

    check_cases_concurrently(JOBS, check)


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    harness = FeedJobHarness(spark, tmp_path, updates.stream_enrich_updates)
    harness.deliver(slice(0, None, 2))
    harness.run()
    harness.deliver(slice(1, None, 2))
    os.utime(
        max((harness.folder / f"{harness.feed}.parquet").iterdir()), (10**9, 10**9)
    )
    harness.run_and_check()


def test_missing_feed_or_column_raises(spark, small_dir, folders):
    with pytest.raises(AnalysisException, match="outside_scores"):
        scores.stream_tier_changes(spark, *folders)
    incomplete_df = read_raw_table(spark, small_dir, "outside_scores").drop("scored_at")
    incomplete_df.write.parquet(table_path(folders[0], "outside_scores"))
    with pytest.raises(MissingColumnsError, match="scored_at"):
        scores.stream_tier_changes(spark, *folders)


def test_late_scores_insert_update_and_delete_tier_changes(spark, folders):
    def ingest_scores(*scores_by_day):
        base_record = {"subject_id": 1, "scorer": "made up"}
        records = [
            base_record
            | {"score_id": day, "scored_at": datetime(2025, 1, day), "score": score}
            for day, score in scores_by_day
        ]
        made_up.append_table_file(folders[0], "outside_scores", records)
        tier_changes_df = scores.stream_tier_changes(spark, *folders)
        return collect_sorted_rows(
            tier_changes_df, "score_id", "previous_score_id", "direction"
        )

    assert ingest_scores((1, 0.1), (9, 0.3)) == [(9, 1, "up")]
    assert ingest_scores((3, 0.9)) == [(3, 1, "up"), (9, 3, "down")]
    assert ingest_scores((5, 0.3)) == [(3, 1, "up"), (5, 3, "down")]
    assert ingest_scores((7, 0.1)) == [
        (3, 1, "up"),
        (5, 3, "down"),
        (7, 5, "down"),
        (9, 7, "up"),
    ]


def test_correcting_extreme_outlier_restores_mean(spark, folders):
    subjects = [
        {"subject_id": i, "weekly_km": 0, "bmi": bmi}
        for i, bmi in enumerate([20.5, 1e30, 24.5])
    ]
    timestamp = datetime(2025, 1, 1)
    correction = {
        "update_id": 1,
        "recorded_at": timestamp,
        "received_at": timestamp,
        "withdrawn": False,
    }
    made_up.append_table_file(folders[0], "subjects", subjects)
    made_up.append_table_file(
        folders[0], "subject_updates", [subjects[1] | correction | {"bmi": 30}]
    )
    assert collect_sorted_rows(
        updates.stream_activity_outcomes(spark, *folders), "n", "mean_bmi"
    ) == [(3, 25)]


def test_restarted_stream_reuses_model_and_matches_batch_scoring(
    spark, data_dir, folders, monkeypatch
):
    subject_rows, update_rows = (
        read_raw_table(spark, data_dir, name).toArrow().to_pylist()
        for name in ("subjects", "subject_updates")
    )
    updates_df = (
        read_table(spark, data_dir, "subject_updates")
        .filter("NOT withdrawn")
        .distinct()
    )
    expected_df = STUDY.score(
        STUDY.enrich(updates_df), STUDY.fit_forest(read_cohort(spark, data_dir))
    )

    made_up.append_table_file(folders[0], "subjects", subject_rows)
    made_up.append_table_file(folders[0], "subject_updates", update_rows[:2000])
    updates.stream_model_scoring(spark, *folders)
    made_up.append_table_file(folders[0], "subject_updates", update_rows[1500:])
    monkeypatch.delattr(Study, "fit")
    actual_df = updates.stream_model_scoring(spark, *folders)

    columns = ["update_id", "subject_id", "ckd_risk", "ckd_pred_prob", "risk_tier"]
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    assert actual_df.filter("scorable = (ckd_pred_prob IS NULL)").isEmpty()
    labeled_scores = collect_sorted_rows(
        actual_df.filter("scorable AND ckd_risk IS NOT NULL"),
        "ckd_risk",
        "ckd_pred_prob",
    )
    assert brute_force.auc(*zip(*labeled_scores)) > 0.9

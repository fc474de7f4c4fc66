"""Tests for schema enforcement, output writes and the shared checkpoint directory."""

from datetime import UTC, datetime
from math import nan
from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortline.plans import ingest, screenings
from cohortline.session import run_concurrently
from cohortline.sources.tables import (
    MissingColumnsError,
    conform_to_schema,
    publish,
    create_local_df,
)
from cohortline.sources.versions import VersionedTable
from cohortline.sources.workspace import (
    resolve_output_dir,
    scratch_scope,
    get_checkpoint_dir,
    stored,
)
from cohortline.study.kidney import COLUMNS, STUDY
from cohortline.study.tables import read_raw_table
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_ingest_error_lists_all_missing_columns(spark, small_dir, tmp_path):
    incomplete_df = read_raw_table(spark, small_dir, "subjects").drop("bmi", "ckd_risk")
    publish(incomplete_df, str(tmp_path), "subjects.parquet")
    with pytest.raises(MissingColumnsError, match="bmi, ckd_risk"):
        ingest.typed_ingest(spark, str(tmp_path))


def test_columns_are_resolved_by_name_and_cast(spark):
    raw_df = create_local_df(
        spark, [("x", nan, "NaN", 3)], "extra string, B double, a string, c int"
    )
    conformed_df = conform_to_schema(raw_df, {"a": "double", "b": "int", "c": "double"})
    assert conformed_df.dtypes == [("a", "double"), ("b", "int"), ("c", "double")]
    assert conformed_df.first() == (None, None, 3.0)


def test_timestamps_are_cast_to_timestamp_ntz_in_utc(spark):
    raw_df = create_local_df(
        spark, [(datetime(2025, 11, 2, 9, 30, tzinfo=UTC),)], "taken timestamp"
    )
    assert conform_to_schema(raw_df, {"taken": "timestamp_ntz"}).first()[0] == datetime(
        2025, 11, 2, 9, 30
    )


def test_conform_to_schema_is_idempotent(spark, hostile_dir):
    ingested_df = ingest.typed_ingest(spark, hostile_dir)
    reconformed_df = conform_to_schema(
        ingested_df.select(*reversed(ingested_df.columns)), STUDY.schema
    )
    assert_same_rows(reconformed_df.toArrow(), ingested_df.toArrow())


def test_rerun_overwrites_partial_output(spark, small_dir, tmp_path):
    expected = screenings.screenings_to_subjects(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    (tmp_path / "screened_subjects" / "part-cut-short.parquet").write_bytes(b"PAR1")
    (tmp_path / "notes.txt").write_text("not the job's own")
    rerun_df = screenings.screenings_to_subjects(spark, small_dir, str(tmp_path))
    assert_same_rows(rerun_df.toArrow(), expected)
    assert (tmp_path / "notes.txt").exists()


def test_rejected_lines_are_quarantined_unmodified(spark, hostile_dir, tmp_path):
    ingest.text_ingest(spark, hostile_dir, str(tmp_path))
    status_by_id = dict(
        collect_sorted_rows(
            ingest.text_ingest(spark, hostile_dir, str(tmp_path)), "line_id", "status"
        )
    )
    lines = collect_sorted_rows(read_raw_table(spark, hostile_dir, "intake_lines"))
    rejected_rows = [
        (*line, status_by_id[line[0]])
        for line in lines
        if status_by_id.get(line[0], "ok") != "ok"
    ]
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))

    assert set(status_by_id.values()) == {"ok", "bad_value", "field_count"}
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == rejected_rows
    )
    assert accepted_df.dtypes == [("line_id", "bigint"), *COLUMNS.items()]
    assert accepted_df.count() == len(status_by_id) - len(rejected_rows)


def test_only_committed_versions_are_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.latest() is None and table.history() is None
    for version in (2, 10, 11):
        table.write(version, create_local_df(spark, [(version * 100,)], "x int"))
    (tmp_path / "table" / "version=11" / "_SUCCESS").unlink()

    assert table.versions() == [2, 10]
    assert collect_sorted_rows(table.latest()) == [(1000,)]
    assert collect_sorted_rows(table.latest(before=10)) == [(200,)]
    assert collect_sorted_rows(table.history()) == [(200, 2), (1000, 10)]


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert Path(first_dir.removeprefix("file:")).is_relative_to(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_intermediate_files(spark):
    def get_existence_flags(files):
        return {Path(file.removeprefix("file:")).exists() for file in files}

    unscoped_df = stored(spark.range(5))
    with scratch_scope(spark):
        scoped_dfs = [
            stored(unscoped_df),
            *run_concurrently(spark, lambda: stored(unscoped_df)),
        ]
        files = [file for df in scoped_dfs for file in df.inputFiles()]
        assert get_existence_flags(files) == {True}
    assert get_existence_flags(files) == {False} and unscoped_df.count() == 5


def _cluster_session(configured, current):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = current
    session.conf.get.return_value = configured
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_cluster_session(configured=None, current=None))


@pytest.mark.parametrize("current", [None, "hdfs://cluster/elsewhere/1"])
def test_checkpoint_dir_configured_after_startup_is_used(current):
    session = _cluster_session("hdfs:///shared", current)
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

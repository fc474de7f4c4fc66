"""Per-batch cost stays bounded as a feed grows. All records are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortline.operators.merge import MAX_KEY_RANGES, key_range_predicate
from cohortline.plans import ingest
from cohortline.sources import versions
from cohortline.sources.tables import create_local_df
from cohortline.sources.versions import MAX_FOLDERS, VersionedTable
from cohortline.streaming import feeds, updates
from tests import made_up
from tests.comparison import collect_sorted_rows
from tests.test_feeds import Crash, FeedJobHarness


def test_stream_bounds_folder_reads_and_recovers_from_partial_writes(
    spark, tmp_path, monkeypatch
):
    harness = FeedJobHarness(spark, tmp_path, updates.stream_monthly_prevalence)
    for batch_index in range(20):
        harness.deliver(slice(batch_index, None, 20))
    original_parts = VersionedTable.parts
    original_write = versions.write_once
    folders_read = []
    failed_folders = set()

    def spy_on_parts(table, before=None):
        folders_read.append(len(parts := original_parts(table, before)))
        return parts

    def fail_first_write(df, folder):
        if folder in failed_folders or not (
            "_merged" in folder or folder.endswith("prevalence/version=3")
        ):
            return original_write(df, folder)
        failed_folders.add(folder)
        original_write(df.limit(1), folder)
        Path(folder, "_SUCCESS").unlink()
        raise Crash("injected crash")

    monkeypatch.setattr(VersionedTable, "parts", spy_on_parts)
    monkeypatch.setattr(versions, "write_once", fail_first_write)
    monkeypatch.setattr(feeds, "BYTES_PER_BATCH", 1)
    while True:
        try:
            harness.run_and_check()
            break
        except StreamingQueryException as error:
            assert "injected crash" in str(error)
            report = feeds.read_report(
                spark, str(harness.folder / "output"), "monthly_prevalence"
            )
            assert report.count() > 1
    assert (
        len(failed_folders) >= 3
        and len(folders_read) >= 20
        and max(folders_read) <= MAX_FOLDERS
    )


def test_compaction_preserves_rows_and_lists_superseded_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 4)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(8):
        table.write(version, spark.range(5000 if version == 0 else 1, numPartitions=1))
        table.compact(version, "id")
    expected = [(0, 5000), *((version, 1) for version in range(1, 8))]
    assert collect_sorted_rows(table.history().groupBy("version").count()) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(table.path).groupBy("version").count())
        == expected
    )
    assert [part.count() for part in table.parts()] == [5003, 3, 1]
    assert table.superseded_folders() == [f"{tmp_path}/version={n}" for n in range(7)]


@pytest.mark.parametrize("stragglers", [[], [3, 70_000], [-(2**63), 2**63 - 1]])
def test_late_duplicates_do_not_widen_key_ranges(spark, tmp_path, capsys, stragglers):
    keys = [*range(90_000, 90_500), *stragglers]
    batch = create_local_df(spark, [(key,) for key in keys], "id bigint")
    spark.range(100_000).write.parquet(str(tmp_path / "state"))
    predicate = key_range_predicate(batch, "id")
    filtered_df = spark.read.parquet(str(tmp_path / "state")).filter(predicate)
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(id,90000)" in capsys.readouterr().out
    assert batch.filter(predicate).count() == len(keys) >= filtered_df.count()


def test_key_range_count_is_capped_for_sparse_keys(spark):
    batch = spark.range(5000).selectExpr("id * id AS id")
    predicate = key_range_predicate(batch, "id")
    assert (
        predicate.count(">=") == MAX_KEY_RANGES
        and batch.filter(predicate).count() == 5000
    )


def test_merge_writes_only_changed_rows(spark, tmp_path):
    harness = FeedJobHarness(spark, tmp_path, ingest.merge_subject_updates)
    output_dir = harness.folder / "output"
    feed_dir = harness.folder / "subject_updates.parquet"
    harness.deliver(slice(None))
    harness.run()
    written_paths = set(output_dir.rglob("*"))
    harness.run_and_check()
    assert set(output_dir.rglob("*")) == written_paths

    recorded_at = datetime(2026, 1, 1)
    new_updates = [
        harness.waiting[0] | {"update_id": 10**6 + n, "recorded_at": recorded_at}
        for n in range(2)
    ]
    made_up.append_table_file(
        harness.folder, harness.feed, [*harness.waiting[:50], new_updates[0]]
    )
    harness.run_and_check()
    pq.write_table(
        made_up.arrow_table(harness.feed, new_updates), max(feed_dir.iterdir())
    )
    harness.run_and_check()
    changes = (
        VersionedTable(spark, str(output_dir / "cohort"))
        .history()
        .filter("version > 0")
    )
    assert collect_sorted_rows(changes, "version", "update_id") == [
        (1, 10**6),
        (2, 10**6 + 1),
    ]

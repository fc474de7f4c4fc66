"""Streaming reads of Parquet feeds and state management for the jobs that consume them."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.expressions import exprs
from cohortline.operators.merge import filter_by_keys, key_range_predicate
from cohortline.operators.reports import sort_report
from cohortline.sources.tables import (
    Schema,
    conform_to_schema,
    schema_to_ddl,
    require_columns,
    create_local_df,
)
from cohortline.sources.versions import (
    FIRST_VERSION,
    VERSION_COLUMN,
    VersionedTable,
    cluster_by_key,
    write_once,
)
from cohortline.sources.workspace import persisted, scratch_scope

BYTES_PER_BATCH = 256 * 2**30
"""Micro-batch size limit when processing a backlog. Bounds the work lost in a crash."""


def read_feed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory as a stream with the given schema."""
    try:
        require_columns(spark.read.parquet(path), schema)
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files_yet:
            raise
    # The file source requires a plain path to be a directory, but a glob can also match a file.
    pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    # The default maxFileAge would skip files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )
    return conform_to_schema(
        reader.schema(schema_to_ddl(schema)).parquet(pattern), schema
    )


@contextmanager
def first_deliveries(
    batch: DataFrame, key: str, delivered: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield ``batch`` deduplicated on the integer ``key``, excluding keys already in ``delivered``.

    Duplicates within the batch are combined before the shuffle. Only the key column of
    ``delivered`` is read, and only within the batch's key ranges.
    """
    deduplicated_df = batch.dropDuplicates([key])
    if delivered is None:
        yield deduplicated_df
        return
    with persisted(batch.select(key).distinct()) as keys:
        seen_keys = delivered.select(key).filter(key_range_predicate(keys, key))
        yield deduplicated_df.join(
            filter_by_keys(seen_keys, key, keys, keys.count()), key, "anti"
        )


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """Read the latest complete version of report ``name``. Safe to call while the stream runs."""
    return FeedJob(spark, output_dir, name).table.latest()


@dataclass(frozen=True)
class FeedJob:
    """Maintains the table ``folder/name`` from a stream, with state in ``folder/name_state``."""

    spark: SparkSession
    folder: str
    name: str

    def state_path(self, state_name: str) -> str:
        """Return the path of ``state_name`` in the job's state directory."""
        return f"{self.folder}/{self.name}_state/{state_name}"

    def state(self, state_name: str) -> VersionedTable:
        """Return the named state table, which has one version per batch."""
        return VersionedTable(self.spark, self.state_path(state_name))

    @property
    def table(self) -> VersionedTable:
        """The output table. Each version holds a batch's new rows or a full report snapshot."""
        return VersionedTable(self.spark, f"{self.folder}/{self.name}")

    def lookup_copy(self, state_name: str, static_df: DataFrame, key: str) -> DataFrame:
        """Return a write-once copy of a static table, clustered by ``key`` for data skipping."""
        return write_once(cluster_by_key(static_df, key), self.state_path(state_name))

    def catch_up(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each pending batch and its ID. It must write to ``table``."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(
            availableNow=True
        )
        query = writer.option(
            "checkpointLocation", self.state_path("checkpoint")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        # An empty feed triggers no batches, but downstream readers still need an output table.
        if not self.table.versions():
            process_with_cleanup(
                create_local_df(self.spark, [], stream.schema.toDDL()), FIRST_VERSION
            )

    def append_once(
        self,
        stream: DataFrame,
        key: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Deduplicate on ``key``, transform and append the new rows, and return the full table."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with first_deliveries(
                batch, key, self.table.history(before=batch_id)
            ) as new_df:
                self.table.write(batch_id, transform(new_df))
            self.table.compact(batch_id, key)

        self.catch_up(stream, process_batch)
        return self.table.history().drop(VERSION_COLUMN)

    def keep_report(
        self,
        stream: DataFrame,
        key: str,
        by: Sequence[str],
        terms: Callable[[DataFrame], DataFrame],
        measures: Sequence[str],
    ) -> DataFrame:
        """Incrementally aggregate the stream, deduplicated on ``key``, and return the report.

        ``terms`` maps new rows to the ``by`` columns and the increments to each group's stored
        sums. ``measures`` are SQL expressions over those sums.
        """
        keys_table = self.state("delivered")
        sums_table = self.state("sums")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            seen_keys = keys_table.history(before=batch_id)
            with first_deliveries(batch, key, seen_keys) as new_df, persisted(new_df):
                keys_table.write(batch_id, new_df.select(key).sortWithinPartitions(key))
                terms_df, previous_sums = terms(new_df), sums_table.latest(
                    before=batch_id
                )
                terms_df = (
                    terms_df
                    if previous_sums is None
                    else terms_df.unionByName(previous_sums)
                )
                sum_exprs = (
                    f"sum({name}) AS {name}"
                    for name in terms_df.columns
                    if name not in by
                )
                updated_sums = sums_table.write(
                    batch_id, terms_df.groupBy(*by).agg(*exprs(*sum_exprs))
                )
            self.table.write(
                batch_id, sort_report(updated_sums.selectExpr(*by, *measures), *by)
            )
            keys_table.compact(batch_id, key)

        self.catch_up(stream, process_batch)
        return self.table.latest()

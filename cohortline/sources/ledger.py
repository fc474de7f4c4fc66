"""Tracking of processed files for incremental batch ingestion."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortline.sources.versions import VersionedTable


@contextmanager
def new_files(path: str, ledger: VersionedTable) -> Iterator[DataFrame | None]:
    """Yield the rows of unprocessed Parquet files at ``path``, or None if no files are new.

    A file is reprocessed if its size or modification time has changed. Files are committed to the
    ledger only when the ``with`` block exits without an error, so processing is at-least-once and
    the block must be idempotent. Already processed files are listed but never opened.
    """
    spark = ledger.spark
    version = ledger.next_version()
    files_df = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    ).select("_metadata.file_path", "length", "modificationTime")
    if (processed_df := ledger.history(before=version)) is not None:
        files_df = files_df.join(processed_df, files_df.columns, "anti")
    unprocessed_files = files_df.toArrow()
    if not unprocessed_files:
        yield None
        return
    is_unprocessed = col("_metadata.file_path").isin(
        unprocessed_files["file_path"].to_pylist()
    )
    yield spark.read.parquet(path).filter(is_unprocessed)
    ledger.write(version, spark.createDataFrame(unprocessed_files).coalesce(1))
    ledger.compact(version, "file_path")

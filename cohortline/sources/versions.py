"""Versioned outputs committed with success markers, so interrupted jobs can be safely rerun."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.workspace import resolve_hadoop_path

VERSION_COLUMN = "version"
FIRST_VERSION = -1
MAX_FOLDERS = 8
"""Maximum number of active folders in a table's history if it is compacted after every write."""

_SUCCESS_MARKER = "_SUCCESS"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Commit a folder by writing its success marker."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    file_system.create(marker_path).close()


def is_marked_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a success marker."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return file_system.exists(marker_path)


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet unless the folder is already committed, then read the folder back."""
    if not is_marked_complete(df.sparkSession, folder):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key`` to enable data skipping with Parquet statistics."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


class VersionRange(NamedTuple):
    """The inclusive range of versions stored in one folder."""

    first: int
    last: int


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as Parquet folders ``path/version=N``, each committed by a success marker.

    A job reads earlier versions and writes a new one. Committed folders are immutable. An
    interrupted write leaves an uncommitted folder that readers ignore and a retry overwrites. A
    version holds either a full snapshot (``latest``) or one batch of changes (``history``).
    Compacted version ranges are stored under ``path/_merged``, which plain Parquet readers ignore.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._numbers(f"{self.path}/{VERSION_COLUMN}=*")

    def next_version(self) -> int:
        """Return the version number following the latest committed version."""
        return max(self.versions(), default=FIRST_VERSION) + 1

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write a version unless it is already committed, then read it back."""
        return write_once(df, self._folder(VersionRange(version, version)))

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        for version in range(self._newest(before), FIRST_VERSION - 1, -1):
            if is_marked_complete(
                self.spark, folder := self._folder(VersionRange(version, version))
            ):
                return self.spark.read.parquet(folder)
        return None

    def parts(self, before: int | None = None) -> list[DataFrame]:
        """Return one DataFrame per history folder, oldest first, each with a ``version`` column."""
        return self._read(self._spans(before))

    def history(self, before: int | None = None) -> DataFrame | None:
        """Union all committed versions with a ``version`` column, or return None if none exist."""
        part_dfs = self.parts(before)
        return reduce(DataFrame.unionByName, part_dfs) if part_dfs else None

    def compact(
        self,
        before: int,
        key: str,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the most recent versions below ``before`` into one folder, clustered by ``key``.

        Does nothing until the history below ``before`` reaches ``MAX_FOLDERS`` folders. To limit
        write amplification, a compacted folder is merged again only if it is no larger than the
        newer folders combined, or to bound the folder count. ``prune`` may drop obsolete rows.
        """
        remaining_ranges = self._spans(before)
        if len(remaining_ranges) < MAX_FOLDERS:
            return
        ranges_to_merge: list[VersionRange] = []
        while remaining_ranges and (
            len(remaining_ranges) >= MAX_FOLDERS // 2
            or remaining_ranges[-1].first == remaining_ranges[-1].last
            or self._bytes(remaining_ranges[-1])
            <= sum(map(self._bytes, ranges_to_merge))
        ):
            ranges_to_merge.insert(0, remaining_ranges.pop())
        merged_df = prune(reduce(DataFrame.unionByName, self._read(ranges_to_merge)))
        write_once(
            cluster_by_key(merged_df, key),
            self._folder(
                VersionRange(ranges_to_merge[0].first, ranges_to_merge[-1].last)
            ),
        )

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction, safe to delete once no reader has them open."""
        all_ranges = [VersionRange(version, version) for version in self.versions()]
        for last in self._numbers(f"{self.path}/_merged/last=*/first=*", level=2):
            all_ranges += [VersionRange(first, last) for first in self._firsts(last)]
        return [
            self._folder(version_range)
            for version_range in sorted(set(all_ranges) - set(self._spans(None)))
        ]

    def _newest(self, before: int | None) -> int:
        return (self.next_version() if before is None else before) - 1

    def _spans(self, before: int | None) -> list[VersionRange]:
        """Return the active version ranges, oldest first, preferring compacted folders."""
        version_ranges, last = [], self._newest(before)
        while last >= FIRST_VERSION:
            version_range = VersionRange(min(self._firsts(last), default=last), last)
            if is_marked_complete(self.spark, self._folder(version_range)):
                version_ranges.insert(0, version_range)
            last = version_range.first - 1
        return version_ranges

    def _read(self, version_ranges: list[VersionRange]) -> list[DataFrame]:
        if not version_ranges:
            return []
        data_schema = (
            self.spark.read.parquet(self._folder(version_ranges[-1]))
            .drop(VERSION_COLUMN)
            .schema
        )
        reader = self.spark.read.schema(f"{data_schema.toDDL()}, {VERSION_COLUMN} int")
        # Only compacted folders store the version as a column.
        return [
            reader.parquet(self._folder(version_range)).fillna(
                {VERSION_COLUMN: version_range.last}
            )
            for version_range in version_ranges
        ]

    def _firsts(self, last: int) -> list[int]:
        return self._numbers(f"{self.path}/_merged/last={last}/first=*")

    def _numbers(self, pattern: str, level: int = 1) -> list[int]:
        """Parse version numbers from committed folder names, or their parents' for ``level`` 2."""
        file_system, marker_glob = resolve_hadoop_path(
            self.spark, f"{pattern}/{_SUCCESS_MARKER}"
        )
        marker_paths = (
            status.getPath().toString()
            for status in file_system.globStatus(marker_glob) or ()
        )
        return sorted(
            {
                int(path.split("/")[-1 - level].partition("=")[2])
                for path in marker_paths
            }
        )

    def _bytes(self, version_range: VersionRange) -> int:
        file_system, folder = resolve_hadoop_path(
            self.spark, self._folder(version_range)
        )
        return file_system.getContentSummary(folder).getLength()

    def _folder(self, version_range: VersionRange) -> str:
        if version_range.first == version_range.last:
            return f"{self.path}/{VERSION_COLUMN}={version_range.last}"
        return (
            f"{self.path}/_merged/last={version_range.last}/first={version_range.first}"
        )

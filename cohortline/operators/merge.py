"""Merge a batch of versioned records into a large table on an integer key."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from cohortline.operators.ordered import latest

MAX_BROADCAST_KEYS = 2_000_000
"""Maximum number of rows to broadcast, each holding a key and its version as 64-bit values."""

MAX_KEY_RANGES = 64
_GRID_BITS = 16


def broadcast_if_small(keys_df: DataFrame, at_most: int) -> DataFrame:
    """Broadcast ``keys_df`` if its maximum row count, ``at_most``, is within the broadcast limit.

    This avoids shuffling the large table in the usual case of joining it with a small batch.
    """
    return broadcast(keys_df) if at_most <= MAX_BROADCAST_KEYS else keys_df


def filter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, at_most: int
) -> DataFrame:
    """Keep the rows whose ``key`` appears in ``keys_df``, which has up to ``at_most`` rows."""
    return df.join(broadcast_if_small(keys_df.select(key), at_most), key, "semi")


def key_range_predicate(batch: DataFrame, key: str) -> str:
    """Build a predicate that covers all keys in the batch and lets Parquet skip most other rows.

    The predicate is a few ranges split at the widest gaps between keys, so a late duplicate of an
    old key adds only that key. Keys are first aggregated into a bounded number of buckets.
    """
    min_key, max_key = batch.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return "false"
    bucket = shiftright(key, max((max_key - min_key).bit_length() - _GRID_BITS, 0))
    bounds = (
        batch.groupBy(bucket)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .toArrow()
    )
    lows = np.sort(bounds["low"])
    highs = np.sort(bounds["high"])
    gaps = lows[1:].astype(np.uint64) - highs[:-1].astype(np.uint64)
    widest_indices = np.argsort(gaps)[::-1][: MAX_KEY_RANGES - 1]
    split_indices = np.sort(widest_indices[gaps[widest_indices] > 1])
    key_ranges = zip(
        [min_key, *lows[split_indices + 1]], [*highs[split_indices], max_key]
    )
    return " OR ".join(
        f"{key} >= {start}L AND {key} <= {end}L" for start, end in key_ranges
    )


def get_adjacent_history(
    history: DataFrame,
    incoming: DataFrame,
    series_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the history rows of each series that could be adjacent to an incoming row.

    These are all rows at or after the key's earliest incoming time, plus the last row before it,
    which keeps long histories out of the shuffle. ``series_cols`` must start with the key and
    ``version_cols`` with a time column.
    """
    key, time_col = series_cols[0], version_cols[0]
    start_times = incoming.groupBy(key).agg(expr(f"min({time_col}) AS _start"))
    matched_history = history.join(
        broadcast_if_small(start_times, incoming.count()), key
    )
    dedup_key = f"if({time_col} >= _start, struct({', '.join(version_cols)}), NULL)"
    return latest(matched_history, [*series_cols, dedup_key], version_cols).drop(
        "_start"
    )


def merge_versions(
    table: DataFrame, incoming: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Merge ``incoming`` into ``table``, keeping the latest version of each key.

    Both inputs must have the same columns and one row per key. Deletes are ordinary versions and
    must stay in the table as tombstones so that an older record cannot undo them. The result is
    then the same however the feed is batched, ordered or replayed.
    ``incoming`` is read several times and should be cached.
    """
    num_rows = incoming.count()
    new_versions = broadcast_if_small(
        incoming.select(key, *version_cols), num_rows
    ).alias("new")
    is_superseded = expr(f"new.{key} = old.{key} AND {_is_newer(version_cols)}")
    unchanged = table.alias("old").join(new_versions, is_superseded, "anti")
    return unchanged.unionByName(winners(table, incoming, key, version_cols, num_rows))


def winners(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    version_cols: Sequence[str],
    at_most: int,
) -> DataFrame:
    """Return the incoming rows that are newer than every existing version of their key.

    ``at_most`` is an upper bound on the row count of ``incoming``.
    """
    existing = filter_by_keys(
        history.select(key, *version_cols), key, incoming, at_most
    ).alias("old")
    is_stale = expr(f"new.{key} = old.{key} AND NOT {_is_newer(version_cols)}")
    return incoming.alias("new").join(existing, is_stale, "anti")


def upsert_changes(
    base: DataFrame, changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert the latest change for each key into ``base``, which has one row per key.

    All ``changes`` must be newer than the rows in ``base``.
    """
    keys_df = broadcast_if_small(changes.select(key).distinct(), changes.count())
    return base.join(keys_df, key, "anti").unionByName(
        latest(changes, [key], version_cols)
    )


def version_changes(
    history: DataFrame, incoming: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return a changelog: ``sign`` is 1 for each accepted version and -1 for the one it replaces.

    ``history`` may hold many versions per key. ``incoming`` holds one and should be cached.
    """
    current = latest(
        filter_by_keys(history, key, incoming, incoming.count()), [key], version_cols
    )
    upserts = (
        incoming.alias("new")
        .join(current.alias("old"), expr(f"new.{key} = old.{key}"), "left")
        .filter(f"old.{key} IS NULL OR {_is_newer(version_cols)}")
    )
    signed_structs = ", ".join(
        f"struct({sign} AS sign, {', '.join(f'{alias}.{name}' for name in incoming.columns)})"
        for alias, sign in (("new", 1), ("old", -1))
    )
    return upserts.selectExpr(f"inline(array({signed_structs}))").filter(
        f"{key} IS NOT NULL"
    )


def _is_newer(version_cols: Sequence[str]) -> str:
    new, old = (
        ", ".join(f"{alias}.{name}" for name in version_cols)
        for alias in ("new", "old")
    )
    return f"(struct({new}) > struct({old}))"

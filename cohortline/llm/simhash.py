"""Near-duplicate detection using SimHash fingerprints and covering LSH (Pagh, 2016).

Fingerprints are bucketed by a family of bit masks, built so that any two within the Hamming radius
collide under at least one mask. There are no false negatives, and each candidate pair is verified
by Hamming distance. Exact duplicates share a fingerprint and are bucketed once. Oversized buckets
are split recursively on their unmasked bits. Tasks emit a spanning forest instead of all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortline.functions.expressions import with_exprs
from cohortline.llm.batches import iter_chunks, is_run_start, concat_ranges
from cohortline.llm.components import connected_components, union_components
from cohortline.llm.frames import (
    ROW_KEY,
    texts_with_row_key,
    join_decisions,
    unique_column_name,
)
from cohortline.llm.words import Words
from cohortline.operators.merge import broadcast_if_small
from cohortline.operators.skew import salted_lookup, with_group_min
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import new_scratch_path, scratch_scope, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_BUCKET = 4096
"""Maximum bucket size for pairwise comparison. Larger buckets are split, never truncated."""


def _shingle_hashes(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined shingle and the shingle count per text."""
    widths = words.ends - words.starts + 1
    word_ends = np.cumsum(widths) - 1
    buffer = np.frombuffer(words.data, np.uint8)[concat_ranges(words.starts, widths)]
    buffer[word_ends] = ord(" ")

    n_words = words.counts()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = concat_ranges(words.first[:-1], n_shingles)
    last_word = first_word + np.repeat(
        np.minimum(n_words, shingle_words) - 1, n_shingles
    )
    slices = map(
        slice,
        (word_ends - widths + 1)[first_word].tolist(),
        word_ends[last_word].tolist(),
    )
    shingles = map(buffer.tobytes().__getitem__, slices)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(first_word)), n_shingles


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.between_spaces(pc.ascii_lower(chunk["text"]))
        hashes, n_shingles = _shingle_hashes(words, shingle_words)
        has_shingles = n_shingles > 0
        starts = (np.cumsum(n_shingles) - n_shingles)[has_shingles]
        fingerprints = np.zeros(len(chunk), np.uint64)
        for bit in range(64):
            votes = np.add.reduceat((hashes >> bit) & 1, starts)
            fingerprints[has_shingles] |= (2 * votes > n_shingles[has_shingles]).astype(
                np.uint64
            ) << bit
        signed = pa.array(fingerprints.view(np.int64))
        yield chunk.drop_columns("text").append_column("fingerprint", signed)


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks extending ``base_mask`` such that some mask excludes any ``radius`` other bits.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for a vector
    contains the bits whose assigned vector is not orthogonal to it. Since ``radius`` vectors cannot
    span the space, some vector is orthogonal to all of them. Assigning odd-weight vectors first
    keeps the masks balanced.
    """
    vectors = sorted(
        range(1, 2 << radius), key=lambda v: (v.bit_count() % 2 == 0, v.bit_count())
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    extensions = (
        sum((u & v).bit_count() % 2 << bit for bit, u in vector_by_bit.items())
        for v in vectors
    )
    return [base_mask | (bits - (bits >> 63 << 64)) for bits in extensions]


def bounded_buckets(fingerprints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Assign fingerprints to LSH buckets of at most ``max_bucket`` rows.

    Returns ``mask``, ``bucket`` and ``fingerprint``. Every pair within ``radius`` shares a bucket.
    """
    masks = ", ".join(f"{mask}L" for mask in covering_masks(0, radius))
    members = fingerprints.selectExpr("fingerprint", f"explode(array({masks})) AS mask")
    bucket_keys, bounded_dfs = ["mask", "bucket"], []
    # Each iteration masks half of the remaining free bits, so only a few iterations are needed.
    while True:
        members = with_exprs(members, {"bucket": "fingerprint & mask"})
        bucket_sizes = members.groupBy(*bucket_keys).count()
        oversized = stored(bucket_sizes.filter(f"count > {max_bucket}").drop("count"))
        oversized_per_mask = dict(oversized.groupBy("mask").count().collect())
        if not oversized_per_mask:
            return reduce(DataFrame.unionByName, bounded_dfs, members)
        oversized = broadcast_if_small(oversized, sum(oversized_per_mask.values()))
        bounded_dfs.append(members.join(oversized, bucket_keys, "anti"))
        to_split = stored(
            members.join(oversized, bucket_keys, "semi").repartition(
                "mask", "fingerprint"
            )
        )
        # The mask count depends only on the radius. Two masks can produce the same refined mask.
        refined_masks = [
            (mask, covering_masks(mask, radius)) for mask in oversized_per_mask
        ]
        mask_lookup = create_local_df(
            fingerprints.sparkSession, refined_masks, "mask bigint, finer array<bigint>"
        )
        members = (
            to_split.join(broadcast(mask_lookup), "mask")
            .selectExpr("fingerprint", "explode(finer) AS mask")
            .distinct()
        )


def _spanning_forest(
    masks: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return spanning forest edges for the pairs within ``radius`` in each sorted bucket."""
    starts = np.flatnonzero(is_run_start(masks, fingerprints & masks))
    sizes = np.diff(starts, append=len(fingerprints))
    stops = np.repeat(starts + sizes, sizes)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < stops[rows]]
        if not len(rows):
            break
        matched = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        roots = union_components(roots, matched, matched + offset)
    non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"node": fingerprints[non_root], "root": fingerprints[roots[non_root]]}
    )


def _link_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        # Buffer the last bucket, since it may continue in the next batch.
        last_start = np.flatnonzero(is_run_start(masks, fingerprints & masks)).max(
            initial=0
        )
        yield _spanning_forest(masks[:last_start], fingerprints[:last_start], radius)
        masks = masks[last_start:]
        fingerprints = fingerprints[last_start:]
    yield _spanning_forest(masks, fingerprints, radius)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the minimum of its connected component."""
    if max_bucket < 2**max_distance:
        raise ValueError("buckets cannot be split below 2 to the power of max_distance")
    members = bounded_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance, max_bucket
    )
    edges = (
        members.repartition("mask", "bucket")
        .sortWithinPartitions("bucket", "mask", "fingerprint")
        .drop("bucket")
        .mapInArrow(partial(_link_batches, max_distance), "node bigint, root bigint")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``row``, ``fingerprint`` and the group's minimum row key as ``least``."""
    output_path = new_scratch_path(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        keyed = texts_with_row_key(docs)
        schema = keyed.drop("text").schema.add("fingerprint", "long")
        fingerprints = stored(
            keyed.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
        )
        roots = link_fingerprints(fingerprints, max_distance)
        joined = salted_lookup(fingerprints, roots, ["fingerprint"], "row")
        components = stored(
            with_exprs(joined, {"root": "coalesce(root, fingerprint)"}), output_path
        )
    return with_group_min(components, "root", "row")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and the group's ``component_id`` for each row.

    Text is ASCII-lowercased and split on whitespace. A fingerprint bit is set if it is set in more
    than half of the shingle hashes. A text shorter than a shingle is treated as a single shingle.
    Null and blank texts have fingerprint 0, which is matched like any other.

    A group is a connected component whose edges have a Hamming distance of at most
    ``max_distance``. It is identified by its smallest id, or null if all its ids are null. Rows with
    duplicate ids are grouped by their own texts. Long texts are not truncated, empty input returns
    no rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "if(least.id = row.id, doc_id, least.id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the ``near_duplicate_groups``."""
    key_col = unique_column_name(docs, "row")
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter("row = least").selectExpr(f"row AS {key_col}").distinct()
    )
    return join_decisions(docs, ROW_KEY, canonical_keys)

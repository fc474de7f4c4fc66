"""Detect benchmark contamination in a corpus using spaced seeds, allowing word substitutions.

A seed is the hash of the words that a mask selects from a short span of text; the mask's gaps are
wildcards. Benchmark seeds are joined with the seeds at every position of every document, and each
hit is verified word by word. The benchmark is sent to the executors in bounded blocks, so the
corpus is never shuffled and a passage shared by many documents does not create a hot key.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.functions.expressions import exprs
from cohortline.llm.batches import (
    iter_chunks,
    concat_ranges,
    split_by_weight,
    splitmix64,
)
from cohortline.llm.frames import ROW_TYPE, texts_with_row_key, texts, exclude_documents
from cohortline.llm.probes import scan_with_probe_blocks
from cohortline.llm.words import Words

BLOCK_BYTES = 4 << 20
"""Bytes of benchmark text per corpus scan. The seeds take about twelve times as much memory."""

_HIT_BATCH_SIZE = 1 << 16
_OVERLAP_SCHEMA = (
    f"doc_id bigint, row {ROW_TYPE}, item_id bigint,"
    " start_word bigint, end_word bigint, substitutions bigint"
)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A 1 in a mask marks a word that must match. For every combination of substitution positions, at
    least one mask must avoid them all, so that no overlap is missed. Items shorter than the window
    must match exactly and in full. Items shorter than every mask are skipped because they would
    match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"the masks miss overlaps with substitutions at {positions}"
                )

    def offsets(self) -> list[list[int]]:
        """Return the offsets of the words that must match in each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    def seeds(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per mask, holding the seed that starts at each word position."""
        for mask_id, offsets in enumerate(self.offsets(), start=1):
            count = max(len(hashes) - offsets[-1], 0)
            factors = splitmix64(np.array(offsets, np.uint64) + (mask_id << 32)) | 1
            yield sum(
                hashes[i : i + count] * factor for i, factor in zip(offsets, factors)
            )


def _build_seed_index(rule: OverlapRule, items: DataFrame) -> dict:
    """Index a block's word hashes and sorted seeds, with a bitmap that filters out most misses."""
    block = items.toArrow()
    words = Words.normalized(block["text"].combine_chunks())
    hashes = words.hashes()
    by_mask = list(rule.seeds(hashes))
    seeds = np.concatenate(by_mask)
    order = np.argsort(seeds)
    shift = 64 - min(len(seeds).bit_length() + 5, 24)
    bitmap = np.zeros(1 << 64 - shift, bool)
    bitmap[seeds >> shift] = True
    return {
        "ids": block["item_id"].combine_chunks(),
        "first": words.first,
        "hashes": hashes,
        "seeds": seeds[order],
        "places": np.concatenate(
            [np.arange(len(arr), dtype=np.int32) for arr in by_mask]
        )[order],
        "occupied": bitmap,
        "shift": shift,
    }


def _find_seed_hits(
    rule: OverlapRule, table: dict, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join on seed hash and yield batches of matching document and benchmark item positions."""
    for seeds in rule.seeds(hashes):
        doc_positions = np.flatnonzero(
            table["occupied"][(seeds >> table["shift"]).view(np.int64)]
        )
        match_starts = np.searchsorted(table["seeds"], seeds[doc_positions])
        match_counts = (
            np.searchsorted(table["seeds"], seeds[doc_positions], "right")
            - match_starts
        )
        for start, stop in split_by_weight(match_counts, _HIT_BATCH_SIZE):
            if (counts := match_counts[start:stop]).any():
                item_positions = table["places"][
                    concat_ranges(match_starts[start:stop], counts)
                ]
                yield np.repeat(doc_positions[start:stop], counts), item_positions


def _context_windows(
    hashes: np.ndarray, offsets: np.ndarray, positions: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position's text index, the word hashes within ``radius``, and a validity mask.

    The mask flags the words that belong to the same text as the position.
    """
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    indices = positions[:, None] + np.arange(-radius, radius + 1)
    in_bounds = (indices >= offsets[text_idx, None]) & (
        indices < offsets[text_idx + 1, None]
    )
    return text_idx, hashes.take(indices, mode="clip"), in_bounds


def _verify_hits(rule: OverlapRule, table: dict, words: Words) -> Iterator[pa.Table]:
    """Yield the windows around each seed hit that satisfy the overlap rule."""
    hashes, radius = words.hashes(), rule.window - 1
    for doc_pos, item_pos in _find_seed_hits(rule, table, hashes):
        doc, doc_words, in_doc = _context_windows(hashes, words.first, doc_pos, radius)
        item, item_words, in_item = _context_windows(
            table["hashes"], table["first"], item_pos, radius
        )
        penalties = np.where(in_doc & in_item, doc_words != item_words, rule.window)
        prefix_sums = np.pad(penalties.cumsum(axis=1), ((0, 0), (1, 0)))
        width = np.minimum(
            table["first"][item + 1] - table["first"][item], rule.window
        )[:, None]
        mismatches = np.take_along_axis(
            prefix_sums, np.arange(rule.window) + width, axis=1
        )
        mismatches -= prefix_sums[:, : rule.window]
        hit, shift = np.nonzero(
            mismatches <= (width == rule.window) * rule.substitutions
        )
        start = doc_pos[hit] - radius + shift - words.first[doc[hit]]
        columns = [
            doc[hit],
            item[hit],
            start,
            start + width[hit, 0],
            mismatches[hit, shift],
        ]
        yield pa.table(
            columns, ["doc", "item", "start_word", "end_word", "substitutions"]
        )


def _aggregate_by_pair(windows: pa.Table) -> pa.Table:
    aggregations = [
        ("start_word", "min"),
        ("end_word", "max"),
        ("substitutions", "min"),
    ]
    pairs = windows.group_by(["doc", "item"], use_threads=False).aggregate(aggregations)
    return pairs.rename_columns({f"{name}_{func}": name for name, func in aggregations})


def _overlap_batches(
    rule: OverlapRule, table: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        matches = list(
            map(
                _aggregate_by_pair,
                _verify_hits(rule, table, Words.normalized(chunk["text"])),
            )
        )
        for pairs in (
            _aggregate_by_pair(pa.concat_tables(matches)).to_batches()
            if matches
            else ()
        ):
            yield pa.record_batch(
                {name: chunk[name].take(pairs["doc"]) for name in ("doc_id", "row")}
                | {"item_id": table["ids"].take(pairs["item"])}
                | {
                    name: pairs[name]
                    for name in ("start_word", "end_word", "substitutions")
                }
            )


def _compute_overlaps(
    docs: DataFrame, items: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    return scan_with_probe_blocks(
        texts_with_row_key(docs),
        texts(items, key="item_id").distinct(),
        block_bytes,
        partial(_build_seed_index, rule),
        partial(_overlap_batches, rule),
        _OVERLAP_SCHEMA,
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and distinct benchmark (``item_id``, ``text``) it overlaps.

    Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and
    whitespace. ``start_word`` and the exclusive ``end_word`` span all of the pair's overlaps in the
    document, and ``substitutions`` is the minimum over all windows. Null and empty texts never
    match. Null ids are preserved, and duplicate documents are each reported. Long texts are
    searched in full, empty input returns no rows, and other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, rule, block_bytes).drop("row")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of overlapping items.

    ``overlap_words`` is the length of the row's longest span from ``find_overlaps``, or 0 if none.
    """
    overlap_stats = (
        _compute_overlaps(docs, benchmark, rule, BLOCK_BYTES)
        .groupBy("row")
        .agg(
            *exprs(
                "count(DISTINCT struct(item_id)) AS items",
                "max(end_word - start_word) AS words",
            )
        )
    )
    return (
        texts_with_row_key(docs)
        .join(overlap_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "coalesce(words, 0) AS overlap_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that overlap the benchmark, as defined by ``find_overlaps``."""
    return exclude_documents(
        docs, _compute_overlaps(docs, benchmark, rule, BLOCK_BYTES)
    )

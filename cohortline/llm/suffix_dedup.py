"""Removing passages that repeat across documents, with a sparse suffix array.

A passage is ``min_words`` words in a row. Its *minimiser* is the place in its first half where the
next half-passage has the smallest hash. Equal passages choose the same place, so it is enough to
keep the suffixes that start at minimisers: about one in thirteen for passages of 50 words.

1. The suffixes are sorted by the hash of their first half-passage. One that shares it with no
   neighbour from another document cannot repeat, and most go no further.
2. The others fetch the words around them and are sorted by the words that follow.
3. Matches between neighbours are extended to the right and to the left, to whole passages.

Both sorts are range sorts that break ties by document, so a passage that a third of the corpus
shares is spread over all tasks. Where its run of suffixes is cut, one row per piece settles it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from cohortline.llm.batches import (
    matrix_to_binary,
    to_list_array,
    binary_to_matrix,
    iter_chunks,
    is_run_start,
    concat_ranges,
    splitmix64,
)
from cohortline.llm.frames import ROW_TYPE, texts_with_row_key
from cohortline.llm.words import Words
from cohortline.sources.workspace import stored

MIN_WORDS = 50

_HEAD_SCHEMA = f"row {ROW_TYPE}, head bigint"
_POSITION_SCHEMA = (
    f"row {ROW_TYPE}, places array<bigint>, nearest bigint, farthest bigint"
)
_SUFFIX_SCHEMA = f"{_POSITION_SCHEMA}, before binary, after binary"
_MATCH_SCHEMA = f"{_POSITION_SCHEMA}, is_copy boolean, passage bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, shared_words bigint, removed_words bigint,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class _Minimisers:
    """The word at which each kept suffix starts, its text and the hash of its half-passage.

    A suffix stands for the passages that start from ``nearest`` to ``farthest`` words before it.
    """

    words: np.ndarray
    owners: np.ndarray
    heads: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every ``width`` values in a row, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done = done + step
    return values


def _find_minimisers(words: Words, hashes: np.ndarray, min_words: int) -> _Minimisers:
    reach = min_words // 2
    heads = _rolling_reduce(
        hashes, min_words - reach, lambda left, right: splitmix64(left) + right
    )
    ranked = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    passages = concat_ranges(
        words.first[:-1], np.maximum(words.counts() - min_words + 1, 0)
    )
    chosen = (
        _rolling_reduce(ranked, reach + 1, np.minimum)[passages] & 0xFFFFFFFF
    ).view(np.int64)
    opens = np.flatnonzero(is_run_start(chosen))
    kept = chosen[opens]
    served = np.diff(opens, append=len(chosen))
    owners = np.searchsorted(words.first, kept, "right") - 1
    farthest = kept - passages[opens]
    return _Minimisers(
        kept, owners, heads[kept].view(np.int64), farthest - served + 1, farthest
    )


def _head_batches(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.between_spaces(chunk["text"])
        found = _find_minimisers(words, words.hashes(), min_words)
        new = is_run_start(found.owners, found.heads)
        rows = chunk["row"].take(found.owners[new])
        yield pa.record_batch({"row": rows, "head": found.heads[new]})


def _document_ranks(rows: pa.StructArray) -> np.ndarray:
    """Small numbers in the order of the row keys."""
    ids, digests = (field.to_numpy() for field in rows.flatten())
    order = np.lexsort((digests, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start(ids[order], digests[order]))
    return ranks


def _run_min_max(
    values: np.ndarray, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the least and the greatest value in its run."""
    starts = np.flatnonzero(opens)
    run = np.cumsum(opens) - 1
    return (
        np.minimum.reduceat(values, starts)[run],
        np.maximum.reduceat(values, starts)[run],
    )


def _shared_head_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted heads, those that another document has too, or may have beyond the batch."""
    for batch in filter(len, batches):
        heads = batch["head"].to_numpy()
        first, last = _run_min_max(_document_ranks(batch["row"]), is_run_start(heads))
        yield batch.filter((first != last) | (heads == heads[0]) | (heads == heads[-1]))


def _suffix_batches(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The tied suffixes with 32-bit hashes of the words in their passages, between zeros."""
    reach = min_words // 2
    offsets = np.arange(-reach, min_words)
    for chunk in iter_chunks(batches, 1 << 17):
        words = Words.between_spaces(chunk["text"])
        hashes = words.hashes()
        found = _find_minimisers(words, hashes, min_words)
        tied = np.isin(found.heads, chunk["heads"].flatten().to_numpy())
        for part in np.array_split(np.flatnonzero(tied), 1 + tied.sum() // 10_000):
            at, owners = found.words[part], found.owners[part]
            nearest = found.nearest[part]
            farthest = found.farthest[part]
            around = hashes.take(at[:, None] + offsets, mode="clip").astype("<u4")
            around *= (offsets >= -farthest[:, None]) & (
                offsets < min_words - nearest[:, None]
            )
            # A text that stutters has long runs of equal suffixes, which travel as one row.
            opens = np.flatnonzero(is_run_start(owners, nearest, farthest, *around.T))
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(owners[opens]),
                    "places": to_list_array(
                        at - words.first[owners], np.diff(opens, append=len(at))
                    ),
                    "nearest": nearest[opens],
                    "farthest": farthest[opens],
                    "before": matrix_to_binary(around[opens, :reach]),
                    "after": matrix_to_binary(around[opens, reach:]),
                }
            )


def _match_batches(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes and report their passages that other documents have too.

    A row with a ``passage`` hash is undecided: it is the first of its kind in this batch, but its
    run of neighbours may go on in another.
    """
    for batch in filter(len, batches):
        before = binary_to_matrix(batch["before"], "<u4")
        after = binary_to_matrix(batch["after"], "<u4")
        nearest = batch["nearest"].to_numpy()
        farthest = batch["farthest"].to_numpy()
        ranks = _document_ranks(batch["row"])
        reach = before.shape[1]
        agreeing = np.logical_and.accumulate(after[1:] == after[:-1], axis=1)
        common = np.append(0, agreeing.sum(axis=1))
        factors = splitmix64(np.arange(1, min_words + 1, dtype=np.uint64)) | 1
        shared, copied = np.zeros((2, len(batch), reach + 1), bool)
        left_words = np.zeros(len(batch), np.uint64)

        for left in range(reach + 1):
            right = min_words - left
            if left:
                left_words = splitmix64(left_words + before[:, -left])
            run = np.cumsum(common < right)
            rows = np.flatnonzero((nearest <= left) & (left <= farthest))
            rows = rows[np.lexsort((left_words[rows], run[rows]))]
            first, last = _run_min_max(
                ranks[rows], is_run_start(run[rows], left_words[rows])
            )
            is_first = ranks[rows] == first
            shared[rows, left], copied[rows, left] = (
                is_first & (first != last),
                ~is_first,
            )

            at_edge = rows[is_first & ((run[rows] == run[0]) | (run[rows] == run[-1]))]
            if len(at_edge):
                passages = (
                    left_words[at_edge] + after[at_edge, :right] @ factors[:right]
                )
                lefts = np.full(len(at_edge), left)
                yield _build_match_batch(
                    batch, at_edge, lefts, lefts, False, passages.view(np.int64)
                )

        for marks, is_copy in ((shared, False), (copied, True)):
            rows = np.flatnonzero(marks.any(axis=1))
            least = marks[rows].argmax(axis=1)
            most = reach - marks[rows, ::-1].argmax(axis=1)
            yield _build_match_batch(
                batch, rows, least, most, is_copy, pa.nulls(len(rows), pa.int64())
            )


def _build_match_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    nearest: np.ndarray,
    farthest: np.ndarray,
    is_copy: bool,
    passages: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ("row", "places")}
        | {"nearest": nearest, "farthest": farthest}
        | {"is_copy": np.full(len(rows), is_copy), "passage": passages}
    )


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Decide the undecided matches. A passage has one of them per batch, so groups stay small."""
    alike = "OVER (PARTITION BY coalesce(passage, xxhash64(row, places)))"
    return (
        matches.selectExpr(
            "*", f"min(row) {alike} AS first", f"max(row) {alike} AS last"
        )
        .filter("passage IS NULL OR first <> last")
        .withColumn("is_copy", expr("is_copy OR row > first"))
        .selectExpr("row", "struct(places, nearest, farthest, is_copy) AS match")
    )


def _coverage_masks(
    words: Words, matches: pa.ListArray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each word: whether it lies in any of the matches, and whether in one that is a copy."""
    owners = np.repeat(np.arange(len(matches)), matches.value_lengths())
    places, nearest, farthest, is_copy = matches.flatten().flatten()
    match = np.repeat(np.arange(len(places)), places.value_lengths())
    at = words.first[owners[match]] + places.flatten().to_numpy()
    starts = at - farthest.to_numpy()[match]
    stops = at - nearest.to_numpy()[match] + min_words
    copies = is_copy.to_numpy(zero_copy_only=False)[match]
    size = len(words.starts) + 1

    def cover(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
        return depth[:-1] > 0

    return cover(starts, stops), cover(starts[copies], stops[copies])


def _remove_words(
    words: Words, text: int, removed: np.ndarray
) -> tuple[str, list[dict]]:
    """One text without its removed words and the white space after them, and where they were."""
    start = words.bounds[text]
    end = words.bounds[text + 1] - 1
    word_starts = np.append(
        words.starts[words.first[text] : words.first[text + 1]], end
    )
    cuts = word_starts[
        np.flatnonzero(np.diff(removed, prepend=False, append=False))
    ].tolist()
    pieces = [words.data[a:b].decode() for a, b in zip([start, *cuts], [*cuts, end])]
    places = np.cumsum([len(piece) for piece in pieces]).tolist()
    return "".join(pieces[::2]), [
        {"start": a, "end": b} for a, b in zip(places[::2], places[1::2])
    ]


def _deduplicate_batches(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_lists = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_chunks(batches):
        touched = np.flatnonzero(chunk["matches"].is_valid())
        words = Words.between_spaces(chunk["text"].take(touched))
        shared, removed = _coverage_masks(
            words, chunk["matches"].take(touched), min_words
        )
        kept = chunk["text"].to_pylist()
        spans = [[]] * len(chunk)
        n_shared, n_removed = np.zeros((2, len(chunk)), np.int64)
        for text, row in enumerate(touched):
            own = slice(words.first[text], words.first[text + 1])
            n_shared[row], n_removed[row] = shared[own].sum(), removed[own].sum()
            kept[row], spans[row] = _remove_words(words, text, removed[own])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(kept, chunk["text"].type),
                "shared_words": n_shared,
                "removed_words": n_removed,
                "removed_spans": pa.array(spans, span_lists),
            }
        )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For every row, its ``doc_id`` and its ``text`` without the passages of earlier documents.

    Words lie between white space and must be written alike. ``shared_words`` counts the words in
    any ``min_words`` in a row that another document has too. They stay in the document with the
    smallest id. In the others they are the ``removed_words``, and ``removed_spans`` gives their
    places in the original text, in code points.

    Null, empty and short texts stay as they are, as do repeats within one document. A null id comes
    last. Repeated rows are one document and get equal results; different texts under one id are
    different documents, in the order of their hashes. Long texts are searched to their end, no
    documents give no rows, and other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    keyed = texts_with_row_key(docs)
    tied = (
        stored(keyed.mapInArrow(partial(_head_batches, min_words), _HEAD_SCHEMA))
        .repartitionByRange("head", "row")
        .sortWithinPartitions("head")
        .mapInArrow(_shared_head_batches, _HEAD_SCHEMA)
        .groupBy("row")
        .agg(collect_set("head").alias("heads"))
    )
    # The order is total, so a task that is run again after a lost executor cuts the same batches.
    matches = (
        keyed.join(tied.hint("merge"), "row")
        .mapInArrow(partial(_suffix_batches, min_words), _SUFFIX_SCHEMA)
        .repartitionByRange("after", "row")
        .sortWithinPartitions("after", "row", "places")
        .mapInArrow(partial(_match_batches, min_words), _MATCH_SCHEMA)
    )
    per_document = (
        _resolve_matches(matches)
        .groupBy("row")
        .agg(collect_set("match").alias("matches"))
    )
    # Both joins read the same columns of the corpus, so they share one shuffle of it.
    marked = keyed.join(per_document.hint("merge"), "row", "left").drop("row")
    return marked.mapInArrow(partial(_deduplicate_batches, min_words), _RESULT_SCHEMA)

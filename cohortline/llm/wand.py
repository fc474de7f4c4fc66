"""Block-max WAND (Ding and Suel, 2011) over one inverted index segment, within a single task.

Each query term has a cursor into its posting list. Block maxima are summed over the cursors in
document order, and the *pivot* is the first document where the sum reaches the current k-th best
score. No earlier document can enter the top k, so the cursors skip to the pivot, or past the block
if there is none.

Rare terms are advanced first, since they benefit most. Cursors for frequent terms lag behind and
make only shallow moves, from one block maximum to the next. Their postings are read only for a
pivot that remains a candidate once all other cursors have caught up. That pivot is then scored.

All posting lists share block boundaries, so blocks are independent. Each block has its own cursors,
and each step is vectorised across all blocks with NumPy. Blocks share one increasing threshold.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cohortline.llm.batches import is_run_start

BLOCK_DOCS = 4
"""Documents per block. A query with hundreds of terms matches some in every document, so block
maxima only prune effectively when blocks are small."""

_FREQUENT_SHARE = 1 / 12
"""A term is frequent if it occurs in more than this fraction of a segment's documents."""

# A cursor is packed into a 64-bit integer. From the lowest bit: the current document; a bitmap of
# the block's documents containing the term; the offset of their impacts; and the maximum impact,
# rounded up.
_MEMBERS = 16
_IMPACTS = 16 + BLOCK_DOCS
_MAXIMUM = 48
_DOCUMENT = (1 << _MEMBERS) - 1
_IN_BLOCK = BLOCK_DOCS - 1
_ALL_MEMBERS = (1 << BLOCK_DOCS) - 1
_LOWEST_SET_BIT = np.array(
    [(bits & -bits).bit_length() - 1 for bits in range(_ALL_MEMBERS + 1)]
)
_RUNNING_SUM = np.tri(BLOCK_DOCS)
_NO_CURSORS = np.empty(0, np.int64)


def balanced_block_order(lengths: np.ndarray) -> np.ndarray:
    """Return a document order in which each block has one long document followed by shorter ones.

    Long documents match many terms, so a block with several would often reach the threshold.
    """
    by_length = np.argsort(lengths, kind="stable")
    n_blocks = len(lengths) // BLOCK_DOCS
    remainder = len(lengths) % BLOCK_DOCS
    *shorter, longest = by_length[remainder:].reshape(BLOCK_DOCS, n_blocks)
    return np.append(
        np.column_stack([longest[::-1], *shorter[::-1]]), by_length[:remainder]
    )


@dataclass
class TopK:
    """The current top-k scores in descending order, with their ids. Ties go to the smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, k: int) -> "TopK":
        """Create an empty top-k list. A score of 0 marks an unused slot."""
        return cls(np.zeros(k), np.zeros(k, np.int64))

    @property
    def threshold(self) -> float:
        """The minimum score required to enter the top k."""
        return max(self.scores[-1], 1.0)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored documents into the top k."""
        if (is_candidate := scores >= self.threshold).any():
            scores = np.append(self.scores, scores[is_candidate])
            ids = np.append(self.ids, ids[is_candidate])
            top_idx = np.lexsort((ids, -scores))[: len(self.scores)]
            self.scores, self.ids = scores[top_idx], ids[top_idx]


class Segment:
    """Posting lists with integer impacts, so scores do not depend on summation order.

    Posting list ``t`` holds the next ``sizes[t]`` entries of ``impacts`` and ``docs``. Impacts must
    fit in 32 bits. ``docs`` holds indices into ``ids``, and these indices must fit in 16 bits.
    """

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self.ids = np.pad(ids, (0, -len(ids) % BLOCK_DOCS))
        is_frequent = sizes > len(ids) * _FREQUENT_SHARE
        self.line_of = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        self.frequent = np.zeros((is_frequent.sum(), len(self.ids)), np.uint32)
        for row, stop, size in zip(
            self.frequent, sizes.cumsum()[is_frequent], sizes[is_frequent]
        ):
            row[docs[stop - size : stop]] = impacts[stop - size : stop]
        by_offset = (
            self.frequent[:, offset::BLOCK_DOCS] for offset in range(BLOCK_DOCS)
        )
        self.frequent_maxima = np.maximum.reduce([*by_offset]).astype(float)

        is_rare = np.repeat(~is_frequent, sizes)
        sizes = sizes * ~is_frequent
        docs = docs[is_rare]
        self.impacts = impacts[is_rare]
        step = self.impacts.max(initial=0) // (1 << 62 - _MAXIMUM) + 1
        self.per_point = (1 << _MAXIMUM) / step
        terms = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        starts = np.flatnonzero(is_run_start(terms, docs // BLOCK_DOCS))
        maxima = (np.maximum.reduceat(self.impacts, starts) // step + 1).astype(
            np.int64
        )
        bitmaps = np.add.reduceat(1 << (docs & _IN_BLOCK), starts, dtype=np.int64)
        cursors = (
            maxima << _MAXIMUM | starts << _IMPACTS | bitmaps << _MEMBERS | docs[starts]
        )
        bounds = np.searchsorted(starts, np.append(0, np.cumsum(sizes))).tolist()
        self.lists = [cursors[start:stop] for start, stop in pairwise(bounds)]

    def search(self, terms: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with the best matches for ``terms``; return the scored document count."""
        dense_rows = self.line_of[terms]
        rare_terms = terms[dense_rows < 0]
        dense_rows = dense_rows[dense_rows >= 0]
        cursors = np.concatenate(
            [_NO_CURSORS, *map(self.lists.__getitem__, rare_terms.tolist())]
        )
        frequent_bounds = self.frequent_maxima[dense_rows].sum(axis=0)
        pivots = np.zeros(len(frequent_bounds), np.int64)
        n_scored = 0
        while True:
            docs = cursors & _DOCUMENT
            # The block maximum is in a cursor's high bits, so the packed value is an upper bound too.
            cursor_sums = np.bincount(docs, cursors, len(self.ids)).reshape(
                -1, BLOCK_DOCS
            )
            upper_bounds = _RUNNING_SUM @ cursor_sums.T
            below_threshold = (
                upper_bounds < (top_k.threshold - frequent_bounds) * self.per_point
            )
            pivots = np.maximum(pivots, below_threshold.sum(axis=0))
            active_blocks = np.flatnonzero(pivots < BLOCK_DOCS)
            if not len(active_blocks):
                return n_scored
            offsets = pivots[active_blocks]
            is_aligned = (offsets == 0) | (
                upper_bounds[offsets - 1, active_blocks] == 0
            )
            candidates = (active_blocks * BLOCK_DOCS + offsets)[is_aligned]
            if len(candidates):
                frequent_scores = self.frequent.take(
                    dense_rows[:, None] * len(self.ids) + candidates
                ).sum(axis=0)
                top_k.offer(
                    frequent_scores + self._under(cursors, docs, candidates),
                    self.ids[candidates],
                )
                pivots[active_blocks[is_aligned]] += 1
                n_scored += len(candidates)
            cursors = _advance_cursors(cursors, docs, pivots)

    def _under(
        self, cursors: np.ndarray, docs: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum the impacts of the cursors positioned on each candidate document."""
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[candidates] = True
        cursors = cursors.compress(is_candidate[docs])
        n_preceding = np.bitwise_count(
            cursors >> _MEMBERS & (1 << (cursors & _IN_BLOCK)) - 1
        )
        impact_idx = ((cursors & (1 << _MAXIMUM) - 1) >> _IMPACTS) + n_preceding
        return np.bincount(
            cursors & _DOCUMENT, self.impacts[impact_idx], len(self.ids)
        )[candidates]


def _advance_cursors(
    cursors: np.ndarray, docs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Advance each cursor to its first document at or after its block's target.

    Exhausted cursors are dropped.
    """
    remaining = np.repeat(_ALL_MEMBERS >> targets << targets + _MEMBERS, BLOCK_DOCS)[
        docs
    ]
    remaining &= cursors
    active = np.flatnonzero(remaining > 0)
    return cursors[active] & ~_IN_BLOCK | _LOWEST_SET_BIT[remaining[active] >> _MEMBERS]

"""Deterministic train/test split based on each subject's key."""

import math
from dataclasses import dataclass

from cohortline.functions.expressions import text

HASH_RANGE = 2**32


@dataclass(frozen=True)
class HashSplit:
    """Assigns subjects to the train or test set by hashing the seed and the key.

    ``randomSplit`` assignments change with the partitioning. Hashing keeps each subject in the same
    set across runs, file layouts, task retries and later additions to the table.
    """

    seed: int
    train_share: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, not {self.train_share}"
            )

    def draw(self, key: str) -> str:
        """Return SQL for the first 32 bits of the MD5 of ``<seed>:<key>``, as an unsigned value."""
        return f"bigint(conv(substring({self._digest(key)}, 1, 8), 16, 10))"

    def is_train(self, key: str) -> str:
        """Return SQL that checks whether ``draw / HASH_RANGE`` is below ``train_share``.

        Fixed-width hex strings sort in numeric order, so the digest prefix is compared directly.
        """
        max_train_hash = math.ceil(self.train_share * HASH_RANGE) - 1
        return f"(substring({self._digest(key)}, 1, 8) <= '{max_train_hash:08x}')"

    def side(self, key: str) -> str:
        """Return SQL for the split label, 'train' or 'test'."""
        return f"if({self.is_train(key)}, 'train', 'test')"

    def _digest(self, key: str) -> str:
        return f"md5(concat({text(f'{self.seed}:')}, string({key})))"

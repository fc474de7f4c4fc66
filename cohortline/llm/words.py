"""Vectorized tokenization and word hashing for text batches, using NumPy on executors."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortline.llm.batches import splitmix64

OTHER, LETTER, MARK, DIGIT = range(4)
"""Character classes returned by ``character_kinds``."""

_KIND_OF_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT}
_LONG_WORD = 64
_IS_NON_WHITESPACE = bytes(
    byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _code_point_kind(point: int) -> int:
    return _KIND_OF_CATEGORY.get(unicodedata.category(chr(point))[0], OTHER)


_ASCII_KINDS = bytes(map(_code_point_kind, range(128))) + bytes(128)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8 with a space after each, and return the bytes and text offsets.

    Nulls are treated as empty strings.
    """
    empty, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    padded = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(""), empty, space
    )
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return data.slice(0, bounds[-1]).to_pybytes(), bounds


def character_kinds(data: bytes) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    kinds = np.frombuffer(data.translate(_ASCII_KINDS), np.uint8).copy()
    raw = np.frombuffer(data, np.uint8)
    non_ascii = np.flatnonzero(raw >= 0x80)
    code_points = np.frombuffer(
        raw[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    unique_kinds = np.array(
        [_code_point_kind(point) for point in unique_points.tolist()], np.uint8
    )
    kinds[non_ascii] = np.repeat(
        unique_kinds[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return kinds


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans bytes ``bounds[t]:bounds[t + 1]``
    and words ``first[t]:first[t + 1]``.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalizing them."""
        data, bounds = concat_utf8(texts)
        return cls._of_bytes(
            data, bounds, np.frombuffer(data.translate(_IS_NON_WHITESPACE), bool)
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and tokenize them into runs of Unicode letters, marks and digits."""
        data, bounds = concat_utf8(pc.utf8_lower(texts))
        return cls._of_bytes(data, bounds, character_kinds(data) != OTHER)

    @classmethod
    def _of_bytes(
        cls, data: bytes, bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each word, processing eight bytes at a time."""
        windows = self._eight_bytes()
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(
            prefixes + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def stems(self, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and prefix hashes of words longer than each size (at most 8 bytes)."""
        prefixes = self._eight_bytes()[self.starts]
        lengths = self.ends - self.starts
        for size in sizes:
            indices = np.flatnonzero(lengths > size)
            yield indices, splitmix64(prefixes[indices] & _LOW_BYTE_MASKS[size])

    def _eight_bytes(self) -> np.ndarray:
        """Return the eight-byte window at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

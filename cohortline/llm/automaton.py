"""Suffix automata over reference texts, for vectorized longest-match parsing of many texts."""

from dataclasses import dataclass

import numpy as np


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference``, whose paths from state 0 match its substrings.

    Returns the transitions as sorted rows of (state, byte, next state). There are fewer than three
    transitions per byte of the reference.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][byte]
        if max_length[target] > max_length[state] + 1:
            # Only the target state's shorter substrings also end here, so split them into a clone.
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    rows = (
        (state, *edge)
        for state, out in enumerate(edges)
        for edge in sorted(out.items())
    )
    return np.fromiter(rows, np.dtype(("<i4", 3)))


@dataclass(frozen=True)
class Parser:
    """A suffix automaton packed into NumPy arrays.

    Bytes are mapped to dense symbol ids. Each state has a few 64-bit bitmaps (*cells*), with a bit
    set for each symbol it has a transition on. A transition's index in ``targets`` is its rank: the
    number of set bits before it.
    """

    symbol_of_byte: np.ndarray
    bits: np.ndarray
    bits_before: np.ndarray
    targets: np.ndarray
    restarts: np.ndarray
    stuck: int

    @classmethod
    def of(cls, transitions: np.ndarray) -> "Parser":
        """Build a parser from the transitions returned by ``build_suffix_automaton``."""
        states, input_bytes, targets = transitions.T.astype(np.int64)
        alphabet = np.unique(input_bytes)
        symbol_of_byte = np.full(256, len(alphabet))
        symbol_of_byte[alphabet] = np.arange(len(alphabet))
        symbols = symbol_of_byte[input_bytes]
        cells_per_state = len(alphabet) // 64 + 1
        targets, sink = targets * cells_per_state, (targets.max() + 1) * cells_per_state

        bits = np.zeros(sink + cells_per_state, np.uint64)
        cells = states * cells_per_state + symbols // 64
        np.add.at(bits, cells, 1 << (symbols % 64).astype(np.uint64))
        popcounts = np.bitwise_count(bits)
        restarts = np.full(256, sink, np.int32)
        restarts[input_bytes[states == 0]] = targets[states == 0]
        bits_before = (np.cumsum(popcounts) - popcounts).astype(np.int32)
        return cls(
            symbol_of_byte, bits, bits_before, targets.astype(np.int32), restarts, sink
        )

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of a byte matrix.

        A phrase is extended while it is a substring of the reference. A byte that is not in the
        reference counts as a separate phrase.
        """
        cell_of_byte = self.symbol_of_byte // 64
        shift_of_byte = (63 - self.symbol_of_byte % 64).astype(np.uint64)
        states = np.full(byte_matrix.shape[1], self.stuck)
        match_counts = np.zeros(byte_matrix.shape[1], np.int64)
        for row in byte_matrix:
            input_bytes = row.astype(np.intp)
            cells = states + cell_of_byte[input_bytes]
            # Shift out the bits of later symbols, leaving this symbol's bit in the sign bit.
            shifted = self.bits[cells] << shift_of_byte[input_bytes]
            has_transition = shifted.view(np.int64) < 0
            next_states = self.targets.take(
                self.bits_before[cells] + np.bitwise_count(shifted) - 1
            )
            states = np.where(has_transition, next_states, self.restarts[input_bytes])
            match_counts += has_transition
        return len(byte_matrix) - match_counts

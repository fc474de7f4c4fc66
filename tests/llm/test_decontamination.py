"""Test spaced-seed overlap detection against a brute-force sliding window comparison."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from cohortline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

ITEMS_SCHEMA = "item_id bigint, text string"


def _brute_force_overlaps(docs, items):
    def hash_words(rows):
        for key, text in rows:
            yield key, np.array(
                [hash(w) for w in re.findall(r"[^\W_]+", (text or "").lower())]
            )

    items = list(hash_words(set(items)))
    for doc_id, doc in hash_words(docs):
        for item_id, item in items:
            window_size = min(len(item), 13)
            if 7 <= window_size <= len(doc):
                doc_windows, item_windows = (
                    sliding_window_view(words, window_size) for words in (doc, item)
                )
                mismatches = (
                    (doc_windows[:, None] != item_windows).sum(axis=2).min(axis=1)
                )
                if len(hits := np.flatnonzero(mismatches <= 2 * (window_size == 13))):
                    yield doc_id, item_id, hits[0], hits[
                        -1
                    ] + window_size, mismatches.min()


def test_overlaps_match_brute_force(choppy):
    rng = random.Random(1)
    questions = [
        made_up.words(rng, length) for length in (3, 7, 12, 13, 14, 25, 40, 40)
    ]

    def generate_contaminated_text():
        words = list(rng.choice(questions))[rng.choice([0, 0, 5]) :][
            : rng.choice([13, 15, 40])
        ]
        for index in rng.sample(
            range(len(words)), min(len(words), rng.choice([0, 1, 2, 3, 5]))
        ):
            words[index] = "other"
        passage = rng.choice([" ", ",\n", "’ "]).join(words).upper()
        return f"{made_up.generate_text(rng, rng.choice([0, 20]))} {passage} {made_up.generate_text(rng, 3)}"

    question_halves = [" ".join(questions[4][:7]), " ".join(questions[4][7:])]
    long_text = f"{made_up.generate_text(rng, 20_000)} {' '.join(questions[5])}"
    docs = made_up.with_edge_case_rows(
        [
            *(generate_contaminated_text() for _ in range(250)),
            *question_halves,
            long_text,
            "la " * 3000,
        ]
    )
    items = [
        *enumerate(map(" ".join, questions)),
        (20, "la " * 40),
        (21, None),
        (22, ""),
    ]
    items += [(23, "?"), items[3], (None, items[4][1])]
    expected = made_up.sort_rows(_brute_force_overlaps(docs, items))
    input_dfs = made_up.table(choppy, docs), made_up.table(choppy, items, ITEMS_SCHEMA)
    assert collect_sorted_rows(find_overlaps(*input_dfs, block_bytes=1000)) == expected
    assert {row[4] for row in expected} == {0, 1, 2}


def test_flags_and_drops_per_row_not_per_id(choppy):
    question = made_up.generate_text(random.Random(2), 20)
    rows = [
        (1, question),
        (1, "clean"),
        (2, None),
        (None, question),
        (None, ""),
        (1, question),
    ]
    docs = made_up.table(choppy, rows)
    items = made_up.table(choppy, [(1, question)], ITEMS_SCHEMA)
    expected_flags = [
        (doc_id, *((True, 1, 20) if text == question else (False, 0, 0)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(flag_contamination(docs, items)) == made_up.sort_rows(
        expected_flags
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, ""),
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_tables(choppy):
    docs = made_up.table(choppy, [(1, "ba")])
    items = made_up.table(choppy, [(1, "?")], ITEMS_SCHEMA)
    assert collect_sorted_rows(drop_contaminated(docs, items.limit(0)), "doc_id") == [
        (1,)
    ]
    assert find_overlaps(docs, items).collect() == []
    assert flag_contamination(docs.limit(0), items).collect() == []


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=["1111111"])

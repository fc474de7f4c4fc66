"""Sparse suffix array deduplication marks the same words as brute-force passage enumeration."""

import random
import re
from collections import defaultdict

import pytest

from cohortline.llm import jobs
from cohortline.llm.frames import texts_with_row_key
from cohortline.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import collect_sorted_rows
from tests.llm import made_up


def _brute_force_dedup(docs, length):
    docs = [
        (doc, re.findall(r"(?a)\S+", doc.text or ""))
        for doc in texts_with_row_key(docs).collect()
    ]
    passage_index = defaultdict(set)
    for doc, words in docs:
        for start in range(len(words) - length + 1):
            passage_index[tuple(words[start : start + length])].add(doc.row)
    for doc, words in docs:
        shared, removed = set(), set()
        for start in range(len(words) - length + 1):
            row_keys = passage_index[tuple(words[start : start + length])]
            shared.update(range(start, start + length) if len(row_keys) > 1 else ())
            removed.update(
                range(start, start + length) if min(row_keys) < doc.row else ()
            )
        positions = iter(range(len(words)))
        deduplicated = re.sub(
            r"(?a)\S+\s*",
            lambda m: m[0] * (next(positions) not in removed),
            doc.text or "",
        )
        yield doc.doc_id, doc.text and deduplicated, len(shared), len(removed)


def _assert_matches_brute_force(session, texts, length):
    docs = made_up.table(session, made_up.with_edge_case_rows(texts))
    actual = remove_repeated_passages(docs, length).drop("removed_spans")
    expected = made_up.sort_rows(_brute_force_dedup(docs, length))
    assert collect_sorted_rows(actual) == expected
    return expected


def test_handles_shared_passages_duplicates_and_repetitive_text(choppy):
    rng = random.Random(1)

    def wrap_in_random_text(passage):
        prefix = made_up.generate_text(rng, rng.randint(0, 60))
        return f"{prefix} é😀{rng.random()}\n{passage}\t{rng.random()}"

    passages = [made_up.generate_text(rng, length) for length in (49, 50, 51, 130)]
    texts = [
        wrap_in_random_text(passage) for passage in passages * 2 + passages[2:3] * 30
    ]
    texts += [texts[3]] * 20 + [
        "la " * 400,
        "x " + "la " * 60,
        "li lo " * 90,
        passages[0] * 3,
    ]
    texts.append(f"{made_up.generate_text(rng, 20_000)} {passages[1]}")
    expected = _assert_matches_brute_force(choppy, texts, 50)
    assert [row[3] for row in expected if row[0] in (4, 5, 6, 7)] == [0, 50, 51, 130]


@pytest.mark.parametrize("length", [2, 9, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, choppy, length):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(25)]
    _assert_matches_brute_force(spark if length == 12 else choppy, texts, length)


def test_matches_brute_force_on_the_sample_corpus(spark, small_dir):
    expected = sorted(
        _brute_force_dedup(jobs.read_table(spark, small_dir, "documents"), 50)
    )
    assert (
        collect_sorted_rows(jobs.passage_dedup(spark, small_dir).drop("removed_spans"))
        == expected
    )


def test_removed_spans_are_offsets_into_original_text(choppy):
    docs = made_up.table(choppy, [(1, "a b c d"), (2, " é😀 a b c\n x  b c d")])
    actual = remove_repeated_passages(docs, 3).filter("doc_id = 2").first()
    assert (actual.text, actual.removed_spans) == (" é😀 x  ", [(4, 11), (14, 19)])


def test_empty_input_returns_no_rows(choppy):
    assert remove_repeated_passages(made_up.table(choppy, [])).collect() == []

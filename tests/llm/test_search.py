"""Block-max WAND matches exhaustive scoring regardless of how the index is partitioned."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortline.llm import jobs
from cohortline.llm.search import SearchIndex
from cohortline.llm.wand import Segment, TopK, balanced_block_order
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

QUERIES_SCHEMA = "query_id bigint, text string"


def _tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _brute_force_search(docs, queries, k):
    counts = [(key, Counter(_tokenize(text))) for key, text in docs if key is not None]
    doc_freq = Counter(term for _, tf in counts for term in tf)
    avg_doc_length = sum(tf.total() for _, tf in counts) / len(counts)

    def bm25_score(tf, terms):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            t: math.log(1 + (len(counts) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in terms
        }
        return math.fsum(
            idf[term] * 2.2 * tf[term] / (tf[term] + length_norm) for term in terms
        )

    for query_id, text in queries:
        ranked = sorted(
            (-bm25_score(tf, set(_tokenize(text))), key) for key, tf in counts
        )[:k]
        yield from (
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked, 1)
            if neg_score
        )


def test_search_is_exact_across_segments_shards_and_blocks(choppy, tmp_path):
    rng = random.Random(1)
    texts = [made_up.generate_text(rng, rng.randint(1, 90)) for _ in range(200)]
    texts += [texts[5]] * 100 + [made_up.generate_text(rng, 30_000) + " Needle!"]
    docs = made_up.with_edge_case_rows(texts)
    query_texts = [*texts[:12], "needle", "CÖDÉ", "absent", *made_up.EDGE_CASE_TEXTS]
    queries = [(None, "ba"), *enumerate(query_texts)]
    expected = made_up.sort_rows(_brute_force_search(docs, queries, 5))
    queries_df = made_up.table(choppy, [*queries, queries[1]], QUERIES_SCHEMA)

    single_index = SearchIndex.build(made_up.table(choppy, docs, parts=1))
    SearchIndex.build(made_up.table(choppy, docs), str(tmp_path), segment_words=2000)
    segmented_index = SearchIndex.load(choppy, str(tmp_path))
    assert segmented_index.segments.count() > 6
    for actual in (
        single_index.search(queries_df, 5),
        segmented_index.search(queries_df, 5, shards=2, block_bytes=6000),
    ):
        actual = collect_sorted_rows(actual)
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx(
            [row[3] for row in expected], abs=1e-5
        )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "ba")]),
        ([(1, None)], [(1, "ba")]),
        ([(1, "ba")], []),
        ([(1, "ba")], [(1, "?")]),
    ],
)
def test_empty_corpus_or_query_returns_no_rows(choppy, docs, queries):
    index = SearchIndex.build(made_up.table(choppy, docs))
    assert index.search(made_up.table(choppy, queries, QUERIES_SCHEMA)).collect() == []


def test_full_recall_on_the_sample_corpus(spark, small_dir):
    docs = collect_sorted_rows(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [row[:3] for row in _brute_force_search(docs, docs[::100], 10)]
    assert (
        collect_sorted_rows(jobs.similar_documents(spark, small_dir).drop("score"))
        == expected
    )


def test_long_documents_are_balanced_across_blocks():
    assert balanced_block_order(np.arange(9)).tolist() == [8, 5, 3, 1, 7, 6, 4, 2, 0]


def _build_segment(impacts):
    terms, docs = np.nonzero(impacts)
    ids = -np.arange(impacts.shape[1])
    return Segment(ids, np.count_nonzero(impacts, axis=1), docs, impacts[terms, docs])


@pytest.mark.parametrize("seed", range(10))
def test_pruning_skips_most_documents_and_preserves_top_k(seed):
    rng = np.random.default_rng(seed)
    term_rank = np.arange(1, 201)[:, None]
    weights = rng.integers(5**seed, 2 * 5**seed, (200, 3001)) * term_rank
    impacts = (rng.random((200, 3001)) < 1 / term_rank) * weights
    terms = np.append(np.arange(5), rng.choice(np.arange(5, 200), 20, replace=False))
    expected = sorted(zip(-impacts[terms].sum(axis=0), -np.arange(3001)))[:10]

    top_k = TopK.empty(10)
    assert _build_segment(impacts).search(terms, top_k) < 900
    assert list(zip(-top_k.scores, top_k.ids)) == expected
    assert _build_segment(impacts).search(terms, top_k) < 30


def test_block_maxima_prune_more_than_posting_list_maxima():
    impacts = np.zeros((2, 640), int)
    impacts[0], impacts[1, 2::32] = 1, 70
    impacts[0, 34] = 40
    top_k = TopK(np.array([100.0]), np.array([1]))
    assert _build_segment(impacts).search(np.arange(2), top_k) == 1
    assert (top_k.scores.tolist(), top_k.ids.tolist()) == ([110], [-34])

"""Check SimHash fingerprints and clusters against a bitwise, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortline.llm import simhash
from cohortline.sources.tables import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm import made_up


def _reference_simhash(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def _cluster_fingerprints(fingerprints):
    clusters = {value: {value} for value in fingerprints}
    for a, b in combinations(list(clusters), 2):
        if ((a ^ b) % 2**64).bit_count() <= 4 and b not in clusters[a]:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return clusters


def test_groups_match_all_pairs_reference(choppy):
    rng = random.Random(1)
    texts = [made_up.generate_text(rng, 150) for _ in range(12)]
    texts += [
        f"{rng.choice(texts[:4]).upper()}\n{made_up.generate_text(rng, n % 6)}"
        for n in range(40)
    ]
    texts += [texts[5]] * 30 + [
        "a b",
        "A\tB ",
        "a b c d e",
        "É",
        "é",
        made_up.generate_text(rng, 9000),
    ]
    docs = made_up.with_edge_case_rows(texts)
    fingerprints = [(key, _reference_simhash(text)) for key, text in docs]
    clusters = _cluster_fingerprints(value for _, value in fingerprints)
    assert max(map(len, clusters.values())) > 3
    expected = [
        (
            key,
            f"{value:016x}",
            min(k for k, v in fingerprints if v in clusters[value] and k is not None),
        )
        for key, value in fingerprints
    ]
    df = made_up.table(choppy, docs)
    assert collect_sorted_rows(simhash.near_duplicate_groups(df)) == made_up.sort_rows(
        expected
    )

    deduplicated_df = simhash.drop_near_duplicates(df)
    representatives = {
        (min(clusters[int(value, 16)]), doc_id) for _, value, doc_id in expected
    }
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        (doc_id,) for _, doc_id in representatives
    )


@pytest.mark.parametrize("level", range(3))
def test_masks_cover_every_four_bit_difference(level):
    fixed_mask = 0
    for _ in range(level):
        fixed_mask = simhash.covering_masks(fixed_mask, 4)[-1]
    masks = np.array(simhash.covering_masks(fixed_mask, 4)).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert 64 - np.bitwise_count(masks).min() <= len(free_bits) * 0.6


def test_oversized_buckets_are_split_without_losing_matches(spark):
    rng, fingerprints = random.Random(2), set()
    for centre, distance in ((-1, 1), (-1, 2), (0x123456789ABCDEF, 3), (-(2**62), 4)):
        fingerprints |= {
            centre ^ sum(1 << n for n in rng.sample(range(30), distance))
            for _ in range(70)
        }
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    sizes = (
        simhash.bounded_buckets(df, 4, 24).groupBy("mask", "bucket").count().toPandas()
    )
    assert sizes["count"].max() <= 24 and sizes["mask"].nunique() > 31
    expected = sorted(
        (v, min(group))
        for v, group in _cluster_fingerprints(fingerprints).items()
        if v > min(group)
    )
    assert collect_sorted_rows(simhash.link_fingerprints(df, max_bucket=24)) == expected


def test_empty_input_returns_no_rows(choppy):
    assert simhash.near_duplicate_groups(made_up.table(choppy, [])).collect() == []

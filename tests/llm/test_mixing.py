"""Test source targets against iterative reallocation, and that mixes meet their token targets."""

import random
import re
from collections import Counter

import pytest

from cohortline.llm.mixing import MixConfig, mix, plan_mix
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"


def _count_tokens(text):
    return len(re.findall(r"(?a)\S+", text or ""))


def _make_corpus():
    rng = random.Random(1)
    sources = (
        ["hot"] * 150 + ["Z"] * 20 + ["ｚ"] * 9 + ["😀", "a", "a", ""] + [None] * 12
    )
    docs = [
        (n, made_up.generate_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    docs += [(500 + n, text, "hot") for n, text in enumerate(made_up.EDGE_CASE_TEXTS)]
    docs += [
        docs[180],
        (181, "reused id", "a"),
        (None, "no\tid", "a"),
        (600, None, "hollow"),
    ]
    docs.append((601, "\n " + made_up.generate_text(rng, 9000), "single"))
    return [(*doc, len(doc[1] or "")) for doc in docs]


def _compute_expected_targets(sizes, weights, token_budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (token_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def test_plan_and_mix_meet_token_targets(choppy):
    docs = _make_corpus()
    config = MixConfig((1, 2, 3))
    sizes = Counter()
    for _, text, source, _ in docs:
        sizes[source] += _count_tokens(text)
    source_names = [*sorted(sizes.keys() - {None}), None]
    targets = _compute_expected_targets(
        sizes,
        {name: n % 3 + 1 for n, name in enumerate(source_names)},
        sizes.total(),
        3,
    )

    docs_df = made_up.table(choppy, docs, DOCUMENTS_SCHEMA)
    plan = collect_sorted_rows(plan_mix(docs_df, config))
    planned_by_source = Counter()
    planned_by_doc = Counter()
    assert [row[:2] for row in plan] == made_up.sort_rows(
        (doc[0], _count_tokens(doc[1])) for doc in docs
    )
    for doc_id, doc_size, source_size, target, planned_tokens, source in plan:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        full_epochs = round(target) // max(source_size, 1)
        assert (
            full_epochs * doc_size
            <= planned_tokens
            <= min(full_epochs + 1, 3) * doc_size
        )
        planned_by_source[source] += planned_tokens
        planned_by_doc[doc_id] += planned_tokens
    assert all(
        abs(planned_by_source[name] - targets[name]) <= 0.5 for name in source_names
    )
    assert max(Counter(row[5] for row in plan if row[4] % max(row[1], 1)).values()) == 1

    mixed_df = mix(made_up.table(choppy, docs[::-1], DOCUMENTS_SCHEMA, parts=1), config)
    actual_by_doc = Counter()
    assert mixed_df.columns == [*docs_df.columns, "_epoch"]
    for row in mixed_df.collect():
        assert any(doc[0] == row.doc_id and doc[1].startswith(row.text) for doc in docs)
        assert (row.n_chars, row.epoch) == (len(row.text), "extra")
        actual_by_doc[row.doc_id] += _count_tokens(row.text)
    assert actual_by_doc == planned_by_doc


def test_plan_with_weights_table_caps_sources_at_max_epochs(choppy):
    docs = made_up.table(
        choppy,
        [(ord(source), "w " * 10, source, 20) for source in "abc"],
        DOCUMENTS_SCHEMA,
    )
    weight_rows = [("a", 0.1), ("b", 9), ("absent", 5)]
    weights_df = made_up.table(choppy, weight_rows, "source string, weight double")
    plan_df = plan_mix(docs, MixConfig(weights_df, share=5, max_epochs=2))
    assert collect_sorted_rows(plan_df, "source", "taken") == [
        ("a", 20),
        ("b", 20),
        ("c", 0),
    ]


def test_empty_input_returns_no_rows(choppy):
    assert (
        mix(made_up.table(choppy, [], DOCUMENTS_SCHEMA), MixConfig((1, 2))).collect()
        == []
    )

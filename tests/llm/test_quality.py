"""The ordinal model recovers known parameters and grades unseen documents."""

import random

import numpy as np
import pytest

from cohortline.llm import jobs
from cohortline.llm.ordinal import fit_cumulative_logit
from cohortline.llm.quality import fit_quality_model, grade_documents, filter_by_quality
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

RATINGS_SCHEMA = "doc_id bigint, grade double"


def test_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(1)
    features = rng.random((30_000, 4)) < 0.4
    weights = np.array([2, -1, 0.5, 0])
    thresholds = np.array([-1.5, 0, 0.4, 2.5])
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=30_000))
    estimates = fit_cumulative_logit(features, levels, penalty=1.0)
    np.testing.assert_allclose(
        np.concatenate(estimates), [*weights, *thresholds], atol=0.08
    )


def _generate_graded_text(rng, grade):
    words = made_up.words(rng, rng.randint(20, 120))
    if grade == 1:
        return rng.choice([" | ".join(words), f"{words[0]} " * len(words)])
    return " ".join(words) + " grumble" * (grade == 3)


def test_grades_and_filters_unseen_documents(choppy):
    rng = random.Random(1)
    grades = [rng.choice([1, 3, 5, 5]) for _ in range(400)] + [3]
    texts = [_generate_graded_text(rng, grade) for grade in grades[:-1]] + [
        made_up.generate_text(rng, 600) + " grumble"
    ]
    docs = made_up.table(choppy, made_up.with_edge_case_rows(texts))
    edge_case_ratings = [(None, 1), (5, None), (6, float("nan")), (7, 5), (10**6, 9)]
    ratings = made_up.table(
        choppy, [*enumerate(grades[:300]), *edge_case_ratings], RATINGS_SCHEMA
    )
    model = fit_quality_model(docs, ratings, max_rows=280)
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )

    graded = grade_documents(docs, model, min_grade=4).collect()
    by_id = {row.doc_id: row for row in graded}
    assert len(graded) == docs.count()
    assert [by_id[n].keep for n in range(300, 401)] == [
        grade == 5 for grade in grades[300:]
    ]
    assert max(abs(by_id[n].expected_grade - grades[n]) for n in range(300, 400)) < 1
    assert [by_id[401 + n][1:] for n in range(4)] == [(None, 0, False)] * 4

    filtered_df = filter_by_quality(docs, model, min_grade=4)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == made_up.sort_rows(
        row[:1] for row in graded if row.keep
    )


def test_generalises_to_unseen_variants_of_predictive_word(choppy):
    rng = random.Random(2)
    # Every other text has a unique variant of the same synthetic toxic word.
    texts = [
        made_up.generate_text(rng, 40) + f" grumbl{n}" * (n % 2) for n in range(240)
    ]
    docs = made_up.table(choppy, list(enumerate(texts)))
    ratings = made_up.table(
        choppy, [(n, 1 - n % 2) for n in range(200)], RATINGS_SCHEMA
    )
    held_out_df = grade_documents(
        docs.where("doc_id >= 200"), fit_quality_model(docs, ratings), 1
    )
    assert collect_sorted_rows(held_out_df, "doc_id", "keep") == [
        (n, n % 2 == 0) for n in range(200, 240)
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1, True)),
        ([(1, 2)], (2, 1, True)),
        ([(1, 0), (2, 2)], (1, 0.5, True)),
    ],
)
def test_handles_insufficient_ratings(choppy, ratings, expected):
    docs = made_up.table(choppy, [(1, "ba de"), (2, "fi go")])
    model = fit_quality_model(docs, made_up.table(choppy, ratings, RATINGS_SCHEMA))
    assert collect_sorted_rows(grade_documents(docs, model, min_grade=2)) == [
        (1, *expected),
        (2, *expected),
    ]
    assert grade_documents(docs.limit(0), model, min_grade=2).collect() == []


def test_held_out_accuracy_on_the_sample_corpus(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    ratings = jobs.read_ratings(spark, data_dir)
    model = fit_quality_model(docs, ratings.where("doc_id % 4 > 0"))
    graded = grade_documents(docs.where("doc_id % 4 = 0"), model, jobs.GOOD).join(
        ratings, "doc_id"
    )
    means = graded.toPandas().groupby("grade").mean()
    assert means.keep[jobs.JUNK] < 0.1 and means.keep[jobs.GOOD] > 0.95
    assert means.expected_grade.is_monotonic_increasing

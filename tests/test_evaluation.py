"""Check score evaluation against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from cohortline.operators import calibration, evaluation
from cohortline.plans import scorers, scorers_sql
from cohortline.sources.tables import create_local_df
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql


def _make_scores_df(spark, groups):
    rows = [(name, int(y), s) for name, pair in groups.items() for y, s in zip(*pair)]
    return create_local_df(spark, rows, "g string, y int, s double").repartition(3)


def _with_sampled_labels(scores, seed=0):
    return np.random.default_rng(seed).random(len(scores)) < scores, scores


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "continuous": _with_sampled_labels(rng.random(4000)),
        "just too many": _with_sampled_labels(np.arange(1001) / 1000),
        "one heavy tie": _with_sampled_labels(
            np.append(rng.random(1500), [0.6] * 3000)
        ),
        "narrow": _with_sampled_labels(0.5 + 1e-12 * rng.random(1500)),
        "one case": (np.arange(3000) == 1234, np.arange(3000) / 3000),
        "coarse": _with_sampled_labels(rng.integers(0, 11, 500) / 10),
        "constant": _with_sampled_labels(np.full(50, 0.5)),
        "one class": (np.ones(5, bool), rng.random(5)),
        None: _with_sampled_labels(rng.random(30)),
    }


def test_auc_counts_ties_as_half_and_score_at_threshold_predicts_negative(spark):
    df = _make_scores_df(
        spark, {"g": ([0, 0, 0, 1, 1, 1], [0.1, 0.2, 0.45, 0.45, 0.5, 0.9])}
    )
    assert evaluation.area_under_roc(df, "y", "s").first() == (3, 3, 8.5 / 9)
    assert evaluation.confusion_matrix(df, "y", "s").first() == (
        6,
        1,
        0,
        2,
        3,
        4 / 6,
        0.5,
    )


def test_empty_input_returns_null_auc(spark):
    assert collect_sorted_rows(
        evaluation.area_under_roc(_make_scores_df(spark, {}), "y", "s")
    ) == [(0, 0, None)]


def test_auc_matches_brute_force(spark, groups):
    auc_df = evaluation.area_under_roc(_make_scores_df(spark, groups), "y", "s", ["g"])
    actual = dict(collect_sorted_rows(auc_df, "g", "auc"))
    expected = {name: brute_force.auc(*pair) for name, pair in groups.items()}
    assert actual == pytest.approx(expected, abs=1e-12)


def _assert_valid_roc_curve(points, labels, scores):
    point_numbers, thresholds, tpr, fpr, auc = np.array(sorted(points)).T
    distinct = set(scores)
    assert (
        set(thresholds) == distinct
        if len(distinct) <= 1000
        else 500 <= len(points) <= 1500
    )
    assert set(thresholds) <= distinct and thresholds[-1] == min(distinct)
    assert (
        list(point_numbers) == list(range(1, len(points) + 1))
        and (np.diff(thresholds) < 0).all()
    )
    np.testing.assert_allclose(tpr, [(scores[labels] >= t).mean() for t in thresholds])
    np.testing.assert_allclose(fpr, [(scores[~labels] >= t).mean() for t in thresholds])
    np.testing.assert_allclose(auc, np.trapezoid([0, *tpr], [0, *fpr]))
    assert auc[0] == pytest.approx(brute_force.auc(labels, scores), abs=0.001)


def _assert_isotonic(steps, labels, scores):
    scores_by_value = defaultdict(list)
    for score, value in brute_force.fit_isotonic(labels, scores).items():
        scores_by_value[value].append(score)
    expected = []
    for step_number, (value, step_scores) in enumerate(
        sorted(scores_by_value.items()), start=1
    ):
        step_mask = np.isin(scores, step_scores)
        counts = step_mask.sum(), labels[step_mask].sum()
        expected.append(
            (step_number, min(step_scores), max(step_scores), *counts, float(value))
        )
    assert sorted(steps) == expected


def _collect_by_group(df):
    rows_by_group = defaultdict(list)
    for name, *row in df.collect():
        rows_by_group[name].append(tuple(row))
    return rows_by_group


def test_roc_curves_have_bounded_size_and_exact_points(spark, groups):
    curves = _collect_by_group(
        evaluation.roc_curve(_make_scores_df(spark, groups), "y", "s", ["g"])
    )
    assert set(curves) == set(groups) - {"one class"}
    for name, points in curves.items():
        _assert_valid_roc_curve(points, *groups[name])


def test_range_partitioned_isotonic_fit_matches_brute_force(spark, groups):
    scores = np.arange(100) / 100
    datasets = {
        name: groups[name] for name in ("coarse", "constant", "one class", None)
    }
    datasets |= {
        "fine": _with_sampled_labels(np.arange(900) % 90 / 90),
        "falling": (scores < 0.4, scores),
    }
    steps = _collect_by_group(
        calibration.fit_isotonic_steps(
            _make_scores_df(spark, datasets), "y", "s", ["g"]
        )
    )
    for name, pair in datasets.items():
        _assert_isotonic(steps[name], *pair)


def test_isotonic_fit_pools_across_arrow_batches(spark, groups):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    # Positive rates rise with each step, then a large all-negative step forces cascading merges.
    index = np.arange(1800)
    cascade = (index % 30 < index // 30) & (index < 900), np.minimum(
        index // 30, 30
    ) / 30
    datasets = {
        None: groups[None],
        "cascade": cascade,
        "fine": _with_sampled_labels(np.arange(900) % 90 / 90),
    }
    steps = _collect_by_group(
        calibration.fit_isotonic_steps(
            _make_scores_df(session, datasets), "y", "s", ["g"]
        )
    )
    for name, pair in datasets.items():
        _assert_isotonic(steps[name], *pair)


def test_roc_and_recalibration_use_current_labelled_scores(spark, hostile_dir):
    labelled_scores = run_sql(
        f"""SELECT scorer, ckd_risk = 1 AS label, score
            FROM ({scorers_sql.RISK_TIER}) JOIN subjects USING (subject_id)
            WHERE ckd_risk IN (0, 1)""",
        hostile_dir,
    ).to_pandas()
    curves = _collect_by_group(scorers.roc_curve_binned(spark, hostile_dir))
    steps = _collect_by_group(scorers.score_recalibration(spark, hostile_dir))
    assert set(steps) == set(curves) | {"cases only"} == set(labelled_scores.scorer)
    for name, scores in labelled_scores.groupby("scorer"):
        pair = scores.label.to_numpy(), scores.score.to_numpy()
        _assert_isotonic(steps[name], *pair)
        if name != "cases only":
            _assert_valid_roc_curve(curves[name], *pair)


@pytest.mark.parametrize("job", [scorers.roc_curve_binned, scorers.score_recalibration])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

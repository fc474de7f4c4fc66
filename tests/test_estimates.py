"""Check correlations, bootstrap intervals and regression estimates against brute force."""

import numpy as np
import pytest

from cohortline.operators.classifiers import Logistic
from cohortline.operators.correlation import correlations
from cohortline.operators.group_models import fit_by_group
from cohortline.operators.inference import adjusted_odds
from cohortline.plans import comparisons, models
from cohortline.sources.tables import create_local_df
from cohortline.study.tables import read_subjects
from tests import brute_force
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module", params=["data_dir", "hostile_dir"])
def cohort(spark, request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_subjects(spark, input_dir, "site_id").toArrow().to_pandas()


def test_perfect_separation_returns_null_odds_ratios(spark):
    df = spark.range(100).selectExpr("double(id) AS x", "int(id >= 50) AS y")
    with pytest.warns(RuntimeWarning, match="did not converge"):
        assert (
            collect_sorted_rows(adjusted_odds(df, ["x"], "y"), "n", "odds_ratio")
            == [(100, None)] * 2
        )


def test_correlation_is_shift_invariant_and_null_for_pairwise_constants(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "double(id % 17) AS x",
        "x + id % 5 AS y",
        "1e12 + 4 * y AS shifted",
        "if(id % 2 = 1, 0.1D, x) AS flat_on_odd",
        "if(id % 2 = 1, y, NULL) AS only_odd",
    )
    actual = {(a, b): (n, r) for a, b, n, r in correlations(df, df.columns).collect()}
    expected = df.toArrow().to_pandas().corr().x.y
    assert actual["x", "y"] == (30_000, pytest.approx(expected, abs=1e-12))
    assert actual["x", "shifted"] == (30_000, pytest.approx(expected, abs=1e-9))
    assert actual["flat_on_odd", "only_odd"] == (15_000, None)


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    subjects = read_subjects(spark, data_dir).toArrow().to_pandas()
    actual = collect_sorted_rows(comparisons.contrast_bootstrap(spark, data_dir))
    assert actual == collect_sorted_rows(
        comparisons.contrast_bootstrap(spark, data_dir)
    )
    assert [row[0] for row in actual] == ["ckd_risk", "diabetes_risk", "obese"]
    for outcome, n_high, n_sedentary, diff, std_error, ci_low, ci_high in actual:
        p = subjects[outcome][subjects.weekly_km >= 40].dropna()
        q = subjects[outcome][subjects.weekly_km == 0].dropna()
        normal_se = 100 * np.sqrt(p.var(ddof=0) / len(p) + q.var(ddof=0) / len(q))
        assert (n_high, n_sedentary) == (len(p), len(q))
        assert diff == pytest.approx(100 * (p.mean() - q.mean()))
        assert std_error == pytest.approx(normal_se, rel=0.15)
        assert [diff - ci_low, ci_high - diff] == pytest.approx(
            [1.96 * normal_se] * 2, abs=normal_se / 2
        )


def test_adjusted_odds_ratios_maximise_the_likelihood(spark, cohort):
    input_dir, subjects = cohort
    actual = comparisons.adjusted_odds_ratios(spark, input_dir).toArrow().to_pandas()
    predictors = list(actual.term[1:])
    complete_cases = subjects[subjects.ckd_risk.isin([0, 1])].dropna(subset=predictors)
    design = brute_force.with_intercept(complete_cases[predictors].to_numpy())
    risks = brute_force.predict_probabilities(
        design[:, 1:], actual.coefficient.to_numpy()
    )
    covariance = np.linalg.inv((design.T * risks * (1 - risks)) @ design)
    std_errors = np.sqrt(np.diag(covariance))
    newton_step = covariance @ design.T @ (complete_cases.ckd_risk.to_numpy() - risks)

    assert len(actual) == 12 and set(actual.n) == {len(complete_cases)}
    assert (np.abs(newton_step) < 1e-6 * std_errors).all()
    np.testing.assert_allclose(actual.std_error, std_errors, rtol=1e-7)
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coefficient))
    np.testing.assert_allclose(
        actual.ci_low, np.exp(actual.coefficient - 1.96 * std_errors), rtol=1e-6
    )
    np.testing.assert_allclose(
        actual.ci_high, np.exp(actual.coefficient + 1.96 * std_errors), rtol=1e-6
    )


@pytest.mark.parametrize(
    "data",
    [
        [],
        [(1.0, 2.0, 1), (2.0, 1.0, 1)],
        [(x % 7, 3.0, x % 2) for x in range(40)],
        [(x % 7, 2 * (x % 7), x % 2) for x in range(40)],
        [(x, x % 3, int(x > 20)) for x in range(40)],
    ],
    ids=["empty", "one-class", "constant", "collinear", "separated"],
)
@pytest.mark.filterwarnings("ignore:.*did not converge")
def test_odds_ratios_include_all_terms_for_degenerate_data(spark, data):
    df = create_local_df(spark, data, "a double, b double, y int")
    expected = [("a", len(data)), ("b", len(data)), ("intercept", len(data))]
    assert (
        collect_sorted_rows(adjusted_odds(df, ["a", "b"], "y"), "term", "n") == expected
    )


def test_weighted_contrast(spark, cohort):
    input_dir, subjects = cohort
    eligible = subjects.query("weekly_km >= 40 or weekly_km == 0").dropna(
        subset=["age", "sex", "pir"]
    )
    values = eligible[["age", "sex", "pir"]].to_numpy()
    high = (eligible.weekly_km >= 40).to_numpy()
    values = brute_force.standardize(values, values)
    propensity = brute_force.predict_probabilities(
        values, brute_force.fit_logistic(values, high)
    )
    weights = np.where(high, 1 / propensity, 1 / (1 - propensity))

    actual = comparisons.weighted_contrast(spark, input_dir).collect()
    assert len(actual) == 4
    for outcome, *metrics in actual:
        y = eligible[outcome].to_numpy()
        a, b = high & np.isin(y, [0, 1]), ~high & np.isin(y, [0, 1])
        p, q = (100 * np.average(y[mask], weights=weights[mask]) for mask in (a, b))
        crude_diff = 100 * (y[a].mean() - y[b].mean())
        assert metrics == pytest.approx(
            [a.sum(), b.sum(), p, q, p - q, crude_diff], abs=1e-7
        )


@pytest.mark.parametrize(
    "job", [comparisons.contrast_bootstrap, comparisons.weighted_contrast]
)
def test_empty_groups_return_zero_counts_and_null_estimates(spark, empty_dir, job):
    assert {row[1:] for row in collect_sorted_rows(job(spark, empty_dir))} == {
        (0, 0, None, None, None, None)
    }


def test_site_models_match_reference_fits(spark, cohort):
    input_dir, subjects = cohort
    features = ["weekly_km", "age", "bmi"]
    complete_cases = subjects[subjects.ckd_risk.isin([0, 1])].dropna(subset=features)
    values = brute_force.standardize(
        complete_cases[features].to_numpy(), complete_cases[features].to_numpy()
    )
    actual = models.site_models(spark, input_dir).collect()
    assert len(actual) == complete_cases.site_id.nunique(dropna=False)
    for site, n, cases, *coefficients in actual:
        site_mask = (
            complete_cases.site_id.isna()
            if site is None
            else complete_cases.site_id == site
        ).to_numpy()
        labels = complete_cases.ckd_risk.to_numpy()[site_mask]
        assert (n, cases) == (len(labels), labels.sum())
        if cases in (0, n):
            assert coefficients == [None] * 4
        else:
            expected = brute_force.fit_logistic(values[site_mask], labels, penalty=0.01)
            assert coefficients == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("rows_per_task", [0, 150])
def test_distributed_fit_of_large_groups_matches_single_task_fit(spark, rows_per_task):
    df = spark.range(1200, numPartitions=5).selectExpr(
        """CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'healthy' WHEN 2 THEN string(id % 7)
           ELSE 'hot' END AS g""",
        "randn(1) AS x",
        "0.1D AS constant",
        "if(g <=> 'healthy', 0, int(x + randn(2) > 0)) AS y",
    )
    args = df, "g", ["x", "constant"], "y", Logistic(penalty=0.01)
    expected = fit_by_group(*args).toArrow()
    assert_same_rows(
        fit_by_group(*args, rows_per_task=rows_per_task).toArrow(), expected
    )


def test_empty_input_returns_no_site_models(spark, empty_dir):
    assert models.site_models(spark, empty_dir).collect() == []

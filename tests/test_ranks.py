"""Tests for ordered operators across range slices, quantiles and percentiles."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from cohortline.operators import ordered, percentiles, quantiles
from cohortline.plans import features, reports
from cohortline.sources.tables import create_local_df
from cohortline.study.tables import read_cohort
from tests.brute_force import is_within_rank_error
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def series():
    """Return (step, weight) pairs with unique steps per group, including a hot key and a null key."""
    rng = random.Random(3)
    group_sizes = {None: 40, "a": 1, "hot": 2000, "z": 25}
    return {
        g: [(step, rng.randint(0, 5)) for step in range(n)]
        for g, n in group_sizes.items()
    }


@pytest.fixture(scope="module")
def table(spark, series):
    rows = [(group, *entry) for group, entries in series.items() for entry in entries]
    return create_local_df(spark, rows, "g string, step int, w bigint").repartition(5)


def test_skewed_group_is_distributed_evenly_across_partitions(table):
    repartitioned_df = ordered.repartition_by_slice(
        ordered.with_range_slice(table, ["g", "step"])
    )
    partition_sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert (
        max(size for _, size in collect_sorted_rows(partition_sizes_df))
        < table.count() / 5
    )


def test_running_totals_carry_over_between_slices(table, series):
    expected = [
        (group, step, weight, running_total, sum(w for _, w in entries))
        for group, entries in series.items()
        for (step, weight), running_total in zip(
            entries, accumulate(w for _, w in entries)
        )
    ]
    assert (
        collect_sorted_rows(ordered.running_totals(table, ["g"], "step", ["w"]))
        == expected
    )


def test_previous_row_crosses_slices_but_not_groups(table, series):
    expected = [
        (group, step, *(entries[step - 1] if step else (None, None)))
        for group, entries in series.items()
        for step, _ in entries
    ]
    result_df = ordered.with_previous_row(table, ["g"], ["step"])
    assert (
        collect_sorted_rows(result_df, "g", "step", "previous.step", "previous.w")
        == expected
    )


def test_top_n_with_count_preserves_null_group(table):
    top_df = ordered.top_n_with_count(table, ["g"], ["step DESC"], 2, "size")
    assert collect_sorted_rows(top_df, "g", "rank", "step", "size")[:3] == [
        (None, 1, 39, 40),
        (None, 2, 38, 40),
        ("a", 1, 0, 1),
    ]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [4.0],
        [1.0, 2.0, 3.0],
        [float(value) for value in range(10)],
        [0.0] * 20_000 + [1.0] * 30_000,
        [0.0] * 19_999 + [1.0] * 30_001,
        [0.0] * 20_000 + list(np.random.default_rng(1).lognormal(size=40_003)),
    ],
    ids=[
        "none",
        "one",
        "few",
        "ten",
        "last-of-a-run",
        "first-of-a-run",
        "zeros-and-a-tail",
    ],
)
def test_exact_cuts_match_nearest_rank_quantiles(spark, values):
    df = create_local_df(
        spark, [(value,) for value in [*values, None]], "x double"
    ).repartition(4)
    sorted_values = sorted(values)
    expected = {
        sorted_values[math.ceil(k * len(sorted_values) / 5) - 1]
        for k in range(1, 5)
        if sorted_values
    }
    assert quantiles.exact_cuts(df, "x", 5) == sorted(expected)


def test_approximate_percentiles_of_continuous_values_are_within_rank_error(spark):
    df = spark.range(700_000, numPartitions=2).selectExpr(
        "if(id % 10 = 0, NULL, 0) AS g", "if(id % 7 = 0, NULL, exp(randn(1))) AS x"
    )
    probabilities = {"low": 0.001, "median": 0.5, "high": 0.95}
    non_null_pdf = df.toArrow().to_pandas().dropna(subset="x")
    rows = percentiles.percentiles(df, ["x"], "g", probabilities).collect()
    assert len(rows) == 2
    for row in rows:
        values = non_null_pdf.x[non_null_pdf.g.isna() == (row.group is None)].to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in probabilities.items():
            assert is_within_rank_error(
                values, row[name], probability, error=2 / percentiles.SKETCH_POINTS
            )


@pytest.fixture(scope="module", params=["data_dir", "hostile_dir"])
def cohort(spark, request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, read_cohort(spark, input_dir).toArrow().to_pandas()


def _assert_cuts_within_rank_error(values, cuts, n_buckets):
    matches = np.array(
        [
            [is_within_rank_error(values, c, k / n_buckets) for c in cuts]
            for k in range(1, n_buckets)
        ]
    )
    assert matches.any(axis=0).all() and matches.any(axis=1).all()


def test_quantile_buckets(spark, cohort):
    input_dir, subjects_pdf = cohort
    result_pdf = features.quantile_buckets(spark, input_dir).toArrow().to_pandas()
    non_null_pdf = subjects_pdf.dropna(subset="weekly_km")
    cuts = np.sort(result_pdf.lower_cut.dropna().unique())

    assert sorted(result_pdf.subject_id) == sorted(non_null_pdf.subject_id)
    _assert_cuts_within_rank_error(non_null_pdf.weekly_km.to_numpy(), cuts, 5)
    np.testing.assert_array_equal(
        result_pdf.km_bucket, cuts.searchsorted(result_pdf.weekly_km, "right")
    )
    np.testing.assert_array_equal(
        result_pdf.lower_cut, np.append(np.nan, cuts)[result_pdf.km_bucket]
    )
    np.testing.assert_array_equal(
        result_pdf.upper_cut, np.append(cuts, np.nan)[result_pdf.km_bucket]
    )


def test_lifestyle_dose_response(spark, cohort):
    input_dir, subjects_pdf = cohort
    result_pdf = reports.lifestyle_dose_response(spark, input_dir).toArrow().to_pandas()
    assert set(result_pdf.exposure) == set(reports.EXPOSURES)
    for exposure, buckets_pdf in result_pdf.sort_values("bucket").groupby("exposure"):
        non_null_pdf = subjects_pdf.dropna(subset=exposure)
        cuts = buckets_pdf.lower_cut.dropna().to_numpy()
        _assert_cuts_within_rank_error(non_null_pdf[exposure].to_numpy(), cuts, 10)
        groups = non_null_pdf.groupby(
            cuts.searchsorted(non_null_pdf[exposure], "right")
        )
        means_pdf = groups[[exposure, "ckd_risk", "diabetes_risk", "obese"]].mean() * [
            1,
            100,
            100,
            100,
        ]
        assert dict(zip(buckets_pdf.bucket, buckets_pdf.n)) == groups.size().to_dict()
        np.testing.assert_array_equal(
            buckets_pdf.upper_cut, np.append(cuts, np.nan)[buckets_pdf.bucket]
        )
        np.testing.assert_allclose(
            buckets_pdf.loc[:, "mean_exposure":], means_pdf, atol=1e-9
        )


def test_measure_percentiles(spark, cohort):
    input_dir, subjects_pdf = cohort
    rows = reports.measure_percentiles(spark, input_dir).collect()
    # Five activity bands, including the null band, which by definition has no weekly_km values.
    assert len(rows) == 5 * 21 - 1
    for row in rows:
        in_band = subjects_pdf.runner_cat.fillna("") == (row.runner_cat or "")
        values = subjects_pdf[row.measure][in_band].dropna().to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            is_within_rank_error(values, row[name], q)
            for name, q in reports.PERCENTILES.items()
        )


@pytest.mark.parametrize(
    "job",
    [
        features.quantile_buckets,
        reports.lifestyle_dose_response,
        reports.measure_percentiles,
    ],
)
def test_quantile_jobs_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

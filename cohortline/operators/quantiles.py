"""Quantile cut points and bucketing. Buckets are assigned by value, so ties share a bucket."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.expressions import (
    double,
    double_array,
    element_at_index,
    struct_array,
    text,
    with_exprs,
)
from cohortline.operators.ordered import running_totals
from cohortline.operators.reports import Measure, measured_columns, aggregate_measures

RANK_ERROR = 1e-4
"""Maximum rank error of an approximate quantile, as a fraction of the row count."""


def _double_array_literal(values: Sequence[float]) -> str:
    return double_array(map(double, values))


def approximate_cuts(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[float]]:
    """Return each column's distinct approximate quantile cut points, ignoring nulls."""
    probabilities = [k / num_buckets for k in range(1, num_buckets)]
    quantiles = df.approxQuantile(list(columns), probabilities, RANK_ERROR)
    return {column: sorted(set(cuts)) for column, cuts in zip(columns, quantiles)}


def cuts_reached(rank: str, row_count: str, num_buckets: int) -> str:
    """Return a SQL expression for the number of cut points at or below ``rank``.

    Cut point k has rank ``ceil(k * row_count / num_buckets)``.
    """
    return f"least({num_buckets - 1}, ({rank}) * {num_buckets} DIV {row_count})"


def exact_cuts(df: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return the distinct values at ranks ``ceil(k * m / num_buckets)`` of the m non-null values.

    Approximate quantiles first bound each cut point, which resolves those well inside a run of
    ties. If any remain unresolved, values outside the bounding intervals are clamped to an interval
    endpoint. This preserves the cut points and lowers cardinality enough that counting the values
    needs only a small shuffle.
    """
    margin = 3 * RANK_ERROR
    probabilities = [
        min(max(k / num_buckets + d, 0), 1)
        for k in range(1, num_buckets)
        for d in (-margin, margin)
    ]
    bounds = df.approxQuantile(column, probabilities, RANK_ERROR)
    lower_bounds = bounds[::2]
    upper_bounds = bounds[1::2]
    if lower_bounds == upper_bounds:
        return sorted(set(lower_bounds))

    when_clauses = " ".join(
        f"WHEN {column} <= {double(upper)} THEN greatest({column}, {double(lower)})"
        for lower, upper in zip(lower_bounds, upper_bounds)
    )
    counts_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(
            expr(f"CASE {when_clauses} ELSE {double(upper_bounds[-1])} END AS value")
        )
        .agg(expr("count(*) AS n"))
    )
    cuts_before = cuts_reached("running_n - n", "total_n", num_buckets)
    cuts_through = cuts_reached("running_n", "total_n", num_buckets)
    cuts_df = running_totals(counts_df, [], "value", ["n"]).filter(
        f"{cuts_through} > {cuts_before}"
    )
    return sorted(row.value for row in cuts_df.select("value").collect())


def bucket(value: str, cuts: Sequence[float]) -> str:
    """Return SQL for the bucket index: the number of cuts at or below ``value``, null for null."""
    index_expr = " + ".join(f"int({value} >= {double(cut)})" for cut in cuts)
    return f"({index_expr})" if cuts else f"if({value} IS NULL, NULL, 0)"


def _bucket_bounds(bucket_col: str, cuts_expr: str) -> list[str]:
    return [
        f"get({cuts_expr}, {bucket_col} - 1) AS lower_cut",
        f"get({cuts_expr}, {bucket_col}) AS upper_cut",
    ]


def assign_buckets(
    df: DataFrame, column: str, cuts: Sequence[float], bucket_col: str
) -> DataFrame:
    """Add ``bucket_col``, ``lower_cut`` and ``upper_cut``; drop rows where ``column`` is null."""
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return with_exprs(non_null_df, {bucket_col: bucket(column, cuts)}).selectExpr(
        "*", *_bucket_bounds(bucket_col, _double_array_literal(cuts))
    )


def exposure_profiles(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate measures by bucket for several exposures in a single scan.

    Measures can reference the exposure value through the ``dose`` column.
    """
    exposure_structs = struct_array(
        {"_exposure": str(index), "bucket": bucket(name, cuts[name]), "dose": name}
        for index, name in enumerate(cuts)
    )
    input_cols = [column for column in measured_columns(measures) if column != "dose"]
    doses_df = df.selectExpr(f"inline({exposure_structs})", *input_cols).filter(
        "dose IS NOT NULL"
    )
    return aggregate_measures(doses_df, measures, ["_exposure", "bucket"]).selectExpr(
        f"{element_at_index(map(text, cuts), '_exposure')} AS exposure",
        "bucket",
        *_bucket_bounds(
            "bucket",
            element_at_index(map(_double_array_literal, cuts.values()), "_exposure"),
        ),
        *(measure.name for measure in measures),
    )

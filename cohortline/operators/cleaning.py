"""Median imputation of missing and invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortline.functions.expressions import (
    double,
    double_array,
    exprs,
    codegen_barrier,
    with_exprs,
)
from cohortline.operators.audit import Domain
from cohortline.operators.ordered import running_totals


def nullify_invalid(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Replace values outside their column's domain with null."""
    cleaned_exprs = {
        name: f"if({domain.holds(name)}, {name}, NULL)"
        for name, domain in domains.items()
    }
    return codegen_barrier(with_exprs(codegen_barrier(df), cleaned_exprs))


def count_nulls(columns: Sequence[str]) -> str:
    """Return a SQL expression that counts the nulls among ``columns`` in each row."""
    return f"({' + '.join(f'int({name} IS NULL)' for name in columns)})"


def lower_medians(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute the lower median per group and column, identifying columns by position ``pos``.

    The lower median of m non-null values is the one at rank ceil(m / 2). Value counts are partially
    aggregated in each task and ranked in evenly sized slices, so the result is exact for any group
    size.
    """
    counts_df = (
        df.selectExpr(
            group_col, f"posexplode({double_array(columns)}) AS (pos, median)"
        )
        .filter("median IS NOT NULL")
        .groupBy(group_col, "pos", "median")
        .agg(*exprs("count(*) AS n"))
    )
    ranked_df = running_totals(counts_df, [group_col, "pos"], "median", ["n"])
    is_median = "2 * (running_n - n) < total_n AND 2 * running_n >= total_n"
    return ranked_df.filter(is_median).select(group_col, "pos", "median")


def fill_with_medians(
    df: DataFrame, reference_df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls with the lower median of the matching group in ``reference_df``.

    ``group_col`` must hold low-cardinality integer codes; null is treated as its own group. A value
    stays null if its group has no reference values.
    """
    branches = {name: "" for name in columns}
    for code, position, median in lower_medians(
        reference_df, group_col, columns
    ).collect():
        in_group = f"{group_col} IS NULL" if code is None else f"{group_col} = {code}"
        branches[columns[position]] += f" WHEN {in_group} THEN {double(median)}"
    dtypes = dict(df.dtypes)
    imputed_exprs = {
        name: f"CAST(CASE WHEN {name} IS NOT NULL THEN {name}{when_clauses} END AS {dtypes[name]})"
        for name, when_clauses in branches.items()
    }
    return codegen_barrier(with_exprs(df, imputed_exprs))

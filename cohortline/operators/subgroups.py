"""Single-scan operations on subgroups defined by predicates. Subgroups may overlap or be empty."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortline.functions.expressions import (
    double_array,
    exprs,
    element_at_index,
    struct_array,
    text,
    with_exprs,
)
from cohortline.operators.reports import Measure, total_aggregates
from cohortline.sources.tables import append_null_row

Subgroups = Mapping[str, str]
"""Maps each subgroup name to its SQL membership predicate. A null result is treated as false."""


def explode_subgroups(df: DataFrame, subgroups: Subgroups) -> DataFrame:
    """Emit each row once per matching subgroup, with the name in the ``subgroup`` column."""
    name_exprs = ", ".join(
        f"if({predicate}, {text(name)}, NULL)" for name, predicate in subgroups.items()
    )
    return df.selectExpr(f"explode(array({name_exprs})) AS subgroup", "*").filter(
        "subgroup IS NOT NULL"
    )


def summarize_subgroups(
    df: DataFrame, subgroups: Subgroups, measures: Sequence[Measure]
) -> DataFrame:
    """Return one row of measures per subgroup, including empty subgroups."""
    return finalize_comparison(subgroup_totals(df, subgroups, measures), measures)


def subgroup_totals(
    df: DataFrame,
    subgroups: Subgroups,
    measures: Sequence[Measure],
    *extra_aggregates: str,
) -> DataFrame:
    """Compute one row of totals for ``finalize_comparison``.

    Any ``extra_aggregates`` are computed in the same scan.
    """
    flag_cols = {name: f"_member_{index}" for index, name in enumerate(subgroups)}
    aggregates = total_aggregates(measures).items()
    totals_structs = struct_array(
        {
            "subgroup": text(name),
            **{
                total_col: f"{agg_expr} FILTER (WHERE {flag_col})"
                for total_col, agg_expr in aggregates
            },
        }
        for name, flag_col in flag_cols.items()
    )
    flagged_df = with_exprs(
        df, {flag_cols[name]: predicate for name, predicate in subgroups.items()}
    )
    return flagged_df.selectExpr(
        f"{totals_structs} AS _totals", "count(*) AS _all_rows", *extra_aggregates
    )


def finalize_comparison(totals_df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Expand the output of ``subgroup_totals`` into one row of measures per subgroup."""
    return totals_df.selectExpr("inline(_totals)", "_all_rows").selectExpr(
        "subgroup", *(f"{m.from_totals('_all_rows')} AS {m.name}" for m in measures)
    )


def tabulate(
    df: DataFrame,
    subgroups: Subgroups,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    name_col: str,
) -> DataFrame:
    """Return one row of ``<statistic>_<subgroup>`` values per column, identified by ``name_col``.

    Each statistic is a template for a single aggregate call, with ``{0}`` in place of the column.
    """
    row_structs = struct_array(
        {
            name_col: text(column),
            **{
                f"{statistic}_{subgroup}": f"{template.format(column)} FILTER (WHERE _in_{subgroup})"
                for subgroup in subgroups
                for statistic, template in statistics.items()
            },
        }
        for column in columns
    )
    flagged_df = with_exprs(
        df, {f"_in_{subgroup}": predicate for subgroup, predicate in subgroups.items()}
    )
    return flagged_df.selectExpr(f"{row_structs} AS _rows").selectExpr("inline(_rows)")


def compute_covariate_balance(
    df: DataFrame, subgroups: Subgroups, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's count, mean and standard deviation in two disjoint subgroups.

    ``std_difference`` is the standardised mean difference: the first mean minus the second, divided
    by the pooled standard deviation. Columns are unpivoted and grouped by position, because
    hundreds of aggregate expressions would exceed code generation limits.
    """
    (first, first_predicate), (second, second_predicate) = subgroups.items()
    side_expr = (
        f"CASE WHEN {first_predicate} THEN 0 WHEN {second_predicate} THEN 1 END AS side"
    )
    assigned_df = append_null_row(
        df.selectExpr(side_expr, *columns).filter("side IS NOT NULL")
    )
    # Merging partial aggregates adds floating-point error, which must not be mistaken for variance.
    statistics = {
        "n": "count(col)",
        "mean": "if(min(col) = max(col), min(col), avg(col))",
        "sd": "stddev_samp(col) * int(min(col) < max(col))",
    }
    stats_df = (
        assigned_df.selectExpr("side", f"posexplode({double_array(columns)})")
        .groupBy("side", "pos")
        .agg(
            *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in statistics.items()))
        )
    )
    pivot_exprs = [
        f"max(if(side = {index}, {name}, {0 if name == 'n' else 'NULL'})) AS {name}_{label}"
        for index, label in enumerate(subgroups)
        for name in statistics
    ]
    pivoted_df = stats_df.groupBy("pos").agg(*exprs(*pivot_exprs))
    pooled_sd = f"sqrt((sd_{first} * sd_{first} + sd_{second} * sd_{second}) / 2)"
    return pivoted_df.selectExpr(
        f"{element_at_index(map(text, columns), 'pos')} AS column_name",
        *pivoted_df.columns[1:],
        f"try_divide(mean_{first} - mean_{second}, {pooled_sd}) AS std_difference",
    )

"""Grouped reports of counts, means and prevalences.

Every report is derived from *totals*: a group's row count, plus each column's sum and non-null
count. Totals can be added and subtracted, which allows partial aggregation before the shuffle,
multiple reports from a single scan, and incremental updates from a stream of changed rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortline.functions.bands import group_label
from cohortline.functions.expressions import all_of, exprs, over, struct_array, text
from cohortline.functions.numeric import percent, rounded
from cohortline.sources.tables import append_null_row

ROW_COUNT_COLUMN = "_rows"
_TOTAL_PREFIXES = (ROW_COUNT_COLUMN, "_sum_", "_known_")


@dataclass(frozen=True)
class Measure:
    """Definition of an aggregate column in a report.

    ``kind`` is 'count' (the group's row count) or 'share' (its percentage of all rows). With an
    input column ``of``, it is 'cases' (the number of ones), 'mean' (ignoring nulls) or 'percent'
    (100 times the mean). Fractional results are rounded to ``digits`` decimals unless it is None.
    """

    name: str
    kind: str
    of: str | None = None
    digits: int | None = 1

    def __post_init__(self) -> None:
        valid_kinds = (
            ("count", "share") if self.of is None else ("cases", "mean", "percent")
        )
        if self.kind not in valid_kinds:
            raise ValueError(
                f"measure {self.name}: with of={self.of!r} the kinds are {valid_kinds}"
            )

    def from_totals(self, total_rows: str) -> str:
        """Return SQL that computes the measure from group totals and the overall row count."""
        if self.kind == "count":
            return ROW_COUNT_COLUMN
        if self.kind == "share":
            return rounded(percent(ROW_COUNT_COLUMN, total_rows), self.digits)
        if self.kind == "cases":
            return f"bigint(coalesce(_sum_{self.of}, 0))"
        mean = f"try_divide(_sum_{self.of}, _known_{self.of})"
        return rounded(f"100 * {mean}" if self.kind == "percent" else mean, self.digits)


@dataclass(frozen=True)
class Report:
    """Definition of a sorted summary table grouped by low-cardinality keys such as bands or flags.

    Rows are sorted by grouping key, nulls first, or by descending row count with ``largest_first``.
    With ``skip_missing``, groups with a null key are excluded.
    """

    measures: Sequence[Measure]
    by: Sequence[str] = ()
    largest_first: bool = False
    skip_missing: bool = False

    def position(self, within: Sequence[str]) -> str:
        """Return a SQL expression for the row's 1-based position in the report."""
        order_by = (
            [f"{ROW_COUNT_COLUMN} DESC", *self.by] if self.largest_first else self.by
        )
        return f"row_number() {over(within, order_by)}" if self.by else "1"

    def shows(self) -> str:
        """Return a SQL predicate for the groups to include in the report."""
        not_null_checks = [f"{key} IS NOT NULL" for key in self.by if self.skip_missing]
        return all_of([f"{ROW_COUNT_COLUMN} > 0", *not_null_checks] if self.by else [])


def measured_columns(measures: Iterable[Measure]) -> list[str]:
    """Return the distinct input columns referenced by the measures."""
    return list(dict.fromkeys(measure.of for measure in measures if measure.of))


def total_aggregates(measures: Iterable[Measure]) -> dict[str, str]:
    """Map each totals column required by the measures to its aggregate expression."""
    aggregates = {ROW_COUNT_COLUMN: "count(*)"}
    for column in measured_columns(measures):
        aggregates[f"_sum_{column}"] = f"sum(double({column}))"
        aggregates[f"_known_{column}"] = f"count({column})"
    return aggregates


def group_totals(
    df: DataFrame, measures: Iterable[Measure], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the totals required by the measures for each group."""
    aggregates = total_aggregates(measures).items()
    return df.groupBy(*group_cols).agg(
        *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in aggregates))
    )


def combine_totals(
    totals_df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Roll totals up into coarser groups. Rows with a ``weight`` of -1 are subtracted."""
    total_cols = [
        name for name in totals_df.columns if name.startswith(_TOTAL_PREFIXES)
    ]
    return totals_df.groupBy(*group_cols).agg(
        *exprs(*(f"sum({weight} * {c}) AS {c}" for c in total_cols))
    )


def retractable_totals(df: DataFrame, report: Report, sign: str = "1") -> DataFrame:
    """Compute totals for ``apply_totals_delta``. Rows with a ``sign`` of -1 are retractions.

    Rows are also grouped by order of magnitude. Otherwise an extreme outlier would cause
    floating-point precision loss in its group's sum that retracting it later could not undo.
    """
    abs_values = [
        f"abs(double({column}))" for column in measured_columns(report.measures)
    ]
    magnitude = f"int(log10(greatest({', '.join(['0D', '1D', *abs_values])})) / 3)"
    signed_df = df.selectExpr("*", f"{magnitude} AS _magnitude", f"{sign} AS _sign")
    group_cols = [*report.by, "_magnitude"]
    return combine_totals(
        group_totals(signed_df, report.measures, [*group_cols, "_sign"]),
        group_cols,
        "_sign",
    )


def apply_totals_delta(
    totals_df: DataFrame, delta_df: DataFrame, report: Report
) -> DataFrame:
    """Sum two outputs of ``retractable_totals`` and drop groups with no remaining rows."""
    combined_df = combine_totals(
        totals_df.unionByName(delta_df), [*report.by, "_magnitude"]
    )
    return combined_df.filter(f"{ROW_COUNT_COLUMN} > 0")


def sort_report(report: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort a small report in a single partition so that row order is preserved on write."""
    return report.coalesce(1).orderBy(*sort_cols)


def finalize_report(
    totals_df: DataFrame, report: Report, within: Sequence[str] = ()
) -> DataFrame:
    """Build the final report from its group totals."""
    position_exprs = [f"{report.position(within)} AS position"] if report.by else []
    report_df = totals_df.filter(report.shows()).selectExpr(
        *within, *report.by, *position_exprs, *measure_columns(report.measures, within)
    )
    return sort_report(report_df, *within, "position") if report.by else report_df


def run_report(df: DataFrame, report: Report, within: Sequence[str] = ()) -> DataFrame:
    """Compute the report over ``df``, separately for each combination of any ``within`` columns.

    An ungrouped report always has one row. Grouped reports are sorted by ``position``.
    """
    return finalize_report(
        group_totals(df, report.measures, [*within, *report.by]), report, within
    )


def aggregate_measures(
    df: DataFrame, measures: Sequence[Measure], group_cols: Sequence[str]
) -> DataFrame:
    """Compute measures for any number of groups. The result is unordered."""
    return group_totals(df, measures, group_cols).selectExpr(
        *group_cols, *measure_columns(measures)
    )


def measure_columns(
    measures: Iterable[Measure], within: Sequence[str] = ()
) -> list[str]:
    """Return aliased SQL expressions that compute the measures from group totals."""
    total_rows = f"sum({ROW_COUNT_COLUMN}) {over(within)}"
    return [
        f"{measure.from_totals(total_rows)} AS {measure.name}" for measure in measures
    ]


def subtotals(
    df: DataFrame, measures: Sequence[Measure], group_cols: Sequence[str]
) -> DataFrame:
    """Compute measures for every subset of ``group_cols``.

    Rolled-up columns are labelled 'all' and null values 'unknown'. The cube runs on pre-aggregated
    totals at the finest grain to avoid expanding the subject rows.
    """
    base_totals_df = group_totals(df, measures, group_cols)
    sum_exprs = [f"sum({name}) AS {name}" for name in total_aggregates(measures)]
    cube_df = base_totals_df.cube(*group_cols).agg(
        *exprs(*sum_exprs, *(f"grouping({k}) = 1 AS _all_{k}" for k in group_cols))
    )
    return cube_df.filter(f"{ROW_COUNT_COLUMN} > 0").selectExpr(
        *(f"if(_all_{key}, 'all', {group_label(key)}) AS {key}" for key in group_cols),
        *measure_columns(measures, [f"_all_{key}" for key in group_cols]),
    )


def run_reports(df: DataFrame, reports: Mapping[str, Report]) -> DataFrame:
    """Compute multiple reports in a single scan, in long format with one row per report cell.

    The columns are ``report``, ``position``, ``group_label`` (the group values joined by '/', or
    'all'), ``measure`` and ``value``, sorted by the first two. The scan pre-aggregates by the union
    of all grouping keys. That small result is then replicated once per report, with the keys the
    report does not use set to null.
    """
    group_cols = list(
        dict.fromkeys(key for report in reports.values() for key in report.by)
    )
    measures = [measure for report in reports.values() for measure in report.measures]
    base_totals_df = append_null_row(group_totals(df, measures, group_cols)).fillna(
        {ROW_COUNT_COLUMN: 0}
    )
    grouping_sets = struct_array(
        {
            "_report": text(name),
            **{key: key if key in report.by else "NULL" for key in group_cols},
        }
        for name, report in reports.items()
    )
    totals_df = combine_totals(
        base_totals_df.selectExpr(
            f"inline({grouping_sets})", *total_aggregates(measures)
        ),
        ["_report", *group_cols],
    )

    def case_by_report(build_expr: Callable[[Report], str]) -> str:
        when_clauses = (
            f"WHEN {text(name)} THEN {build_expr(r)}" for name, r in reports.items()
        )
        return f"CASE _report {' '.join(when_clauses)} END"

    ranked_df = totals_df.filter(case_by_report(Report.shows)).selectExpr(
        "*",
        f"{case_by_report(lambda report: report.position(['_report']))} AS _position",
        f"sum({ROW_COUNT_COLUMN}) {over(['_report'])} AS _all_rows",
    )
    return sort_report(ranked_df, "_report", "_position").selectExpr(
        "_report AS report",
        "_position AS position",
        f"{case_by_report(_row_label)} AS group_label",
        f"inline({case_by_report(_row_cells)})",
    )


def _row_label(report: Report) -> str:
    return (
        f"concat_ws('/', {', '.join(map(group_label, report.by))})"
        if report.by
        else "'all'"
    )


def _row_cells(report: Report) -> str:
    return struct_array(
        {
            "measure": text(measure.name),
            "value": f"double({measure.from_totals('_all_rows')})",
        }
        for measure in report.measures
    )

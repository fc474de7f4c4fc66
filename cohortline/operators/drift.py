"""Feature drift between incoming records and a model's training baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortline.functions.expressions import double_array, exprs, element_at_index, text
from cohortline.operators.ordered import running_totals
from cohortline.operators.reports import sort_report
from cohortline.sources.workspace import stored


def compute_drift(
    baseline: DataFrame, incoming: DataFrame, period: str, features: Sequence[str]
) -> DataFrame:
    """Compute counts and two drift metrics for each non-null ``period`` and ``feature``.

    ``mean_shift`` is measured in baseline sample standard deviations and is null if the baseline
    is constant. ``ks_distance`` is the exact Kolmogorov-Smirnov distance. Both tables are scanned
    once and aggregated to value counts, and the baseline is ranked once for all periods.
    """
    unpivot_expr = f"posexplode({double_array(features)}) AS (pos, value)"
    value_counts = stored(
        incoming.selectExpr(f"{period} AS period", unpivot_expr)
        .unionByName(baseline.selectExpr(unpivot_expr), allowMissingColumns=True)
        .groupBy("period", "pos", "value")
        .agg(expr("count(*) AS n"))
    )
    non_null_counts = value_counts.filter("value IS NOT NULL")
    period_stats = (
        value_counts.filter("period IS NOT NULL")
        .groupBy("period", "pos")
        .agg(
            *exprs(
                "sum(if(value IS NULL, 0, n)) AS n",
                "sum(if(value IS NULL, n, 0)) AS n_missing",
                "sum(n * value) AS total",
            )
        )
        .join(
            broadcast(_feature_stats(non_null_counts.filter("period IS NULL"))),
            "pos",
            "left",
        )
        .join(_ks_distances(non_null_counts), ["period", "pos"], "left")
    )
    report = period_stats.selectExpr(
        f"period AS {period}",
        f"{element_at_index(map(text, features), 'pos')} AS feature",
        "n",
        "n_missing",
        "try_divide(try_divide(total, n) - mean, sd) AS mean_shift",
        "ks_distance",
    )
    return sort_report(report, period, "feature")


def _feature_stats(value_counts: DataFrame) -> DataFrame:
    """Compute each feature's ``mean`` and sample ``sd``, which is null for a constant feature."""
    means = value_counts.groupBy("pos").agg(expr("sum(n * value) / sum(n) AS mean"))
    variance = "try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)"
    by_feature = value_counts.join(broadcast(means), "pos").groupBy("pos", "mean")
    return by_feature.agg(expr(f"if(count(*) > 1, sqrt({variance}), NULL) AS sd"))


def _ks_distances(value_counts: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the baseline for each period and feature.

    Two empirical CDFs differ most at, or just below, a step of either one, so only the period's
    own values need to be checked.
    """
    by_value = value_counts.groupBy("pos", "value").agg(
        *exprs(
            "sum(if(period IS NULL, n, 0)) AS base",
            "collect_list(struct(period, n)) FILTER (WHERE period IS NOT NULL) AS periods",
        )
    )
    cdf_steps = running_totals(by_value, ["pos"], "value", ["base"]).selectExpr(
        "pos",
        "value",
        "try_divide(running_base - base, total_base) AS base_below",
        "try_divide(running_base, total_base) AS base_up_to",
        "inline(periods)",
    )
    gap_below = "(running_n - n) / total_n - base_below"
    gap_at = "running_n / total_n - base_up_to"
    return (
        running_totals(cdf_steps, ["period", "pos"], "value", ["n"])
        .groupBy("period", "pos")
        .agg(expr(f"max(greatest(abs({gap_below}), abs({gap_at}))) AS ks_distance"))
    )

"""Measures of association between an exposure and the prevalence of binary outcomes.

Every statistic is derived from case counts in a few cells. The input is scanned once and partially
aggregated before the shuffle; all further computation runs on the counts.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.bands import Bands
from cohortline.functions.expressions import exprs, over, struct_array, text, with_exprs
from cohortline.functions.numeric import is_binary, percent, rounded
from cohortline.operators.subgroups import Subgroups, tabulate
from cohortline.sources.tables import create_local_df

_CASE_COUNTS = {"n": f"count_if({is_binary('{0}')})", "cases": "count_if({0} = 1)"}


def _cell_counts(df: DataFrame, cells: Subgroups, outcomes: Sequence[str]) -> DataFrame:
    """Return exactly one row per ``outcome``, with ``n_<cell>`` and ``cases_<cell>`` columns."""
    return tabulate(df, cells, outcomes, _CASE_COUNTS, "outcome")


def _group_counts(
    df: DataFrame, group_cols: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Return ``n`` and ``cases`` for each non-empty combination of group and ``outcome``."""
    counts_expr = struct_array(
        {
            "outcome": text(name),
            **{
                alias: template.format(name) for alias, template in _CASE_COUNTS.items()
            },
        }
        for name in outcomes
    )
    grouped_df = df.groupBy(*group_cols).agg(expr(f"{counts_expr} AS _counts"))
    return grouped_df.selectExpr(*group_cols, "inline(_counts)").filter("n > 0")


def _two_by_two(
    df: DataFrame, stratum_col: str, flags: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Count flagged and unflagged subjects and cases per stratum, ``flag`` and ``outcome``."""
    flags_expr = struct_array({"flag": text(flag), "_side": flag} for flag in flags)
    return (
        _group_counts(df, [stratum_col, *flags], outcomes)
        .selectExpr(stratum_col, "outcome", "n", "cases", f"inline({flags_expr})")
        .filter(is_binary("_side"))
        .groupBy(stratum_col, "flag", "outcome")
        .agg(
            *exprs(
                "sum(n * _side) AS n_flagged",
                "sum(cases * _side) AS cases_flagged",
                "sum(n * (1 - _side)) AS n_unflagged",
                "sum(cases * (1 - _side)) AS cases_unflagged",
            )
        )
    )


def _prevalence(cell: str) -> str:
    return percent(f"cases_{cell}", f"n_{cell}")


def prevalence_contrasts(
    df: DataFrame,
    contrasts: Mapping[str, tuple[str, str]],
    outcomes: Sequence[str],
    digits: int = 1,
) -> DataFrame:
    """Compute the prevalence difference for each named pair of exposed and baseline conditions.

    The difference is in percentage points and is computed before rounding, so it may not match the
    difference of the rounded prevalences.
    """
    cells = {}
    for index, (exposed, baseline) in enumerate(contrasts.values()):
        cells |= {f"exposed{index}": exposed, f"baseline{index}": baseline}
    counts_df = tabulate(
        df, cells, outcomes, {"n": "count({0})", "cases": "sum({0})"}, "outcome"
    )
    contrasts_expr = struct_array(
        {
            "contrast": text(name),
            "n_exposed": f"n_exposed{index}",
            "n_baseline": f"n_baseline{index}",
            "_exposed": _prevalence(f"exposed{index}"),
            "_baseline": _prevalence(f"baseline{index}"),
        }
        for index, name in enumerate(contrasts)
    )
    return counts_df.selectExpr("outcome", f"inline({contrasts_expr})").selectExpr(
        "contrast",
        "outcome",
        "n_exposed",
        "n_baseline",
        f"{rounded('_exposed', digits)} AS exposed_pct",
        f"{rounded('_baseline', digits)} AS baseline_pct",
        f"{rounded('_exposed - _baseline', digits)} AS difference_pp",
    )


def bootstrap_contrast(
    df: DataFrame,
    groups: Subgroups,
    outcomes: Sequence[str],
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the prevalence difference of two disjoint groups, with a bootstrap SE and 95% CI.

    Sampling n subjects with replacement from a group with prevalence p yields Binomial(n, p) cases.
    Resamples are drawn directly from that distribution, so their cost is independent of cohort size.
    """
    first, second = groups
    rows = []
    for outcome, *counts in _cell_counts(df, groups, outcomes).collect():
        sizes = np.array(counts[::2])
        cases = np.array(counts[1::2])
        stats = [None] * 4
        if sizes.all():
            rates = cases / sizes
            resampled = (
                np.random.default_rng(seed).binomial(sizes, rates, (n_resamples, 2))
                / sizes
            )
            differences = 100 * (resampled[:, 0] - resampled[:, 1])
            observed = 100 * (rates[0] - rates[1])
            stats = [
                observed,
                differences.std(ddof=1),
                *np.percentile(differences, [2.5, 97.5]),
            ]
        rows.append((outcome, *sizes, *stats))
    return create_local_df(
        df.sparkSession,
        rows,
        f"outcome string, n_{first} bigint, n_{second} bigint, "
        "difference_pp double, std_error double, ci_low double, ci_high double",
    )


def weighted_prevalence_difference(
    df: DataFrame, groups: Subgroups, outcomes: Sequence[str], weight: str
) -> DataFrame:
    """Compute the subject-weighted and crude prevalence differences between two groups."""
    first, second = groups
    aggs = {
        **_CASE_COUNTS,
        "weight": f"sum(if({is_binary('{0}')}, _weight, NULL))",
        "case_weight": "sum(if({0} = 1, _weight, 0))",
    }
    counts_df = tabulate(
        with_exprs(df, {"_weight": weight}), groups, outcomes, aggs, "outcome"
    )
    return counts_df.selectExpr(
        "outcome",
        *(f"n_{name}" for name in groups),
        *(
            f"{percent(f'case_weight_{name}', f'weight_{name}')} AS {name}_pct"
            for name in groups
        ),
        f"{first}_pct - {second}_pct AS difference_pp",
        f"{_prevalence(first)} - {_prevalence(second)} AS crude_difference_pp",
    )


def cochran_armitage_trend(
    df: DataFrame, exposure: str, bands: Bands, outcomes: Sequence[str]
) -> DataFrame:
    """Run the Cochran-Armitage trend test for each outcome across ordered exposure bands.

    ``slope_pp`` is the least-squares change in prevalence per band, and ``trend_z`` is its test
    statistic. ``never_rises`` is true if prevalence is monotonically non-increasing across bands.
    """
    levels = range(len(bands.names))
    cells = {f"level{level}": f"{bands.level(exposure)} = {level}" for level in levels}

    def moment_expr(prefix: str, power: int) -> str:
        return " + ".join(f"{level**power} * {prefix}_level{level}" for level in levels)

    rates = ", ".join(f"try_divide(cases_{cell}, n_{cell})" for cell in cells)
    moments_df = _cell_counts(df, cells, outcomes).selectExpr(
        "outcome",
        f"{moment_expr('n', 0)} AS n",
        f"double({moment_expr('n', 1)}) AS x",
        f"double({moment_expr('n', 2)}) AS xx",
        f"double({moment_expr('cases', 0)}) AS y",
        f"double({moment_expr('cases', 1)}) AS xy",
        f"array_compact(array({rates})) AS rates",
    )
    return moments_df.selectExpr(
        "outcome",
        "n",
        f"if(size(rates) > 1, {percent('n * xy - x * y', 'n * xx - x * x')}, NULL) AS slope_pp",
        """if(size(rates) > 1,
              sqrt(n) * try_divide(n * xy - x * y, sqrt((n * xx - x * x) * y * (n - y))),
              NULL) AS trend_z""",
        "if(size(rates) > 1, rates = sort_array(rates, false), NULL) AS never_rises",
    )


def additive_interaction(
    df: DataFrame, factors: Subgroups, outcomes: Sequence[str]
) -> DataFrame:
    """Compute the excess prevalence when two factors co-occur, beyond the sum of their effects."""
    (first, has_first), (second, has_second) = factors.items()
    cells = {
        "neither": f"NOT ({has_first}) AND NOT ({has_second})",
        f"{first}_only": f"({has_first}) AND NOT ({has_second})",
        f"{second}_only": f"NOT ({has_first}) AND ({has_second})",
        "both": f"({has_first}) AND ({has_second})",
    }
    variances = (
        f"try_divide({cell}_pct * (100 - {cell}_pct), n_{cell})" for cell in cells
    )
    return _cell_counts(df, cells, outcomes).selectExpr(
        "outcome",
        f"{' + '.join(f'n_{cell}' for cell in cells)} AS n",
        *(f"{_prevalence(cell)} AS {cell}_pct" for cell in cells),
        f"both_pct - {first}_only_pct - {second}_only_pct + neither_pct AS interaction_pp",
        f"sqrt({' + '.join(variances)}) AS std_error",
    )


def effect_modification(
    df: DataFrame,
    band_col: str,
    baseline: str,
    flags: Sequence[str],
    outcomes: Sequence[str],
) -> DataFrame:
    """Compute each flag's prevalence difference per band and compare it with the baseline band."""
    diff_df = _two_by_two(
        df.filter(f"{band_col} IS NOT NULL"), band_col, flags, outcomes
    ).selectExpr(
        band_col,
        "flag",
        "outcome",
        "n_flagged",
        "n_unflagged",
        f"{_prevalence('flagged')} AS flagged_pct",
        f"{_prevalence('unflagged')} AS unflagged_pct",
        "flagged_pct - unflagged_pct AS difference_pp",
    )
    baseline_diff = f"max(if({band_col} = {text(baseline)}, difference_pp, NULL))"
    return diff_df.selectExpr(
        "*",
        f"difference_pp - {baseline_diff} {over(['flag', 'outcome'])} AS modification_pp",
    )


def odds_ratios(
    df: DataFrame, stratum_col: str, flags: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Compute the crude and Mantel-Haenszel (``stratified_or``) odds ratio per flag and outcome."""
    strata_df = _two_by_two(df, stratum_col, flags, outcomes).selectExpr(
        "flag",
        "outcome",
        "cases_flagged AS a",
        "n_flagged - cases_flagged AS b",
        "cases_unflagged AS c",
        "n_unflagged - cases_unflagged AS d",
    )
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(flag, outcome, 0, 0, 0, 0) for flag in flags for outcome in outcomes],
        "flag string, outcome string, a bigint, b bigint, c bigint, d bigint",
    )
    return (
        strata_df.unionByName(zero_counts_df)
        .groupBy("flag", "outcome")
        .agg(
            *exprs(
                "sum(a) AS flagged_cases",
                "sum(b) AS flagged_noncases",
                "sum(c) AS unflagged_cases",
                "sum(d) AS unflagged_noncases",
                "try_divide(double(sum(a)) * sum(d), double(sum(b)) * sum(c)) AS crude_or",
                """try_divide(sum(try_divide(double(a) * d, a + b + c + d)),
                              sum(try_divide(double(b) * c, a + b + c + d))) AS stratified_or""",
            )
        )
    )


def standardize_prevalence(
    df: DataFrame, band_col: str, strata: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Compute the crude and directly standardized prevalence of each band.

    The standard population is the whole table's distribution over ``strata``. Strata with no
    subjects in a band are excluded from that band's weights.
    """
    counts_df = _group_counts(df, [band_col, *strata], outcomes).dropna(
        subset=[band_col, *strata]
    )
    return (
        counts_df.selectExpr("*", f"sum(n) {over(['outcome', *strata])} AS _weight")
        .groupBy("outcome", band_col)
        .agg(
            *exprs(
                "sum(n) AS n",
                "int(count(*)) AS n_strata",
                f"{percent('sum(cases)', 'sum(n)')} AS crude_pct",
                f"{percent('sum(_weight * (cases / n))', 'sum(_weight)')} AS standardized_pct",
            )
        )
    )

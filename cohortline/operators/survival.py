"""Survival analysis of follow-up visits: time to onset, incidence rates and Kaplan-Meier risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortline.functions.expressions import exprs, over, struct_array, text
from cohortline.functions.numeric import is_binary
from cohortline.operators.ordered import running_totals
from cohortline.operators.reports import sort_report
from cohortline.operators.skew import salted_lookup
from cohortline.sources.workspace import stored

YEAR_SECONDS = 31_557_600
"""Seconds in a year of 365.25 days."""


def compute_follow_up(
    baselines_df: DataFrame,
    visits_df: DataFrame,
    key_col: str,
    time_col: str,
    outcomes: Sequence[str],
) -> DataFrame:
    """Compute follow-up ``seconds`` and ``onset`` per subject and ``outcome`` absent at baseline.

    ``baselines_df`` has one row per key, and its other columns are passed through. ``visits_df``
    has one row per key and time, with the outcomes and ``withdrawn``. A visit is eligible if it is
    after baseline, before the first post-baseline withdrawal, and its outcome is 0 or 1. Follow-up
    ends at the first 1 or is censored at the last eligible visit; without one, no row is returned.
    Visits are never sorted or collected per subject, so a subject may have any number of them.
    """
    starts_df = baselines_df.selectExpr(key_col, f"{time_col} AS _start")
    post_baseline_df = stored(
        salted_lookup(visits_df, starts_df, [key_col], time_col).filter(
            f"{time_col} > _start"
        )
    )
    withdrawals_df = (
        post_baseline_df.filter("withdrawn")
        .groupBy(key_col)
        .agg(*exprs(f"min({time_col}) AS _exit"))
    )
    end_times_df = (
        salted_lookup(post_baseline_df, withdrawals_df, [key_col], time_col)
        .filter(f"_exit IS NULL OR {time_col} < _exit")
        .groupBy(key_col)
        .agg(
            *exprs(
                *(
                    f"min({time_col}) FILTER (WHERE {o} = 1) AS _onset_{o}"
                    for o in outcomes
                )
            ),
            *exprs(
                *(
                    f"max({time_col}) FILTER (WHERE {is_binary(o)}) AS _last_{o}"
                    for o in outcomes
                )
            ),
        )
    )
    follow_up_structs = struct_array(
        {
            "outcome": text(o),
            "_elapsed": f"if({o} = 0, coalesce(_onset_{o}, _last_{o}) - {time_col}, NULL)",
            "onset": f"_onset_{o} IS NOT NULL",
        }
        for o in outcomes
    )
    passthrough_cols = [
        name for name in baselines_df.columns if name not in (time_col, *outcomes)
    ]
    return (
        baselines_df.join(end_times_df, key_col)
        .selectExpr(*passthrough_cols, f"inline({follow_up_structs})")
        .filter("_elapsed IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "outcome",
            "CAST(_elapsed AS decimal(20, 6)) AS seconds",
            "onset",
        )
    )


def compute_incidence(
    follow_up_df: DataFrame, group_col: str, reference: str
) -> DataFrame:
    """Compute incidence per 100 person-years and one-year risk by ``outcome`` and ``group_col``.

    ``group_col`` should have low cardinality. ``rate_ratio`` is relative to the ``reference``
    group. The risk is one minus the Kaplan-Meier survival estimate, with subjects censored at the
    time of an onset still counted as at risk.
    """
    keys = ["outcome", group_col]
    # Subjects followed for over a year are at risk throughout it, so their durations need no sorting.
    counts_df = follow_up_df.groupBy(
        *keys, *exprs(f"least(seconds, {YEAR_SECONDS + 1}) AS ended")
    ).agg(
        *exprs("count(*) AS n", "count_if(onset) AS onsets", "sum(seconds) AS seconds")
    )
    hazard = f"if(ended <= {YEAR_SECONDS}, onsets / (total_n - running_n + n), 0)"
    rates_df = (
        running_totals(counts_df, keys, "ended", ["n"])
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(onsets) AS onsets",
                f"double(sum(seconds)) / {YEAR_SECONDS} AS person_years",
                f"if(max({hazard}) = 1, 1, 0 - expm1(sum(log1p(-{hazard})))) AS one_year_risk",
            )
        )
        .selectExpr("*", "100 * onsets / person_years AS rate_per_100")
    )
    reference_rate = f"max(if({group_col} = {text(reference)}, rate_per_100, NULL)) {over(['outcome'])}"
    report_df = rates_df.selectExpr(
        "* EXCEPT (one_year_risk)",
        f"try_divide(rate_per_100, {reference_rate}) AS rate_ratio",
        "one_year_risk",
    )
    return sort_report(report_df, *keys)

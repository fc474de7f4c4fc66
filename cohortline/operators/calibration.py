"""Calibration metrics and isotonic recalibration for predicted risks.

Inputs have one row per evaluated observation, with a 0/1 label and a non-null score.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.expressions import exprs, over, over_cumulative
from cohortline.operators.ordered import running_totals
from cohortline.operators.quantiles import cuts_reached

_STEP_COLUMNS = ["min_score", "max_score", "n", "cases"]


def _score_counts(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols, score).agg(
        *exprs("count(*) AS n", f"count_if({label} = 1) AS cases")
    )


def calibration_by_quantile(
    df: DataFrame,
    label: str,
    score: str,
    group_cols: Sequence[str],
    n_buckets: int = 10,
) -> DataFrame:
    """Compute predicted risk, observed rate and Brier score per group and exact quantile bucket.

    Duplicate cut points are merged, and tied scores share a bucket. ``case_capture`` is the
    fraction of the group's cases in this bucket or a higher one.
    """
    ranked_df = running_totals(
        _score_counts(df, label, score, group_cols), group_cols, score, ["n"]
    )
    return (
        ranked_df.groupBy(
            *group_cols,
            expr(f"{cuts_reached('running_n', 'total_n', n_buckets)} AS _cuts"),
        )
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(cases) AS cases",
                f"sum(n * {score}) AS _predicted",
                f"sum(cases * pow(1 - {score}, 2) + (n - cases) * pow({score}, 2)) AS _error",
            )
        )
        .selectExpr(
            *group_cols,
            f"int(sum(int(_cuts > 0)) {over_cumulative(group_cols, ['_cuts'])}) AS bucket",
            "n",
            "cases",
            "_predicted / n AS mean_score",
            "cases / n AS observed_rate",
            "_error / n AS brier",
            f"""try_divide(sum(cases) {over_cumulative(group_cols, ['_cuts DESC'])},
                           sum(cases) {over(group_cols)}) AS case_capture""",
        )
    )


def fit_isotonic_steps(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str]
) -> DataFrame:
    """Fit a least-squares isotonic regression of observed rate on score for each group.

    The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so each task
    pools its own score range first. The remaining steps have strictly increasing rates, which
    limits them to about n^(2/3) for n observations; in practice a range leaves a few dozen. Only
    these steps are shuffled for the final merge.
    """
    partitioned_df = (
        _score_counts(df, label, score, group_cols)
        .repartitionByRange(*group_cols, score)
        .sortWithinPartitions(*group_cols, score)
        .selectExpr(
            *group_cols, f"{score} AS min_score", f"{score} AS max_score", "n", "cases"
        )
    )

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            pooled = _pool_adjacent_violators(
                table if pooled is None else pa.concat_tables([pooled, table])
            )
        if pooled is not None:
            yield from pooled.to_batches()

    def pool_group(steps: pa.Table) -> pa.Table:
        return _pool_adjacent_violators(steps.sort_by("min_score"))

    return (
        partitioned_df.mapInArrow(pool_partition, partitioned_df.schema)
        .groupBy(*group_cols)
        .applyInArrow(pool_group, partitioned_df.schema)
        .selectExpr(
            *group_cols,
            f"row_number() {over(group_cols, ['min_score'])} AS step",
            *_STEP_COLUMNS,
            "cases / n AS calibrated_prob",
        )
    )


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps in each group until rates strictly increase. Expects sorted input."""
    is_group_edge = np.zeros(len(steps) + 1, bool)
    is_group_edge[[0, -1]] = True
    for column in steps.drop_columns(_STEP_COLUMNS).columns:
        codes = column.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        is_group_edge[1:-1] |= codes[1:] != codes[:-1]
    n, cases = (
        np.append(0, np.cumsum(steps[name].to_numpy())) for name in ("n", "cases")
    )
    edges = _pool_sequential(
        _pool_vectorized(n, cases, is_group_edge), n, cases, is_group_edge
    )
    leading_cols = steps.drop_columns(_STEP_COLUMNS[1:]).take(edges[:-1]).columns
    merged_cols = [
        steps["max_score"].take(edges[1:] - 1),
        np.diff(n[edges]),
        np.diff(cases[edges]),
    ]
    return pa.table([*leading_cols, *merged_cols], schema=steps.schema)


def _pool_vectorized(
    n: np.ndarray, cases: np.ndarray, is_group_edge: np.ndarray
) -> np.ndarray:
    """Merge all runs of non-increasing rates in vectorized passes and return the remaining edges.

    ``n`` and ``cases`` are cumulative sums at each step edge. A pass roughly halves the number of
    steps; iteration stops once a pass removes less than 10% of the edges. Rates are compared
    exactly by integer cross-multiplication.
    """
    edges = np.arange(len(n))
    while True:
        sizes = np.diff(n[edges])
        positives = np.diff(cases[edges])
        if sizes.max(initial=0) >= 2**31:
            sizes = sizes.astype(object)
            positives = positives.astype(object)
        keep_mask = is_group_edge[edges]
        keep_mask[1:-1] |= positives[:-1] * sizes[1:] < positives[1:] * sizes[:-1]
        edges = edges[keep_mask]
        if len(edges) > 0.9 * len(keep_mask):
            return edges


def _pool_sequential(
    edges: np.ndarray, n: np.ndarray, cases: np.ndarray, is_group_edge: np.ndarray
) -> np.ndarray:
    """Merge steps one at a time to handle cascades where each merge exposes the next violation."""
    stack: list[tuple[int, int, int]] = []
    for edge, cum_n, cum_cases in zip(
        edges.tolist(), n[edges].tolist(), cases[edges].tolist()
    ):
        while stack and not is_group_edge[stack[-1][0]]:
            (_, n_0, cases_0), (_, n_1, cases_1) = stack[-2:]
            if (cases_1 - cases_0) * (cum_n - n_1) < (cum_cases - cases_1) * (
                n_1 - n_0
            ):
                break
            stack.pop()
        stack.append((edge, cum_n, cum_cases))
    return np.array([edge for edge, _, _ in stack])


def reclassification(
    df: DataFrame, key: str, scorer: str, tier: str, label: str
) -> DataFrame:
    """Cross-tabulate the tiers that each pair of scorers assigns to their shared keys.

    ``df`` has one row per key and scorer. Keys are first aggregated by their full tier pattern,
    which has one entry per scorer. Scorer pairs are generated only for the distinct patterns, so
    the cost of pairing does not grow with the number of keys.
    """
    pattern_expr = f"sort_array(collect_list(struct({scorer} AS scorer, {tier} AS tier))) AS pattern"
    patterns_df = (
        df.groupBy(key, label)
        .agg(expr(pattern_expr))
        .filter("size(pattern) > 1")
        .groupBy("pattern")
        .agg(*exprs("count(*) AS n", f"count_if({label} = 1) AS cases"))
    )
    pair_cols = [f"{scorer}_a", f"{scorer}_b"]
    return (
        patterns_df.selectExpr("*", "posexplode(pattern) AS (place, a)")
        .selectExpr(
            "n", "cases", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
        )
        .groupBy(
            *exprs(f"a.scorer AS {pair_cols[0]}", f"b.scorer AS {pair_cols[1]}"),
            *exprs("a.tier AS tier_a", "b.tier AS tier_b"),
        )
        .agg(*exprs("sum(n) AS n", "sum(cases) AS cases"))
        .selectExpr("*", f"n / sum(n) {over(pair_cols)} AS pair_share")
    )

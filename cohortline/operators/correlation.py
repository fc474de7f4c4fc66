"""Correlation matrix computed from pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.functions.expressions import (
    double_array,
    exprs,
    over,
    element_at_index,
    text,
)
from cohortline.operators.blocks import iter_matrices
from cohortline.sources.tables import append_null_row

_MOMENTS = ["n", "mean_a", "mean_b", "squares_a", "squares_b", "products"]

_CANCELLATION_THRESHOLD = 1e-4
"""Recompute a pair separately if centering leaves less than this fraction of its sum of squares."""


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``n`` for each ``column_a`` and later ``column_b``.

    The coefficient is null if either column is constant on the pair's rows. Hundreds of ``corr``
    aggregates are too wide for code generation, so each task instead computes the moments of all
    pairs with a few matrix products, and Spark merges one row per pair and task.
    """
    idx_a, idx_b = np.triu_indices(len(columns), 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(_MOMENTS), len(idx_a)))
        for values in iter_matrices(batches):
            moments = _merge_moments(moments, _batch_moments(values, idx_a, idx_b))
        yield pa.record_batch([idx_a, idx_b, *moments], ["a", "b", *_MOMENTS])

    values_df = append_null_row(df.selectExpr(*columns)).selectExpr(
        f"{double_array(columns)} AS values"
    )
    partials_df = values_df.mapInArrow(
        compute_partition_moments,
        "a bigint, b bigint, " + ", ".join(f"{name} double" for name in _MOMENTS),
    )
    # Subtract the largest partition's mean so that a constant column gives exactly zero.
    shifted_df = partials_df.selectExpr(
        "*",
        *(
            f"mean_{s} - max_by(mean_{s}, n) {over(['a', 'b'])} AS shift_{s}"
            for s in "ab"
        ),
    )

    def pooled_moment_expr(moment_col: str, x: str, y: str) -> str:
        correction = f"try_divide(sum(n * shift_{x}) * sum(n * shift_{y}), sum(n))"
        return f"sum({moment_col} + n * shift_{x} * shift_{y}) - {correction} AS {moment_col}"

    names = [text(column) for column in columns]
    return (
        shifted_df.groupBy("a", "b")
        .agg(
            *exprs(
                "bigint(sum(n)) AS n",
                pooled_moment_expr("squares_a", "a", "a"),
                pooled_moment_expr("squares_b", "b", "b"),
                pooled_moment_expr("products", "a", "b"),
            )
        )
        .selectExpr(
            f"{element_at_index(names, 'a')} AS column_a",
            f"{element_at_index(names, 'b')} AS column_b",
            "n",
            "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS correlation",
        )
    )


def _batch_moments(
    values: np.ndarray, idx_a: np.ndarray, idx_b: np.ndarray
) -> np.ndarray:
    """Compute each pair's moments from an (n_columns, n_rows) matrix with NaN for missing values.

    Entry (i, j) of each matrix product sums column i over the rows where column j is also present.
    """
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    origin = np.nan_to_num(
        values[np.arange(len(values)), is_finite.argmax(axis=1)], posinf=0, neginf=0
    )
    centered = np.where(is_finite, values - origin[:, None], 0.0)

    n = mask @ mask.T
    sums = centered @ mask.T
    raw_sum_sq = (centered * centered) @ mask.T
    shifts = sums / np.maximum(n, 1)
    sum_sq = raw_sum_sq - sums * shifts
    cross_products = centered @ centered.T - sums * shifts.T
    means = origin[:, None] + shifts
    moments = np.array([n, means, means.T, sum_sq, sum_sq.T, cross_products])[
        :, idx_a, idx_b
    ]

    is_imprecise = sum_sq < _CANCELLATION_THRESHOLD * raw_sum_sq
    for pair in np.flatnonzero((is_imprecise | is_imprecise.T)[idx_a, idx_b]):
        col_indices = [idx_a[pair], idx_b[pair]]
        moments[:, pair] = _pair_moments(
            values[col_indices][:, is_finite[col_indices].all(axis=0)]
        )
    return moments


def _pair_moments(pair: np.ndarray) -> list[float]:
    means = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
    a, b = pair - means[:, None]
    return [len(a), *means, a @ a, b @ b, a @ b]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows using the Chan-Golub-LeVeque parallel algorithm."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    a, b = deltas = right[1:3] - left[1:3]
    correction = left[0] * right_weight * np.array([a * a, b * b, a * b])
    return np.vstack(
        [n, left[1:3] + right_weight * deltas, left[3:] + right[3:] + correction]
    )

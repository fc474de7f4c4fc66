"""Approximate percentiles for many columns over a few large groups.

``percentile_approx`` merges the sketches of all tasks in a single task per group, which takes
longer than the scan once there are thousands of tasks. Here each task downsamples its sorted values
to weighted points, which are then ranked across the cluster.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.functions.expressions import (
    double,
    double_array,
    exprs,
    element_at_index,
    text,
)
from cohortline.operators.blocks import iter_matrices
from cohortline.operators.ordered import running_totals

SKETCH_POINTS = 4000
"""Sketch size. Each downsampling step adds a rank error of at most ``n / SKETCH_POINTS``."""

_ROWS_PER_SORT = 100_000


def percentiles(
    df: DataFrame,
    columns: Sequence[str],
    group_expr: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n``, ``min_value``, the named percentiles and ``max_value``.

    The result has one row per ``group`` and ``measure``. ``group_expr`` is a SQL expression that
    gives a zero-based group index or null. Counts, minima and maxima are exact. Each percentile is
    an observed value of the group, with a rank error of at most ``2 * n / SKETCH_POINTS``.
    """
    packed = df.selectExpr(
        f"{double_array([f'coalesce({group_expr}, -1)', *columns])} AS values"
    )
    points = packed.mapInArrow(
        _sketch_partition, "group bigint, place bigint, value double, n bigint"
    )
    value_counts = points.groupBy("group", "place", "value").agg(expr("sum(n) AS n"))
    aggs = (
        f"min(if(running_n >= {double(quantile)} * total_n, value, NULL)) AS {name}"
        for name, quantile in quantiles.items()
    )
    return (
        running_totals(value_counts, ["group", "place"], "value", ["n"])
        .groupBy("group", "place")
        .agg(
            *exprs(
                "sum(n) AS n",
                "min(value) AS min_value",
                *aggs,
                "max(value) AS max_value",
            )
        )
        .selectExpr(
            "nullif(group, -1) AS group",
            f"{element_at_index(map(text, columns), 'place')} AS measure",
            "* EXCEPT (group, place)",
        )
    )


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    sketches = defaultdict(list)

    def flush_buffer(group: int) -> None:
        for col_idx, column in enumerate(np.hstack(buffers.pop(group))):
            if len(valid := column[~np.isnan(column)]):
                sketches[group, col_idx].append(
                    _downsample_by_rank(np.sort(valid), np.arange(1, len(valid) + 1))
                )

    for matrix in iter_matrices(batches):
        for group in np.unique(matrix[0]).astype(int):
            buffers[group].append(matrix[1:].compress(matrix[0] == group, axis=1))
            if sum(block.shape[1] for block in buffers[group]) >= _ROWS_PER_SORT:
                flush_buffer(group)
    for group in list(buffers):
        flush_buffer(group)

    for (group, col_idx), partial_sketches in sketches.items():
        values, weights = map(np.concatenate, zip(*partial_sketches))
        order = values.argsort(kind="stable")
        values, weights = _downsample_by_rank(values[order], weights[order].cumsum())
        keys = [np.full(len(values), group), np.full(len(values), col_idx)]
        yield pa.record_batch(
            [*keys, values, weights], ["group", "place", "value", "n"]
        )


def _downsample_by_rank(
    values: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sorted values at evenly spaced ranks, including the minimum and maximum.

    Each sample is returned with a weight: the number of rows since the previous sample.
    """
    samples = np.unique(
        values[ranks.searchsorted(np.linspace(0, ranks[-1], SKETCH_POINTS + 1))]
    )
    return samples, np.diff(
        ranks[values.searchsorted(samples, side="right") - 1], prepend=0
    )

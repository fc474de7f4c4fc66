"""Conversion of numeric rows to NumPy matrices on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.functions.expressions import double_array, exprs
from cohortline.operators.features import Moments


def iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each batch of a ``double_array`` column as a matrix of shape (n_values, n_rows).

    Nulls become NaN. A single array column converts to Arrow about twice as fast as the same values
    in separate columns.
    """
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            yield np.ascontiguousarray(values.reshape(batch.num_rows, -1).T)


def pack_blocks(df: DataFrame, part_expr: str, columns: Sequence[str]) -> DataFrame:
    """Pack complete rows into binary blocks, one per integer ``part`` ID and Arrow batch.

    Once cached, blocks can be reread at the cost of a memory copy.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in iter_matrices(batches):
            for part_id in np.unique(matrix[0]):
                block = matrix[1:].compress(matrix[0] == part_id, axis=1)
                mean = block[:, 0] + (block - block[:, :1]).mean(axis=1)
                sum_sq = np.square(block - mean[:, None]).sum(axis=1)
                stats = {
                    "part": int(part_id),
                    "n": block.shape[1],
                    "mean": mean,
                    "squares": sum_sq,
                }
                yield pa.RecordBatch.from_pylist([stats | {"block": block.tobytes()}])

    schema = (
        "part bigint, n bigint, mean array<double>, squares array<double>, block binary"
    )
    return df.selectExpr(f"{double_array([part_expr, *columns])} AS values").mapInArrow(
        pack_batches, schema
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the part ID and deserialized matrix of each block."""
    for batch in batches:
        for part_id, n, block in zip(batch["part"], batch["n"], batch["block"]):
            yield part_id.as_py(), np.frombuffer(block.as_buffer()).reshape(
                -1, n.as_py()
            )


def moments_by_part(blocks_df: DataFrame) -> dict[int, Moments]:
    """Collect the moments of the packed columns per part. Assumes a small number of parts."""
    # Clamping to the range of the block means keeps a constant column exactly constant.
    between_sum_sq = "sum(n * col * col) - pow(sum(n * col), 2) / sum(n)"
    between_sum_sq = (
        f"least(greatest({between_sum_sq}, 0), sum(n) * pow(max(col) - min(col), 2))"
    )
    moments_df = (
        blocks_df.selectExpr("part", "n", "squares", "posexplode(mean)")
        .groupBy("part", "pos")
        .agg(
            *exprs(
                "sum(n) AS n",
                "least(greatest(sum(n * col) / sum(n), min(col)), max(col)) AS mean",
                f"sum(squares[pos]) + {between_sum_sq} AS squares",
            )
        )
    )
    part_moments = {}
    for part_id, rows in groupby(sorted(moments_df.collect()), key=itemgetter(0)):
        _, _, counts, means, sum_sq = zip(*rows)
        part_moments[part_id] = Moments(counts[0], np.array(means), np.array(sum_sq))
    return part_moments

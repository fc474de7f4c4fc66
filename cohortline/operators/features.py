"""Feature preparation: drop incomplete rows, fit scaling statistics and apply them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortline.functions.expressions import (
    all_of,
    double,
    double_array,
    exprs,
    codegen_barrier,
)


def is_complete(features: Iterable[str]) -> str:
    """Return a SQL predicate that is true when no feature is null."""
    return all_of(f"{name} IS NOT NULL" for name in features)


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any feature."""
    return codegen_barrier(df, keep=is_complete(features))


def select_complete_rows(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Drop incomplete rows and select ``keep_cols``, then the features in order as doubles."""
    cast_exprs = (f"double({name}) AS {name}" for name in features)
    return drop_incomplete(df, features).selectExpr(*keep_cols, *cast_exprs)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means and sums of squared deviations from those means."""

    n: int
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def pooled(cls, parts: Iterable["Moments"], num_columns: int) -> "Moments":
        """Combine the moments of several sets of rows. Constant columns stay exactly constant."""
        acc = cls(0, np.zeros(num_columns), np.zeros(num_columns))
        for part in parts:
            n, delta = acc.n + part.n, part.mean - acc.mean
            ss_between = delta * delta * (acc.n * part.n / n)
            acc = cls(
                n,
                acc.mean + delta * (part.n / n),
                acc.squares + part.squares + ss_between,
            )
        return acc

    @property
    def scale(self) -> np.ndarray:
        """The reciprocal of the sample standard deviation, or 0 for a constant column."""
        sd = np.sqrt(self.squares / max(self.n - 1, 1))
        return np.divide(1, sd, out=np.zeros_like(sd), where=sd > 0)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of columns that contain no nulls.

    Merging partial aggregates introduces floating-point error, so constant columns are detected by
    ``min = max`` and given an exact mean and zero variance.
    """
    mean_expr = "if(min(col) = max(col), min(col), avg(col))"
    variance_expr = "if(min(col) = max(col), 0, var_pop(col))"
    column_stats = (
        df.selectExpr(f"posexplode({double_array(columns)})")
        .groupBy("pos")
        .agg(*exprs("count(*)", mean_expr, variance_expr))
        .collect()
    )
    if not column_stats:
        return Moments.pooled([], len(columns))
    _, counts, means, variances = zip(*sorted(column_stats))
    return Moments(counts[0], np.array(means), counts[0] * np.array(variances))


def standardize(df: DataFrame, features: Sequence[str], moments: Moments) -> DataFrame:
    """Centre and scale the features, placing them after the other columns. Constants become 0."""
    scaled_exprs = (
        f"({name} - {double(mean)}) * {double(scale)} + 0D AS {name}"
        for name, mean, scale in zip(features, moments.mean, moments.scale, strict=True)
    )
    return df.selectExpr(
        *(name for name in df.columns if name not in features), *scaled_exprs
    )

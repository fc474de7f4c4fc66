"""Skew-resistant window operations for groups of any size.

A plain window sends a whole group to one task, and a single scorer, site or subject can account for
a third of a table. These operators range-partition the rows into *slices* of roughly equal size,
regardless of group boundaries. Windows run within each slice, and one summary row per slice carries
state over to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, struct

from cohortline.functions.expressions import exprs, over, over_cumulative, with_exprs
from cohortline.sources.workspace import stored

SLICE_COLUMN = "_slice"


def with_range_slice(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the non-decreasing partition ID as ``SLICE_COLUMN``.

    Spark resamples the range boundaries for every shuffle. Materialise the result before reading it
    twice, or the two reads may see different slices.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID ahead of a per-slice window.

    The window's own hash partitioning would put several slices in the same task.
    """
    num_partitions = int(
        sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sliced_df.repartitionById(num_partitions, SLICE_COLUMN)


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: str, weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<weight>`` and the group sum ``total_<weight>``.

    ``order_by`` must be unique and non-null within a group, as in a table of value counts.
    """
    sliced_df = stored(with_range_slice(df, [*by, order_by]))
    partition_cols = [*by, SLICE_COLUMN]
    # Seed each slice with an offset row holding the sum of all earlier slices. Its sort key is
    # null, so it sorts first.
    offset_rows = (
        sliced_df.groupBy(*partition_cols)
        .agg(*exprs(*(f"sum({w}) AS {w}" for w in weights)))
        .selectExpr(
            *partition_cols,
            *(
                f"sum({w}) {over_cumulative(by, [SLICE_COLUMN])} - {w} AS {w}"
                for w in weights
            ),
            *(f"sum({w}) {over(by)} AS total_{w}" for w in weights),
        )
    )
    window = over_cumulative(partition_cols, [order_by])
    return (
        repartition_by_slice(
            sliced_df.unionByName(offset_rows, allowMissingColumns=True)
        )
        .selectExpr(
            *df.columns,
            *(f"sum({w}) {window} AS running_{w}" for w in weights),
            *(f"first(total_{w}) {window} AS total_{w}" for w in weights),
        )
        .filter(f"{order_by} IS NOT NULL")
    )


def with_previous_row(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group, or null for the first row.

    ``order_by`` must be unique within a group.
    """
    sort_cols = [*by, *order_by]
    row_struct = f"struct({', '.join([*sort_cols, *(c for c in df.columns if c not in sort_cols)])})"
    sliced_df = stored(with_range_slice(df, sort_cols))
    # Copy the last row of each slice into the next so that lag() works across slice boundaries.
    boundary_rows = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(expr(f"max({row_struct}) AS _last"))
        .selectExpr(
            "_last",
            f"lead({SLICE_COLUMN}) {over([], [SLICE_COLUMN])} AS {SLICE_COLUMN}",
        )
        .filter(f"{SLICE_COLUMN} IS NOT NULL")
        .selectExpr("_last.*", SLICE_COLUMN, "true AS _borrowed")
    )
    same_group = " AND ".join(f"previous.{key} <=> {key}" for key in by) or "true"
    return (
        repartition_by_slice(
            sliced_df.unionByName(boundary_rows, allowMissingColumns=True)
        )
        .selectExpr(
            "*", f"lag({row_struct}) {over([SLICE_COLUMN], sort_cols)} AS previous"
        )
        .filter("_borrowed IS NULL")
        .selectExpr(*df.columns, f"if({same_group}, previous, NULL) AS previous")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank``.

    Spark applies the rank limit in every task before the shuffle, so even a skewed group shuffles
    at most ``n`` rows per task.
    """
    return with_exprs(df, {"rank": f"row_number() {over(by, order_by)}"}).filter(
        f"rank <= {n}"
    )


def latest(df: DataFrame, by: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row of each group by ``version_cols``, treating null as the oldest."""
    return top_n_per_group(
        df, by, [f"{column} DESC" for column in version_cols], 1
    ).drop("rank")


def top_n_with_count(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int, count_col: str
) -> DataFrame:
    """Return ``top_n_per_group`` with each group's total row count in ``count_col``."""
    counts = df.groupBy(struct(*by).alias("_group")).agg(
        expr(f"count(*) AS {count_col}")
    )
    top_rows = top_n_per_group(df, by, order_by, n).withColumn("_group", struct(*by))
    # Struct comparison treats null fields as equal, which makes the join null-safe.
    return top_rows.join(counts, "_group").drop("_group")

"""Fit one small logistic regression per group, even when group sizes are heavily skewed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from cohortline.functions.expressions import exprs
from cohortline.functions.numeric import is_binary
from cohortline.operators.blocks import pack_blocks
from cohortline.operators.classifiers import Logistic
from cohortline.operators.features import (
    select_complete_rows,
    compute_moments,
    standardize,
)
from cohortline.operators.shared_fits import (
    NewtonFit,
    design_and_labels,
    fit_in_shared_passes,
    loss_sums,
    max_shared_fits,
)
from cohortline.sources.tables import schema_to_ddl, create_local_df
from cohortline.sources.workspace import persisted

ROWS_PER_TASK = 250_000


def fit_by_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    settings: Logistic,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a model per group and return ``n``, ``cases``, ``intercept`` and ``coef_<feature>``.

    Null keys form their own group. Features are standardised across all groups so that coefficients
    are comparable. Coefficients are null for a group with only one class.

    Groups of up to ``rows_per_task`` rows are each fitted in a single task. Larger groups stay
    distributed and are fitted together in shared passes. Both paths converge to the same minimum.
    """
    labelled = df.filter(is_binary(label))
    train_df = select_complete_rows(
        labelled, features, [group_col, f"double({label}) AS _label"]
    )
    moments = compute_moments(train_df, features)
    scaled = standardize(train_df, features, moments)
    terms = ["intercept", *(f"coef_{name}" for name in features)]
    group_type = dict(df.dtypes)[group_col]
    base_fields = {group_col: group_type, "n": "bigint", "cases": "bigint"}
    schema = schema_to_ddl(base_fields | dict.fromkeys(terms, "double"))

    # At most n / row_limit groups can exceed the limit, which bounds the collect and the broadcast.
    row_limit = max(rows_per_task, moments.n // max_shared_fits(len(terms)))
    sizes = scaled.groupBy(group_col).agg(
        *exprs("count(*) AS n", "count_if(_label = 1) AS cases")
    )
    large_groups = (
        sizes.filter(f"n > {row_limit}").collect() if moments.n > row_limit else []
    )
    if not large_groups:
        return _fit_in_tasks(scaled, group_col, terms, settings, schema)

    spark = df.sparkSession
    group_parts = [
        (row[group_col], part_id) for part_id, row in enumerate(large_groups)
    ]
    lookup_df = broadcast(
        create_local_df(spark, group_parts, f"_group {group_type}, _part int")
    )
    same_group = expr(f"{group_col} <=> _group")
    large_df = scaled.join(lookup_df, same_group).sortWithinPartitions("_part")
    blocks = pack_blocks(large_df, "_part", ["_label", *features])
    large_fits = create_local_df(
        spark, _fit_across_tasks(blocks, large_groups, len(terms), settings), schema
    )
    small_df = scaled.join(lookup_df, same_group, "left_anti")
    return _fit_in_tasks(small_df, group_col, terms, settings, schema).unionByName(
        large_fits
    )


def _fit_in_tasks(
    df: DataFrame, group_col: str, terms: Sequence[str], settings: Logistic, schema: str
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        matrix = np.array([column.to_numpy() for column in table.columns[1:]])
        design, labels = design_and_labels(matrix, np.zeros(len(terms)))
        n, cases = len(labels), int(labels.sum())
        coefs = [None] * len(terms)
        if 0 < cases < n:
            fit = NewtonFit(settings, np.eye(len(terms)))
            while not fit.done:
                fit.advance(loss_sums(design, labels, fit.weights))
            coefs = fit.coefficients
        estimates = {
            term: pa.array([value], pa.float64()) for term, value in zip(terms, coefs)
        }
        return pa.table(
            {group_col: table[group_col][:1], "n": [n], "cases": [cases], **estimates}
        )

    return df.groupBy(group_col).applyInArrow(fit_group, schema)


def _fit_across_tasks(
    blocks: DataFrame, groups: Sequence[Row], num_terms: int, settings: Logistic
) -> list[tuple]:
    fits = {
        part_id: NewtonFit(settings, np.eye(num_terms), [part_id])
        for part_id, (_, n, cases) in enumerate(groups)
        if 0 < cases < n
    }
    with persisted(blocks):
        fit_in_shared_passes(blocks, np.zeros(num_terms), list(fits.values()))
    return [
        (
            *group,
            *(fits[part_id].coefficients if part_id in fits else [None] * num_terms),
        )
        for part_id, group in enumerate(groups)
    ]

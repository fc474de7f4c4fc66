"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortline.operators.skew import salted_lookup, with_group_min
from cohortline.sources.workspace import new_scratch_path, scratch_scope, stored


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``/``right`` pair using union-find within one task.

    Returns each node's root, the smallest node in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        unmerged = left != right
        if not unmerged.any():
            return roots
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` is an undirected edge list with the same two columns. The edge count never increases,
    the number of iterations is logarithmic in component size, and high-degree nodes are spread
    across all tasks to avoid skew.
    """
    spark = edges.sparkSession
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = stored(oriented.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        scratch_path = new_scratch_path(spark)
        with scratch_scope(spark):
            edges = stored(_small_star(stored(_large_star(edges))), scratch_path)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    joined = salted_lookup(edges, min_neighbours, ["root"], "node")
    return joined.selectExpr("node", "coalesce(lower, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_min(edges, "node", "root")
    return with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    flagged = endpoints.groupBy("end").agg(
        expr("any(is_upper) AND count(*) > 1 AS is_tangled")
    )
    return flagged.filter("is_tangled").count() == 0

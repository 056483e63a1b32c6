"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains shrink geometrically, and the number of edges never grows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to `root`, its component's smallest node.

    Roots themselves have no row. `materialize` truncates the lineage after each iteration.
    """
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_exprs(lowest="min(other)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_exprs(links="count(*)", is_upper="bool_or(is_upper)")
    )
    return degrees.filter("is_upper AND links > 1").isEmpty()

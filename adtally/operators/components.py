"""Find connected components using alternating large-star and small-star contractions.

Implements the method of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Long chains shrink geometrically, and a node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.skew import lookup
from adtally.sources.scratch import drop_materialized, materialize


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``: the smallest neighbour with a lower id than the edge's ``endpoint``, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "least")
    return lookup(edges, min_neighbours, [endpoint])


def _contract(edges: DataFrame) -> DataFrame:
    large_star = _with_min_neighbour(edges, "low").selectExpr(
        "high", "nvl(least, low) AS low"
    )
    return (
        _with_min_neighbour(large_star, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points AND n > 1").isEmpty()


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own.
    """
    ordered = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_contract(edges), "edges")
        drop_materialized(previous_edges)
    return edges.toDF("node", "root")

"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the number of edges never grows. A node's adjacency list is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import salted_join
from shoptrail.session import IterationCheckpoints


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = salted_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    checkpoints = IterationCheckpoints(edge_list.sparkSession)
    edges = checkpoints.advance(
        edge_list.select(*endpoints).filter("high <> low").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoints.advance(
            _small_star(checkpoints.advance(_large_star(edges)))
        )
    return edges.selectExpr("high AS node", "low AS root")

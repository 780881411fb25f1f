"""Connected components by alternating star contractions (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter,
and the edge count never increases. Each node's smallest neighbour is found by aggregation, so
high-degree nodes do not bottleneck on a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from forecourt.operators.joins import attach
from forecourt.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of non-null node IDs. Direction and duplicates are ignored.
    """
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("lower")
    )
    oriented = materialize(oriented.where("node <> lower").distinct())
    while not _is_star_forest(oriented):
        oriented = materialize(_small_star(_large_star(oriented)))
    return oriented.withColumnRenamed("lower", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "lower")
    rewired = attach(edges, min_neighbours, ["lower"]).selectExpr(
        "node", "coalesce(smallest, lower) AS lower"
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the smallest of them."""
    joined = attach(edges, _smallest_neighbours(edges), ["node"])
    rewired = joined.selectExpr(
        "IF(lower = smallest, node, lower) AS node", "smallest AS lower"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (one edge, outgoing) or a root (only incoming edges)."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, outgoing)"
    )
    not_converged = bool_or("outgoing") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )

"""Approximate k-nearest-neighbour search over sparse vectors, with a guaranteed error bound.

A k-d tree, built as one DataFrame per level, partitions the points into cells of equal count. Each
point first searches its own cell to get a search radius. It then descends the tree with equi-joins,
pruning nodes whose bounding box is outside that radius, and searches the remaining leaf cells.

Bounding boxes use projected coordinates (the ``place`` column): a point's values on the
highest-variance axes, plus the norm of the remaining components. Projected distance is a lower
bound on true distance. The less variance these axes capture, the more cells are searched, but no
neighbour is missed.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_filter,
    map_values,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from forecourt.operators.joins import attach
from forecourt.operators.ordering import running_count, with_window_aggregates
from forecourt.storage.scratch import materialize, materialize_observed, workspace

_NUM_AXES = 15
_BRANCHING_FACTOR = 4


def nearest_neighbours(
    points: DataFrame, k: int, slack: float = 1.1, cell_size: int = 1000
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` by its map-typed ``vector``.

    Each result has a ``peer``, its Euclidean ``distance`` and its ``place``, a 1-based rank by
    distance and then peer. The distance is at most ``slack`` times the true distance at that rank,
    so a slack of 1 gives an exact search. A task compares about ``cell_size`` points with at most
    as many others at a time.
    """
    if slack < 1 or k < 1 or cell_size < _BRANCHING_FACTOR * (k + 1):
        raise ValueError(
            "the slack must be 1 or more, and a quarter of a cell hold all neighbours"
        )
    with workspace(points.sparkSession) as persist_result:
        points, metrics = materialize_observed(points, count=F.count("*"))
        depth = next(
            n for n in count() if metrics["count"] <= cell_size * _BRANCHING_FACTOR**n
        )
        points = materialize(
            _with_coordinates(points).withColumn("cell", lit(0).cast("long"))
        )
        for _ in range(depth):
            points = materialize(_split_cells(points))

        local_matches = materialize(_search_cells(points, points, k, cell_size))
        radii = local_matches.groupBy("id").agg(
            (F.max("distance") / slack).alias("radius")
        )
        candidate_cells = materialize(
            _find_candidate_cells(points.join(radii, "id"), points, depth)
        )
        queries = candidate_cells.join(points.drop("cell"), "id")
        matches = local_matches.union(_search_cells(queries, points, k, cell_size))
        rank = row_number().over(Window.partitionBy("id").orderBy("distance", "peer"))
        ranked = matches.select("id", rank.alias("place"), "peer", "distance")
        return persist_result(ranked.where(col("place") <= k))


def _with_coordinates(points: DataFrame) -> DataFrame:
    value = col("value")
    num_points = points.agg(F.count("*")).scalar()
    moments = F.sum(value).alias("sum"), F.sum(value * value).alias("squares")
    axis_stats = points.select(explode("vector")).groupBy("key").agg(*moments)
    top_axes = axis_stats.orderBy(
        col("sum") ** 2 / num_points - col("squares"), "key"
    ).limit(_NUM_AXES)
    axes = [row.key for row in top_axes.collect()]

    residual = map_values(map_filter("vector", lambda axis, _: ~axis.isin(axes)))
    residual_norm = sqrt(aggregate(residual, lit(0.0), lambda acc, x: acc + x * x))
    coordinates = [coalesce(col("vector")[axis], lit(0.0)) for axis in axes]
    return points.withColumn("place", array(*coordinates, residual_norm))


def _split_cells(points: DataFrame) -> DataFrame:
    """Split each cell on its highest-variance axis, by rank so that duplicates split evenly too."""
    coordinates = points.select("cell", posexplode("place").alias("axis", "x"))
    variances = coordinates.groupBy("cell", "axis").agg(var_pop("x"), F.count("*"))
    cells = variances.toDF("cell", "axis", "spread", "size").groupBy("cell", "size")
    with_axis = attach(
        points, cells.agg(max_by("axis", "spread").alias("axis")), ["cell"]
    )
    with_axis = with_axis.withColumn("x", col("place")[col("axis")])
    ranked = with_window_aggregates(
        with_axis, ["cell"], ["x", "id"], rank=running_count()
    )
    child_cell = expr(
        f"cell * {_BRANCHING_FACTOR} + (rank - 1) * {_BRANCHING_FACTOR} div size"
    )
    return ranked.withColumn("cell", child_cell).select(points.columns)


def _find_candidate_cells(
    queries: DataFrame, points: DataFrame, depth: int
) -> DataFrame:
    """Pair each query ``id`` with every other ``cell`` whose bounding box is within its radius."""
    frontier = queries.withColumn("node", lit(0).cast("long"))
    children = sequence(
        col("node") * _BRANCHING_FACTOR, (col("node") + 1) * _BRANCHING_FACTOR - 1
    )
    extent = struct("axis", F.min("x").alias("low"), F.max("x").alias("high")).alias(
        "side"
    )
    axis_distances = expr(
        "zip_with(place, box, (x, side) -> greatest(side.low - x, x - side.high, 0))"
    )
    squared_distance = aggregate(axis_distances, lit(0.0), lambda acc, x: acc + x * x)
    for height in reversed(range(depth)):
        node = expr(f"cell div {_BRANCHING_FACTOR**height}").alias("node")
        coordinates = points.select(node, posexplode("place").alias("axis", "x"))
        extents = coordinates.groupBy("node", "axis").agg(extent)
        boxes = extents.groupBy("node").agg(
            sort_array(collect_list("side")).alias("box")
        )
        frontier = attach(
            frontier.withColumn("node", explode(children)), boxes, ["node"], "inner"
        )
        frontier = frontier.where(squared_distance < col("radius") ** 2).drop("box")
    return frontier.where("node <> cell").selectExpr("id", "node AS cell")


def _search_cells(
    queries: DataFrame, points: DataFrame, k: int, batch_size: int
) -> DataFrame:
    """Find each query's ``k`` nearest points in its target cell, batching the queries per cell."""

    def search_batch(batch: pa.Table, candidates: pa.Table) -> pa.Table:
        vectors = pa.concat_arrays(
            [*batch["vector"].chunks, *candidates["vector"].chunks]
        )
        axes, columns = np.unique(vectors.keys, return_inverse=True)
        dense = np.zeros((len(vectors), len(axes)))
        dense[np.repeat(np.arange(len(vectors)), np.diff(vectors.offsets)), columns] = (
            vectors.items
        )
        id_order = np.argsort(candidates["id"].to_numpy())
        ids = batch["id"].to_numpy()
        peers = candidates["id"].to_numpy()[id_order]
        query_vecs = dense[: len(ids)]
        peer_vecs = dense[len(ids) :][id_order]

        distance_scores = (peer_vecs * peer_vecs).sum(
            axis=1
        ) - 2 * query_vecs @ peer_vecs.T
        distance_scores[ids[:, None] == peers] = np.inf
        top_k = np.argsort(distance_scores, axis=1, kind="stable")[:, :k].T
        distances = np.concatenate(
            [np.linalg.norm(query_vecs - peer_vecs[idx], axis=1) for idx in top_k]
        )
        ids = np.tile(ids, len(top_k))
        peers = peers[top_k].reshape(-1)
        return pa.table({"id": ids, "peer": peers, "distance": distances}).filter(
            ids != peers
        )

    def group_by_batch(df: DataFrame, batch_expr: str) -> GroupedData:
        batched = attach(df, batch_counts, ["cell"], "inner").selectExpr(
            "cell", batch_expr, "id", "vector"
        )
        return batched.toDF(*batched.columns).groupBy("cell", "team")

    batch_counts = queries.groupBy("cell").agg(
        ceil(F.count("*") / batch_size).alias("teams")
    )
    query_groups = group_by_batch(queries, "pmod(xxhash64(id), teams) AS team")
    point_groups = group_by_batch(points, "explode(sequence(0, teams - 1)) AS team")
    return query_groups.cogroup(point_groups).applyInArrow(
        search_batch, "id long, peer long, distance double"
    )

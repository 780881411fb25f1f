"""Traversal of parent-child hierarchies of any depth, with cycle detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, count, lit

from forecourt.storage.scratch import materialize_observed

# Paths concatenated per pass. Pass n covers 16^n levels, so one is enough for a real catalogue.
_WALKS_PER_PASS = 16


def build_lineages(categories: DataFrame) -> DataFrame:
    """Return each ``category_id`` and ``parent_id`` with its ``lineage``.

    A lineage lists the category itself and then its existing ancestors, nearest first. It stops at
    a root, before a missing parent, or before a cycle would repeat a category.
    """
    paths = categories.selectExpr(
        "category_id",
        "parent_id",
        "array(category_id) AS lineage",
        "parent_id AS next_id",
    )
    while True:
        paths, metrics = materialize_observed(
            _extend_paths(paths), unfinished=count("next_id")
        )
        if not metrics["unfinished"]:
            return paths.drop("next_id")


def get_subtree(categories: DataFrame, root_id: int) -> DataFrame:
    """Return the root at ``depth`` 1 and each descendant once; empty if the root is missing."""
    depth = array_position("lineage", lit(root_id).cast("bigint")).cast("int")
    return (
        build_lineages(categories)
        .withColumn("depth", depth)
        .where("depth > 0")
        .drop("lineage")
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path by repeatedly self-joining the path that starts at its ``next_id``."""
    aliases = [f"w{index}" for index in range(_WALKS_PER_PASS)]
    lineages = ", ".join(f"coalesce({alias}.lineage, array())" for alias in aliases)
    joins = " ".join(
        f"LEFT JOIN {{walks}} {alias} ON {alias}.category_id = {previous}.next_id"
        for previous, alias in zip(aliases, aliases[1:])
    )
    return paths.sparkSession.sql(
        f"""
        SELECT category_id, parent_id, array_distinct(visited) AS lineage,
               IF(size(array_distinct(visited)) = size(visited), next_id, NULL) AS next_id
        FROM (
            SELECT w0.category_id, w0.parent_id, concat({lineages}) AS visited, {aliases[-1]}.next_id
            FROM {{walks}} w0 {joins}
        )
        """,
        walks=paths,
    )

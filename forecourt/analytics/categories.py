"""Product category hierarchy and sales rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from forecourt.functions.amounts import cents, from_cents, sum_or_zero
from forecourt.functions.flags import first_matching_label
from forecourt.operators.hierarchy import build_lineages, get_subtree
from forecourt.sales.lines import live_lines
from forecourt.session import size_tasks_for
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

PATH_SEPARATOR = " > "


def category_subtree(
    spark: SparkSession, source: Source, root_id: int | None = None
) -> DataFrame:
    """Return a category (fuels by default) at depth 1 and its descendants, without duplicates."""
    tables = open_tables(spark, source)
    return get_subtree(
        tables.categories, tables.codes.fuel_category_id if root_id is None else root_id
    )


def category_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's top-level ancestor, depth and name path, or nulls if it has none.

    ``verdict`` records where the parent chain ends: at a root (``rooted``), at a missing parent
    (``orphaned``), at the category itself (``in_cycle``), or in a cycle above it (``under_cycle``).
    """
    categories = open_tables(spark, source).categories
    ancestors = build_lineages(categories).select(
        col("category_id").alias("start_id"),
        posexplode("lineage").alias("step", "category_id"),
    )
    node = struct("step", "category_id", "parent_id", "category_name")
    paths = (
        ancestors.join(categories.fillna({"category_name": ""}), "category_id")
        .groupBy("start_id")
        .agg(sort_array(collect_list(node), asc=False).alias("walk"))
    )
    top_ancestor = col("walk")[0]
    path_status = first_matching_label(
        rooted=top_ancestor["parent_id"].isNull(),
        in_cycle=top_ancestor["parent_id"] == col("start_id"),
        under_cycle=array_contains("walk.category_id", top_ancestor["parent_id"]),
        otherwise="orphaned",
    )
    is_acyclic = col("verdict").isin("rooted", "orphaned")
    return paths.withColumn("verdict", path_status).select(
        col("start_id").alias("category_id"),
        "verdict",
        when(is_acyclic, top_ancestor["category_id"]).alias("top_id"),
        when(is_acyclic, size("walk")).alias("depth"),
        when(is_acyclic, array_join("walk.category_name", PATH_SEPARATOR)).alias(
            "path"
        ),
    )


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up line counts, receipt counts and gross sales per company and category subtree.

    Lines are pre-aggregated by receipt and category before being exploded by ancestor. The rows
    are partitioned by receipt, so counting each receipt once per ancestor does not shuffle the
    exploded rows. A task holds all its exploded rows at once, so the task count scales with the
    number of lines.
    """
    tables = open_tables(spark, source)
    by_category = (
        tables.receipt_lines.join(tables.products, "product_id")
        .groupBy("sale_id", "category_id", "line_cancelled")
        .agg(count("*").alias("lines"), F.sum(cents("gross")).alias("cents"))
    )
    by_receipt = live_lines(tables, by_category).repartition("sale_id")
    is_own_category = col("category_id") == col("ancestor_id")
    rolled_up = (
        by_receipt.join(build_lineages(tables.categories), "category_id")
        .withColumn("ancestor_id", explode("lineage"))
        .groupBy("sale_id", "company_id", "ancestor_id")
        .agg(
            F.sum(when(is_own_category, col("lines")).otherwise(0)).alias("own_lines"),
            F.sum("lines").alias("lines"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("company_id", col("ancestor_id").alias("category_id"))
        .agg(
            F.sum("own_lines").alias("own_lines"),
            F.sum("lines").alias("subtree_lines"),
            count("*").alias("subtree_receipts"),
            from_cents(sum_or_zero("cents")).alias("subtree_gross"),
        )
    )
    with size_tasks_for(tables.receipt_lines):
        return materialize(rolled_up)

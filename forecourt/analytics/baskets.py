"""Market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
)

from forecourt.functions.amounts import share
from forecourt.operators.itemsets import frequent_itemsets
from forecourt.sales.lines import standing_lines
from forecourt.session import size_tasks_for
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

_PRODUCT_COLUMNS = ("product_a", "product_b", "product_c")


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction(1, 2000),
    min_baskets: int = 3,
) -> DataFrame:
    """Find product pairs and triples on at least ``min_support`` of all receipts, with their lift.

    Infrequent products are pruned before baskets are collected, so basket size is bounded by the
    number of frequent products regardless of receipt size. Most steps hold an entry for nearly
    every row in a task, so the task count scales with the number of lines.
    """
    tables = open_tables(spark, source)
    lines = standing_lines(tables).dropna(subset="product_id")
    with size_tasks_for(tables.receipt_lines):
        receipt_products = materialize(lines.select("sale_id", "product_id").distinct())
        receipt_count = receipt_products.select("sale_id").distinct().count()
        min_count = max(math.ceil(receipt_count * min_support), min_baskets)

        product_counts = receipt_products.groupBy("product_id").count()
        frequent_products = materialize(product_counts.where(col("count") >= min_count))
        baskets = materialize(
            receipt_products.join(frequent_products, "product_id", "left_semi")
            .groupBy("sale_id")
            .agg(sort_array(collect_list("product_id")).alias("items"))
            .where(size("items") > 1)
            .groupBy("items")
            .agg(count("*").alias("baskets"))
        )
        itemset_counts = materialize(
            frequent_itemsets(baskets, min_count, len(_PRODUCT_COLUMNS))
        )
    itemsets = itemset_counts.select(
        *[
            get("items", index).alias(column)
            for index, column in enumerate(_PRODUCT_COLUMNS)
        ],
        "baskets",
        share("baskets", lit(receipt_count)).alias("support"),
    )

    product_support = frequent_products.select(
        "product_id", share("count", lit(receipt_count))
    )
    lift = col("support")
    for column in _PRODUCT_COLUMNS:
        itemsets = itemsets.join(
            product_support.toDF(column, f"{column}_support"), column, "left"
        )
        lift /= coalesce(f"{column}_support", lit(1.0))
    return itemsets.select(*_PRODUCT_COLUMNS, "baskets", "support", lift.alias("lift"))

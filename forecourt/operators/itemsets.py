"""Frequent itemset mining by prefix growth, up to a maximum itemset size.

MLlib's FP-growth cannot limit the itemset size, so a large, repeated basket makes it enumerate
every subset. This module uses the same pattern-growth approach (Han, Pei and Yin, 2000) but stops
at the requested size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
)

from forecourt.operators.joins import attach
from forecourt.storage.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return the sorted itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets.

    Each input row has a sorted, deduplicated array of frequent ``items`` and the number of
    ``baskets`` with exactly those items. A candidate is counted only if removing either of its last
    two items leaves a frequent itemset.
    """
    empty_prefix = array().cast(baskets.schema["items"].dataType)
    tails = baskets.select(
        empty_prefix.alias("prefix"), col("items").alias("tail"), "baskets"
    )
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        tails = _extend_prefixes(tails)
        frequent = (
            tails.select("prefix", explode("tail").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        if size < max_size:
            frequent = materialize(frequent)
            tails = _prune_infrequent_items(tails, frequent)
        itemsets_by_size.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
    return reduce(DataFrame.unionByName, itemsets_by_size)


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Explode each tail, appending the item to the prefix and keeping later items as the tail."""
    return (
        tails.where(F.size("tail") > 1)
        .select("*", posexplode("tail").alias("position", "item"))
        .where(col("position") < F.size("tail") - 1)
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, position + 2, size(tail)) AS tail",
            "baskets",
        )
    )


def _prune_infrequent_items(tails: DataFrame, frequent: DataFrame) -> DataFrame:
    """Keep only tail items that are frequent extensions of the prefix, then merge duplicates."""
    extensions = frequent.groupBy("prefix").agg(
        collect_list("item").alias("extensions")
    )
    return (
        attach(tails.where(F.size("tail") > 1), extensions, ["prefix"], "inner")
        .withColumn("tail", array_intersect("tail", "extensions"))
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )

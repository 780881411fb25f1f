"""Detect duplicate receipts and person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    struct,
    to_json,
    xxhash64,
)

from forecourt.functions.amounts import sum_money
from forecourt.functions.names import normalize_name
from forecourt.operators.joins import attach, tiled_join, with_group_aggregates
from forecourt.operators.similarity import find_one_edit_pairs
from forecourt.rules import NOT_CANCELLED_FLAG
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize


def double_posted_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipts that duplicate an earlier one with the same session, timestamp and lines.

    Only receipts that share a session and timestamp have their lines compared. The fingerprint is
    two sums of 64-bit hashes, which is order-independent and avoids collecting a receipt's lines.
    """
    tables = open_tables(spark, source)
    blocking_keys = ["session_id", "issued_at"]
    receipts = tables.receipts.where(
        col("sale_cancelled") == NOT_CANCELLED_FLAG
    ).dropna(subset=blocking_keys)
    candidate_blocks = receipts.groupBy(blocking_keys).count().where(col("count") > 1)
    candidates = attach(receipts, candidate_blocks, blocking_keys, "left_semi")

    # Hashing the columns directly would skip nulls, so (null, 5) and (5, null) would collide.
    line_json = to_json(struct("product_id", "quantity", "gross"))
    hashes = [xxhash64(lit(seed), line_json).cast("decimal(28,0)") for seed in range(2)]
    fingerprints = (
        tables.receipt_lines.join(candidates, "sale_id")
        .groupBy("sale_id", *blocking_keys)
        .agg(
            array(*map(F.sum, hashes)).alias("fingerprint"),
            count("*").alias("line_count"),
            sum_money("gross").alias("gross"),
        )
    )
    dedup_keys = [*blocking_keys, "fingerprint", "line_count", "gross"]
    return (
        with_group_aggregates(
            fingerprints, dedup_keys, original_sale_id=F.min("sale_id")
        )
        .where("sale_id > original_sale_id")
        .select("sale_id", "original_sale_id", "session_id", "line_count", "gross")
    )


def similar_person_names(
    spark: SparkSession, source: Source, min_length: int = 8
) -> DataFrame:
    """Find pairs of people with names within edit distance 1, ignoring case, accents and spacing.

    Matching runs on distinct names, and the matches are then joined back to people. Normalized
    names shorter than ``min_length`` are skipped, as a one-edit match is weak evidence for them.
    """
    people = open_tables(spark, source).people.dropna(subset="person_name")
    people = materialize(people.withColumn("folded", normalize_name("person_name")))
    people = people.where(length("folded") >= max(min_length, 1))

    name_counts = people.groupBy("folded").count()
    exact_matches = name_counts.where(col("count") > 1).select(
        "folded", "folded", lit(0)
    )
    fuzzy_matches = find_one_edit_pairs(name_counts, "folded").withColumn(
        "distance", lit(1)
    )
    left_matches = fuzzy_matches.union(exact_matches).join(
        people.toDF("id_a", "name_a", "text_a"), "text_a"
    )
    pairs = tiled_join(
        materialize(left_matches), people.toDF("id_b", "name_b", "text_b"), ["text_b"]
    )
    return pairs.where("distance = 1 OR id_a < id_b").select(
        least("id_a", "id_b").alias("person_a"),
        greatest("id_a", "id_b").alias("person_b"),
        "distance",
        (col("name_a") == col("name_b")).alias("same_spelling"),
    )

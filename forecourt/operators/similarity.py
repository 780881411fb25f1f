"""Similarity self-join for strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from forecourt.storage.scratch import materialize


def find_one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Return unique ``text_a``, ``text_b`` pairs one code point insertion or substitution apart.

    ``column`` must contain distinct, non-empty strings. A matching pair has the same prefix and
    suffix around the edit, so :func:`edit_signatures` supplies the blocking keys for comparison.
    """
    indexed = materialize(
        texts.select(monotonically_increasing_id(), column).toDF("id", "text")
    )
    signatures = edit_signatures(indexed)
    substitutions = signatures.where("NOT is_gap").selectExpr("signature", "id AS id_b")
    # Spark's size estimates ignore the rows added by explode, so prevent a broadcast join.
    candidates = signatures.join(substitutions.hint("merge"), "signature").where(
        "is_gap OR id < id_b"
    )
    is_shorter = length("text") < length("other")
    return (
        candidates.select("id", "id_b")
        .distinct()
        .join(indexed, "id")
        .join(indexed.toDF("id_b", "other"), "id_b")
        .where(levenshtein("text", "other", threshold=1) == 1)
        .select(
            when(is_shorter, col("text"))
            .otherwise(least("text", "other"))
            .alias("text_a"),
            when(is_shorter, col("other"))
            .otherwise(greatest("text", "other"))
            .alias("text_b"),
        )
    )


def edit_signatures(texts: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around every code point and gap in each ``id``'s ``text``.

    Code points are hashed with their offset from the start and from the end. Running XORs of these
    hashes give every prefix and suffix hash, so the cost is linear in the string length.
    """
    # The appended empty string is a sentinel for the gap after the last code point.
    code_points = posexplode(array_append(split("text", ""), "")).alias("at", "point")
    window = Window.partitionBy("id").orderBy("at")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_hash = xxhash64("at", "point")
    end_hash = xxhash64(expr("at - size - 1"), "point")
    prefix_hash = bit_xor(start_hash).over(running_window).bitwiseXOR(start_hash)
    suffix_hash = (
        bit_xor(end_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(end_hash).over(running_window))
    )

    def tag_signature(signature: Column, is_gap: bool) -> Column:
        return struct(signature.alias("signature"), lit(is_gap).alias("is_gap"))

    context_hash = col("around")
    signatures = array(
        tag_signature(context_hash, False),
        tag_signature(context_hash.bitwiseXOR(end_hash), True),
    )
    return (
        texts.select("id", length("text").alias("size"), "text")
        .select("id", "size", code_points)
        .withColumn("around", prefix_hash.bitwiseXOR(suffix_hash))
        .select("id", "point", inline(signatures))
        .where("is_gap OR point <> ''")
        .drop("point")
    )

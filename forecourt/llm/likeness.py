"""Compare each document's fingerprint with those of an adjacent document and an edited version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lag, length, lit, sha2, when

from forecourt.llm.corpus import count_below, compute_id_range_bounds, select_texts
from forecourt.llm.fingerprints import BottomK, fingerprint_documents


def with_next_document(documents: DataFrame, scheme: BottomK = BottomK()) -> DataFrame:
    """Return each document with its ``sketch``, ``fingerprint``, ``next_text`` and ``next_sketch``.

    The next document is taken in descending id order, wrapping from the smallest id to the largest.
    Ties are broken by text in descending order, and rows with a null id are dropped. Null text is
    treated as empty, texts are never truncated, and empty input gives empty output. Other columns
    are ignored.
    """
    window = Window.partitionBy("range").orderBy(desc("is_guest"), "doc_id", "text")
    next_columns = [
        lag(name).over(window).alias(f"next_{name}") for name in ("text", "sketch")
    ]
    sketched = fingerprint_documents(
        _partition_by_id_range(select_texts(documents)), scheme
    )
    paired = sketched.select(
        "doc_id", "text", "sketch", "fingerprint", *next_columns, "is_guest"
    )
    return paired.where("NOT is_guest").drop("is_guest")


def compare_with_edit(
    paired: DataFrame, edited_text: Column, scheme: BottomK = BottomK()
) -> DataFrame:
    """Estimate each document's similarity to ``edited_text`` and to the next document.

    ``paired`` is the output of :func:`with_next_document`.
    """
    original_sketch = col("own_sketch")
    edited_documents = paired.select(
        "doc_id",
        "next_sketch",
        length("text").cast("long").alias("n_chars"),
        col("sketch").alias("own_sketch"),
        col("fingerprint").alias("own_fingerprint"),
        edited_text.alias("text"),
    )
    return fingerprint_documents(edited_documents, scheme).select(
        "doc_id",
        "n_chars",
        sha2("text", 256).alias("edited_sha256"),
        col("own_fingerprint").alias("fingerprint"),
        col("fingerprint").alias("edited_fingerprint"),
        scheme.resemblance(original_sketch, col("sketch")).alias("near_edited"),
        scheme.resemblance(original_sketch, col("next_sketch")).alias("near_next"),
        scheme.containment(original_sketch, col("sketch")).alias("contained_in_edited"),
        scheme.distinct_shingles(original_sketch).alias("distinct_shingles"),
    )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Range-partition texts by id, replicating each range's last document into the next range.

    Replicas are flagged with ``is_guest``. A single shuffle then co-locates every document with the
    one that has the next smaller id, and the smallest id with the largest.
    """
    texts = texts.dropna(subset="doc_id")
    upper_bounds = compute_id_range_bounds(texts)

    source_range = col("own_range")
    is_boundary = col("doc_id") == lit(upper_bounds)[source_range]
    replica_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    with_ranges = (
        texts.withColumn("own_range", count_below(col("doc_id"), upper_bounds))
        .withColumn("is_guest", explode(replica_flags))
        .withColumn(
            "range", (source_range + col("is_guest").cast("int")) % len(upper_bounds)
        )
    )
    return with_ranges.drop("own_range").repartitionById(len(upper_bounds), "range")

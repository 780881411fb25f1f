"""Bottom-k text fingerprints, implemented as native column expressions.

A sketch is the sorted array of the ``size`` smallest hashes of a text's word shingles. It contains
every hash of the set up to its maximum, so two sketches are a random sample of both sets in that
range. A text with fewer than ``size`` shingles is represented in full, making estimates exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.corpus import let, text_or_empty, split_words

_HEX_DIGITS = 15
_HASH_RANGE = 16**_HEX_DIGITS


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches. Sketches need identical settings to be compared or merged."""

    size: int = 64
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError("a sketch needs two hashes and a shingle one word")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text after lowercasing it and splitting on ASCII whitespace.

        A text shorter than one shingle counts as one. Null or blank text gives an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_shingle_at(first_word: Column, index: Column) -> Column:
                next_words = [
                    get(words, index + step) for step in range(1, self.shingle_words)
                ]
                return xxhash64(first_word, *next_words).bitwiseAND(_HASH_RANGE - 1)

            n_shingles = greatest(F.size(words) - (self.shingle_words - 1), lit(1))
            return transform(F.slice(words, 1, n_shingles), hash_shingle_at)

        hashes = let(split_words(lower(text_or_empty(text))), hash_shingles)
        return self._smallest(array_distinct(hashes))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their sets.

        Merging chunks that overlap by ``shingle_words - 1`` words gives the full text's sketch.
        """
        return self._smallest(array_union(left, right))

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the set's cardinality, with a relative error of about ``size ** -0.5``."""
        estimate = (self.size - 1) * float(_HASH_RANGE) / self._horizon(sketch)
        return when(F.size(sketch) < self.size, F.size(sketch)).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, defined as 1 for two empty sets."""
        union_size = self._sampled(array_union(left, right), left, right)
        intersection_size = F.size(array_intersect(left, right))
        return when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
            intersection_size / union_size
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``, or 1 for an empty query.

        Return null if ``reference`` is so much larger that no ``query`` hash is in its sketch's range.
        """
        intersection_size = F.size(array_intersect(query, reference))
        fraction = try_divide(intersection_size, self._sampled(query, query, reference))
        return when(F.size(query) == 0, 1.0).otherwise(fraction)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, self.size)

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which a sketch contains every hash of its set."""
        return coalesce(get(sketch, self.size - 1), lit(_HASH_RANGE))

    def _sampled(self, hashes: Column, left: Column, right: Column) -> Column:
        threshold = least(self._horizon(left), self._horizon(right))
        return let(
            threshold,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 15 hexadecimal digits per hash."""
    digits = transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_hex(fingerprint: Column) -> Column:
    hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("long"))


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Add ``sketch``, its hex-encoded ``fingerprint``, and ``distinct_shingles`` to each row.

    Existing columns with these names are replaced. All other columns and all rows are preserved,
    regardless of ``doc_id``. Identical texts get identical fingerprints, and null text is treated
    as empty. Texts are never truncated, and empty input gives empty output.
    """
    sketch = col("sketch")
    return documents.withColumn("sketch", sketcher.sketch("text")).withColumns(
        {
            "fingerprint": to_hex(sketch),
            "distinct_shingles": sketcher.distinct_shingles(sketch),
        }
    )


def merge_fingerprints(
    sketches: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge sketches into one ``sketch`` per group, such as a site or book. Null keys form a group.

    Hashes are deduplicated first, and each task then shuffles only the smallest ones per group.
    """
    group_key = struct(*keys).alias("group")
    hashes = sketches.select(group_key, explode_outer("sketch").alias("hash"))
    rank = dense_rank().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = (
        hashes.distinct().withColumn("place", rank).where(col("place") <= sketcher.size)
    )
    merged = bottom_k.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")

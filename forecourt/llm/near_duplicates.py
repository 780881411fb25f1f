"""Group near-duplicate documents using LSH banding over SetSketch registers.

1. Sketch every document and deduplicate identical shingle sets.
2. Assign sets that agree on a band of registers to the same bucket.
3. Pair each member only with its bucket's pivot, the most central member. Prune clearly dissimilar
   pairs with a likelihood estimate from their sketches, then verify the rest on the full sets.
4. Run the exact search in :mod:`set_links` on members of buckets that still span multiple
   components, so no bucket is expanded into all pairs or truncated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha1,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from forecourt.llm.batches import Ragged, slice_batches
from forecourt.llm.corpus import LARGE_ROWS, select_texts
from forecourt.llm.hashing import build_shingle_sets
from forecourt.llm.set_links import link_components, meets_jaccard_threshold
from forecourt.llm.set_sketch import REGISTER, SketchPairs, sketch_sets
from forecourt.operators.components import connected_components
from forecourt.operators.joins import attach
from forecourt.storage.scratch import materialize, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. Banding and the sketch estimate each have a false negative
    rate of at most ``miss_rate`` at the threshold, and a much lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_registers: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_registers) < 1:
            raise ValueError("shingles need a word and bands a register")
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError("percent must lie in (0, 100] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each group is a connected component
    of linked documents. Its smallest ``doc_id`` is the ``component_id`` and the document kept.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no
    shingles and forms a singleton component. Rows with the same ``doc_id`` are treated as one
    document and produce one row, and rows with a null ``doc_id`` are dropped. Texts are never
    truncated, and empty input gives empty output. Other columns are ignored.
    """
    texts = select_texts(documents).dropna(subset="doc_id")
    set_keys = ["n_shingles", "checksum"]
    with workspace(documents.sparkSession) as persist_result:
        sketches = materialize(_build_sketches(texts, config))
        distinct_sketches = materialize(
            sketches.where("n_shingles > 0")
            .groupBy(*set_keys, "registers")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        roots = _find_components(distinct_sketches.drop("checksum"), texts, config)
        set_components = _with_component(distinct_sketches, roots).select(
            *set_keys, "component"
        )
        groups = (
            attach(sketches, set_components, set_keys)
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                coalesce(F.min("component"), "doc_id").alias("component_id"),
            )
        )
        return persist_result(
            groups.withColumn("kept", col("doc_id") == col("component_id"))
        )


def _find_components(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every linked ``node``, given sketches of distinct sets."""
    members = materialize(_find_shared_buckets(sketches, config))
    candidates = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    shingle_sets = materialize(_shingle_texts(candidates, config), **LARGE_ROWS)

    candidate_pairs = _filter_candidate_pairs(
        _pair_with_pivots(members), sketches, config
    )
    initial_roots = connected_components(
        _verify_pairs(candidate_pairs, shingle_sets, config)
    )

    member_components = materialize(
        _with_component(members.where("bucket_size > 2"), initial_roots)
    )
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_buckets = member_components.groupBy("bucket").agg(is_split).where("is_split")
    unresolved = (
        attach(member_components, split_buckets, ["bucket"], "inner")
        .select("doc_id", "component")
        .distinct()
    )
    unresolved = materialize(shingle_sets.join(unresolved, "doc_id"), **LARGE_ROWS)
    return connected_components(
        initial_roots.union(link_components(unresolved, config.percent))
    )


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_registers = config.registers

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20, row_bytes=8 * n_registers):
            shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
            registers = sketch_sets(shingle_sets, n_registers).reshape(-1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "shingles": shingle_sets.to_binary(),
                    "registers": Ragged.from_lengths(
                        registers, [n_registers] * len(batch)
                    ).to_binary(),
                }
            )

    schema = "doc_id long, n_shingles long, shingles binary, registers binary"
    checksum = unhex(sha1("shingles")).alias("checksum")
    return texts.mapInArrow(sketch, schema).select(
        "doc_id", "n_shingles", checksum, "registers"
    )


def _shingle_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            shingle_sets = Ragged(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "shingles": shingle_sets.to_lists(),
                }
            )

    return texts.mapInArrow(
        shingle, "doc_id long, n_shingles long, shingles array<long>"
    )


def _find_shared_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``bucket_size`` for buckets with more than one member."""
    band_bytes = config.band_registers * REGISTER.itemsize
    buckets = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    members = sketches.select("doc_id", explode(array(buckets)).alias("bucket"))
    sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return attach(members, sizes.where("bucket_size > 1"), ["bucket"], "inner")


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each bucket member ``a`` with the bucket's pivot ``b``.

    The pivot is the member whose buckets have the largest total size. Among variants of one text
    this is usually the original, which resembles more of them than any other variant does.
    """
    centrality = F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    pivot_id = F.max(struct("company", "doc_id"))["doc_id"].alias("b")
    pivots = members.withColumn("company", centrality).groupBy("bucket").agg(pivot_id)
    pairs = attach(members, pivots, ["bucket"], "inner").selectExpr("doc_id AS a", "b")
    return pairs.where("a <> b").distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_registers = [
                Ragged.from_binary(batch[f"registers_{side}"], REGISTER).values
                for side in "ab"
            ]
            registers = [
                values.reshape(-1, config.registers) for values in flat_registers
            ]
            sizes = [batch[f"n_shingles_{side}"].to_numpy() for side in "ab"]
            sketch_pairs = SketchPairs.compare(*registers, *sizes)
            is_candidate = sketch_pairs.may_reach(
                config.percent / 100, config.miss_rate
            )
            yield batch.select(["a", "b"]).filter(is_candidate)

    return _join_pair_documents(pairs, sketches).mapInArrow(
        filter_batches, "a long, b long"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    # Exploding a single value keeps the optimizer from computing it once per use in the filter.
    overlap = explode(
        array(size(array_intersect("shingles_a", "shingles_b")).cast("long"))
    )
    with_overlap = _join_pair_documents(pairs, shingle_sets).withColumn(
        "shared", overlap
    )
    counts = map(col, ("shared", "n_shingles_a", "n_shingles_b"))
    return with_overlap.where(meets_jaccard_threshold(*counts, config.percent)).select(
        "a", "b"
    )


def _join_pair_documents(pairs: DataFrame, document_features: DataFrame) -> DataFrame:
    """Join per-document columns to both sides of each pair.

    Pivots are joined last: the rows are wide by then, so Spark splits the skewed partitions.
    """
    for side in "ab":
        names = [
            side if name == "doc_id" else f"{name}_{side}"
            for name in document_features.columns
        ]
        pairs = pairs.join(document_features.toDF(*names), side)
    return pairs


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")

"""Corpus loading, and column expressions shared by the corpus operators."""

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    min_by,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from forecourt.storage.paths import SharedPath
from forecourt.storage.scratch import materialize

PathLike = str | os.PathLike
T = TypeVar("T")

WORD = r"[^\x20\x09-\x0D]+"

# Parquet options for tables with rows of 1 MB or more.
LARGE_ROWS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Maximum task count, unless spark.sql.shuffle.partitions is higher. Extra groups share tasks.
_MOST_TASKS = 1 << 15


def read_table(spark: SparkSession, folder: PathLike, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(
        (SharedPath(spark, os.fspath(folder)) / f"{name}.parquet").pattern
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    return documents.select(col("doc_id").cast("long"), text, *extra_cols)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"[\x09-\x0D]\s*| \s+", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def filter_documents(documents: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is ``kept`` in ``filter_results``, with all columns."""
    kept_ids = filter_results.where("kept").select("doc_id")
    return documents.join(kept_ids, "doc_id", "left_semi").select(documents["*"])


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first and all null-ID rows.

    The other columns break ties. Only the IDs are shuffled to detect duplicates.
    """
    duplicate_ids = materialize(
        documents.select("doc_id").groupBy("doc_id").count().where("count > 1")
    )
    if duplicate_ids.isEmpty():
        return documents
    rows = documents.select("doc_id", struct("*").alias("row"))
    first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(first_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def group_round_robin(
    rows: DataFrame, key: str, group_index: Column, n_groups: int
) -> GroupedData:
    """Group by ``key``, assigning groups to partitions round-robin by ``group_index``.

    Hash partitioning a few large groups would cause skew. A task processes its groups sequentially.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(max(n_groups, 1), max(_MOST_TASKS, shuffle_partitions))
    assigned = rows.withColumn("task", (group_index % n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, "task").groupBy("task", key)


def compute_id_range_bounds(documents: DataFrame) -> np.ndarray:
    """Return inclusive upper bounds of balanced ``doc_id`` ranges, one per shuffle partition.

    The bounds are approximate quantiles. Only the IDs are read, whereas Spark's built-in range
    partitioning reads all texts during sampling.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = lit(np.arange(1, n_partitions) / n_partitions)
    quantiles = percentile_approx("doc_id", fractions, max(10 * n_partitions, 10_000))
    inner_bounds, max_id = documents.agg(quantiles, F.max("doc_id")).first()
    return np.unique(np.array([*(inner_bounds or []), max_id or 0], np.int64))


def count_below(value: Column, ordered: np.ndarray) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(ordered).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        is_below = get(lit(ordered), count + step - 1) < value
        return when(is_below, count + step).otherwise(count)

    return aggregate(steps, lit(0), advance)


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that builds an expensive object once per Python worker instead of per task.

    A worker keeps its own copy of a broadcast variable for as long as its tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build

"""Cross-document passage deduplication using Rabin-Karp hashes of sliding word windows.

Each window is identified by two independent polynomial hashes of its words, 96 bits in total. With
10^13 windows, the probability of any collision is below one in a thousand.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, xxhash64

from forecourt.llm.batches import (
    Ragged,
    ascending,
    find,
    concat_ranges,
    reuse_freed_memory,
    slice_batches,
)
from forecourt.llm.corpus import select_texts
from forecourt.llm.hashing import (
    CASE_SENSITIVE_TABLE,
    GOLDEN_RATIO,
    extend,
    mix64,
    hash_words,
)
from forecourt.llm.word_spans import WordSpans, ranges_to_mask, mask_to_ranges
from forecourt.session import fixed_shuffle_width
from forecourt.storage.scratch import materialize, workspace

_WINDOW_SCHEMA = "hash long, check int, doc_id long, is_settled boolean"
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>, text string"
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 13, passes: int = 3
) -> DataFrame:
    """Remove passages from each row's ``text`` that also occur in a document with a smaller id.

    Words are split on ASCII whitespace, case-sensitive and zero-indexed. A word and its trailing
    whitespace are removed if it falls in a window of ``window_words`` words that also occurs under
    a smaller ``doc_id``. Windows are matched against the original input, so the first occurrence of
    a passage is preserved, including any internal repetition. ``removed`` lists the ``start`` and
    ``length`` of the maximal removed spans, which cover ``n_removed`` of the ``n_words`` words.

    The window data is about three times the size of the text. It is split into ``passes`` hash
    buckets that are processed sequentially, reducing peak disk usage without changing the result.

    Null text is treated as empty, and texts shorter than one window are unchanged. Long texts are
    searched in full. Rows that share a ``doc_id`` each get a result and are not deduplicated
    against each other. Rows with a null id are returned but excluded from matching. Empty input
    produces empty output. Other columns are ignored.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("a window needs a word, and counting needs a pass")
    texts_df = select_texts(documents)
    with workspace(documents.sparkSession) as persist:
        bucket_dfs = [
            materialize(
                _find_repeated_windows(_windows(texts_df, window_words, bucket, passes))
            )
            for bucket in range(passes)
        ]
        by_document = reduce(DataFrame.union, bucket_dfs).groupBy("doc_id")
        duplicates_df = persist(by_document.agg(collect_set("hash").alias("repeats")))

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        return (_clean_batch(batch, window_words) for batch in slice_batches(batches))

    return texts_df.join(duplicates_df, "doc_id", "left").mapInArrow(
        clean_batches, _CLEANED_SCHEMA
    )


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2^64 of each sliding window of ``width`` symbols.

    The base is odd, so it has a modular inverse. Each hash can therefore be derived from the
    difference of two prefix sums, at a cost independent of the window width.
    """
    base_inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(symbols * np.cumprod(np.full(len(symbols), base_inverse))),
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * np.cumprod(
        np.full(len(symbols), GOLDEN_RATIO)
    )[width - 1 :]


def _window_starts(words: Ragged, width: int) -> Ragged:
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged.from_lengths(concat_ranges(words.offsets[:-1], counts), counts)


def _windows(texts_df: DataFrame, width: int, bucket: int, n_buckets: int) -> DataFrame:
    """Return each document's distinct windows that fall in the given hash bucket.

    ``is_settled`` marks known duplicates: windows found in an earlier document of the same batch.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in slice_batches(batches):
            batch = batch.sort_by("doc_id")
            word_hashes = hash_words(batch["text"], CASE_SENSITIVE_TABLE)
            starts = _window_starts(word_hashes, width)
            hashes = rolling_hashes(word_hashes.values, width)[starts.values]
            selected = np.flatnonzero((hashes >> 32) * n_buckets >> 32 == bucket)
            hashes, order = ascending(hashes[selected])
            selected = selected[order]
            check_hashes = (
                rolling_hashes(mix64(word_hashes.values), width)[
                    starts.values[selected]
                ]
                >> 32
            )
            doc_ids = batch["doc_id"].to_numpy()[starts.owners[selected]]

            # Duplicate windows are now adjacent and ordered by doc_id.
            is_first = np.ones(len(selected), bool)
            is_first[1:] = (hashes[1:] != hashes[:-1]) | (
                check_hashes[1:] != check_hashes[:-1]
            )
            windows = {
                "hash": hashes.view(np.int64),
                "check": check_hashes.astype(np.int32),
                "doc_id": doc_ids,
                "is_settled": ~is_first,
            }
            yield pa.record_batch(windows).filter(
                is_first | (doc_ids != np.roll(doc_ids, 1))
            )

    return texts_df.dropna(subset="doc_id").mapInArrow(hash_windows, _WINDOW_SCHEMA)


def _find_repeated_windows(windows_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``hash`` of each window that also occurs in an earlier document.

    Known duplicates need no further comparison, so they are salted by document to avoid skew.
    However common a passage is, each of its windows has only one unsalted row per batch.
    """
    salted_check = when(col("is_settled"), xxhash64("doc_id")).otherwise(col("check"))
    n_partitions = fixed_shuffle_width(windows_df.sparkSession)
    partitioned_df = windows_df.withColumn("check", salted_check).repartition(
        n_partitions, "hash", "check"
    )
    window_spec = Window.partitionBy("hash", "check")
    with_first_id_df = partitioned_df.withColumn(
        "first_id", F.min("doc_id").over(window_spec)
    )
    return with_first_id_df.where("is_settled OR first_id < doc_id").select(
        "doc_id", "hash"
    )


def _clean_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    spans = WordSpans.of(batch["text"])
    duplicates = Ragged.from_lists(batch["repeats"])
    affected_rows = np.flatnonzero(duplicates.lengths)
    word_hashes = hash_words(batch["text"].take(affected_rows), CASE_SENSITIVE_TABLE)
    starts = _window_starts(word_hashes, width)
    row_indices = affected_rows[starts.owners]

    duplicate_keys = np.sort(
        extend(duplicates.values.view(np.uint64), duplicates.owners.view(np.uint64))
    )
    window_keys = extend(
        rolling_hashes(word_hashes.values, width)[starts.values],
        row_indices.view(np.uint64),
    )
    duplicate_starts = (spans.offsets[row_indices] + concat_ranges(0, starts.lengths))[
        find(duplicate_keys, window_keys) >= 0
    ]

    removal_mask = Ragged(
        ranges_to_mask(duplicate_starts, duplicate_starts + width, len(spans.starts)),
        spans.offsets,
    )
    range_starts, range_ends = mask_to_ranges(removal_mask)
    columns = [
        range_starts.values - spans.offsets[range_starts.owners],
        range_ends - range_starts.values,
    ]
    intervals = pa.StructArray.from_arrays(columns, ["start", "length"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": removal_mask.lengths,
            "n_removed": removal_mask.where(removal_mask.values).lengths,
            "removed": Ragged(intervals, range_starts.offsets).to_lists(),
            "text": spans.without(removal_mask.values),
        }
    )

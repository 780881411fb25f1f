"""Detect and collapse periodic runs: word sequences that repeat consecutively within a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.batches import Ragged, reuse_freed_memory, slice_batches
from forecourt.llm.corpus import select_texts
from forecourt.llm.suffix_array import find_runs
from forecourt.llm.word_spans import WordSpans, ranges_to_mask

_COLLAPSED_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, text string"
)
# Small enough for a slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RunLimits:
    """Thresholds for collapsing a run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def collapse_runs(documents: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Return each row's periodic ``runs`` and its ``text`` with each run collapsed to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span in which words ``period`` apart are equal, where ``period`` is the smallest such distance.
    It has a ``start`` and a ``length``. Runs may overlap or nest, and are sorted by start, then
    period. A word and its trailing whitespace are dropped if the word is in any run beyond that
    run's first period. ``n_dropped`` counts the words dropped from the original ``n_words``.

    Rows are processed independently without a shuffle, so duplicate rows and null ids each produce
    an output row, and empty input gives empty output. Null text is treated as empty. Texts are
    searched in full, using about 200 bytes of memory per word. Other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        return (
            _collapse_batch(batch, limits)
            for batch in slice_batches(batches, _SLICE_BYTES)
        )

    return select_texts(documents).mapInArrow(collapse, _COLLAPSED_SCHEMA)


def _collapse_batch(batch: pa.RecordBatch, limits: RunLimits) -> pa.RecordBatch:
    spans = WordSpans.of(batch["text"])
    words, _ = spans.encoded()
    all_runs = find_runs(words)
    min_lengths = np.maximum(limits.min_words, limits.min_repeats * all_runs.periods)
    valid_indices = np.flatnonzero(all_runs.stops - all_runs.starts >= min_lengths)
    sorted_indices = valid_indices[
        np.lexsort((all_runs.periods[valid_indices], all_runs.starts[valid_indices]))
    ]
    starts, stops, periods = (column[sorted_indices] for column in all_runs)

    per_text = Ragged(starts, np.searchsorted(starts, words.offsets))
    columns = [starts - words.offsets[per_text.owners], stops - starts, periods]
    runs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    drop_mask = ranges_to_mask(starts + periods, stops, len(words.values))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "runs": Ragged(runs, per_text.offsets).to_lists(),
            "n_dropped": words.where(drop_mask).lengths,
            "text": spans.without(drop_mask),
        }
    )

"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts the open windows (bins) at each fill level and places
each item to minimize the sum of the squared counts. This keeps gaps of many sizes available, so
most items fill one exactly. Each partition is packed independently, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from forecourt.llm.batches import slice_batches
from forecourt.llm.corpus import cache_per_worker, select_texts
from forecourt.llm.token_ids import Encoder, Vocabulary
from forecourt.llm.word_cache import TOKEN_ID

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class OpenWindows:
    """Partially filled windows of ``capacity`` tokens, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self.at_level = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding an item minimizes the sum of squared counts.

        Level 0 means a new window. Ties go to the highest level.
        """
        counts = self.at_level
        source_delta = 1 - 2 * counts[: len(counts) - size]
        target_delta = 2 * counts[size:] + 1
        # Empty and full windows are not counted, and levels with no open window are ineligible.
        source_delta[0] = target_delta[-1] = 0
        costs = np.where(
            source_delta > 0, np.iinfo(np.int32).max, source_delta + target_delta
        )
        return len(costs) - 1 - int(costs[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece to the best window. Return ``[window]`` if it is now full, else ``[]``."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return [window]
        self._windows[level].append(window)
        self.at_level[level] += 1
        self.count += 1
        return []

    def close_all(self) -> list[list[Piece]]:
        """Remove and return all open windows, fullest first."""
        levels = np.repeat(np.arange(self.capacity + 1), self.at_level)
        return [self._take(level) for level in levels[::-1].tolist()]

    def _take(self, level: int) -> list[Piece]:
        self.at_level[level] -= 1
        self.count -= 1
        return self._windows[level].pop()


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    fill_gaps: bool = True,
    max_open: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    its ``ids`` as little-endian uint32 values. Every token belongs to exactly one piece, and a
    sequence's pieces are contiguous from offset 0. Sequence ids are unique but not consecutive.

    A long document first fills whole sequences, and its remainder is placed as one item. Open
    windows are flushed at the end of each partition and whenever their count reaches ``max_open``.
    With ``fill_gaps``, each flush splits the emptiest windows to fill the others, so at most one
    of them needs padding.

    A null or empty text encodes to just the end token. Every row is packed, including those with a
    null or duplicate ``doc_id``, and empty input gives empty output. Other columns are ignored.
    Packing is deterministic across task retries.
    """
    if min(capacity, max_open) < 1:
        raise ValueError("capacity and max_open must be positive")
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_windows() -> list[list[Piece]]:
            closed = windows.close_all()
            return list(_fill_gaps(closed, capacity)) if fill_gaps else closed

        windows, next_id = OpenWindows(capacity), 0
        for batch in slice_batches(batches):
            next_id = next_id or batch["partition"][0].as_py() << _SEQUENCE_BITS
            completed = []
            encoded = get_encoder().encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.rows()):
                for start in range(0, len(ids), capacity):
                    piece = Piece(
                        doc_id, start, len(ids), ids[start : start + capacity].copy()
                    )
                    completed += windows.place(piece)
                if windows.count >= max_open:
                    completed += flush_windows()
            yield _build_piece_batch(completed, next_id)
            next_id += len(completed)
        yield _build_piece_batch(flush_windows(), next_id)

    texts = select_texts(documents, spark_partition_id().alias("partition"))
    schema = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, schema)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity`` and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    padded = rpad(ids, capacity * TOKEN_ID.itemsize, padding).alias("ids")
    lengths = col("pieces.length").alias("lengths")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", padded, lengths)
    )


def _fill_gaps(
    sorted_windows: Iterable[list[Piece]], capacity: int
) -> Iterator[list[Piece]]:
    """Fill the fullest windows with tokens from the emptiest. Input is sorted fullest first."""
    pending = deque(sorted_windows)
    while pending:
        window = pending.popleft()
        gap = capacity - sum(len(piece.ids) for piece in window)
        while gap and pending:
            moved, remainder = pending[-1].pop().split(gap)
            window.append(moved)
            gap -= len(moved.ids)
            if len(remainder.ids):
                pending[-1].append(remainder)
            if not pending[-1]:
                pending.pop()
        yield window


def _build_piece_batch(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    fields = [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

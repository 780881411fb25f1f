"""Conversion between Arrow batches and NumPy arrays within tasks, in slices of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike, DTypeLike


class Ragged(NamedTuple):
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        column = _combine_chunks(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(
            column.flatten().to_numpy(zero_copy_only=False), lengths
        )

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = "u1"
    ) -> "Ragged":
        """Reinterpret the bytes of a string or binary column as values of ``dtype``."""
        column = _combine_chunks(column).cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Arrow copies whole rows, which avoids a per-value index."""
        return Ragged.from_binary(
            self._to_large_binary().take(indices), self.values.dtype
        )

    def interleaved(self, other: "Ragged", is_other: np.ndarray) -> "Ragged":
        """Interleave both arrays' rows in order, using ``other`` where ``is_other`` is true."""
        combined = Ragged.from_lengths(
            np.concatenate((self.values, other.values)),
            np.concatenate((self.lengths, other.lengths)),
        )
        indices = np.empty(len(is_other), np.int64)
        indices[np.argsort(is_other, kind="stable")] = np.arange(len(indices))
        return combined.take(indices)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into row ``i``."""
        return Ragged(self.values, self.offsets[bounds])

    def prepended(self, value: int) -> "Ragged":
        values = np.insert(self.values, self.offsets[:-1], value)
        return Ragged.from_lengths(values, self.lengths + 1)

    def appended(self, value: int) -> "Ragged":
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged.from_lengths(values, self.lengths + 1)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        return self._to_large_binary().cast(pa.binary())

    def _to_large_binary(self) -> pa.Array:
        offsets = np.multiply(self.offsets, self.values.itemsize, dtype=np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(lookup_keys.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys and return them with their original indices.

    Packing a key's high bits and its index into one integer and sorting that is much faster than
    an argsort. A second pass fixes the order of keys that differ only in their low bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys.view(np.uint64) << np.uint64(
        64 - int(keys.max(initial=1)).bit_length()
    )
    packed &= ~np.uint64((1 << index_bits) - 1)
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    sort_indices = packed.view(np.int64)
    sorted_keys = keys[sort_indices]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_indices = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[fixup_indices], sort_indices[fixup_indices]
    return sorted_keys, sort_indices


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize non-negative 64-bit keys into sorted distinct keys and inverse indices."""
    sorted_keys, sort_indices = ascending(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse_indices


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20, row_bytes: int = 256
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``. No row is split or dropped.

    ``row_bytes`` is added to each row's text size to account for per-row memory overhead.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = Ragged.from_binary(batch["text"]).lengths + row_bytes
        n_slices = -(-sizes.sum() // max_bytes)
        slice_ids = (np.cumsum(sizes) - sizes) * n_slices // sizes.sum()
        bounds = [
            *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def reuse_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults on every slice's arrays.

    Once glibc has freed a block of just under 32 MB, it retains up to twice that much for reuse.
    """
    np.empty(31 << 20, np.uint8)


def compress(values: np.ndarray) -> bytes:
    """Compress uint32 values into one zstd frame of four byte planes, least significant first."""
    planes = (
        np.ascontiguousarray(values, "<u4").reshape(-1).view(np.uint8).reshape(-1, 4).T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def decompress(frame: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").reshape(-1)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column

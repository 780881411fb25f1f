"""Vectorized 64-bit hashing of words and word sequences for batches of texts."""

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import Ragged, find, concat_ranges

_SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces. The last two also lowercase A-Z.
CASE_SENSITIVE_TABLE = bytes(_SPACE if bytes([b]).isspace() else b for b in range(256))
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)
).lower()

# Sentinel word hashes that mark the start and end of a text.
BEGIN, END = np.uint64(1), np.uint64(2)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


class HashIndex:
    """Lookup index over sorted, distinct hashes. Queries may be in any order.

    Hashes are uniformly distributed, so their high bits give their approximate position. Only
    lookups in slots with several collisions fall back to binary search.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        span = int(hashes[-1] - hashes[0]) if len(hashes) else 0
        self._shift = max(span.bit_length() - len(hashes).bit_length() - 1, 0)
        self._lasts = np.zeros((span >> self._shift) + 1, np.int32)
        np.maximum.at(
            self._lasts, self._slots(hashes), np.arange(len(hashes), dtype=np.int32)
        )

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        if not len(self._hashes):
            return np.full(len(queries), -1)
        indices = self._lasts.take(self._slots(queries), mode="clip").astype(np.int64)
        indices -= self._hashes[indices] > queries
        candidates = self._hashes[indices]
        indices = (indices + 1) * (candidates == queries) - 1
        unresolved_idx = np.flatnonzero(candidates > queries)
        indices[unresolved_idx] = find(self._hashes, queries[unresolved_idx])
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes - self._hashes[:1]) >> np.uint64(self._shift)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one item to it."""
    return mix64(prefix_hashes * GOLDEN_RATIO + item_hashes)


def hash_words(texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE) -> Ragged:
    """Tokenize the texts and return one row of word hashes per text, in word order."""
    data, offsets = Ragged.from_binary(texts)
    normalized = data.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != _SPACE
    prev_in_word = np.roll(in_word, 1)
    is_boundary = in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    # A word's hash is the sum of its 8-byte chunks, each mixed with its distance to the word's end.
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + (concat_ranges(0, n_chunks) << 3)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    excess_bits = (8 - np.minimum(remaining, 8)) << np.uint64(3)
    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, strides=1)
    sums = np.cumsum(
        mix64((uint64_view[chunk_starts] << excess_bits) ^ (remaining * GOLDEN_RATIO))
    )
    hashes = np.diff(sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))
    return Ragged(hashes, np.searchsorted(starts, offsets))


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no
    words yields none.
    """
    words = hash_words(texts)
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    for _ in range(width - 1):
        words = words.appended(END)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = words.values[starts]
    for offset in range(1, width):
        shingles = extend(shingles, words.values[starts + offset])

    shingles_by_text = Ragged.from_lengths(shingles, counts)
    for row in shingles_by_text.rows():
        row.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[shingles_by_text.offsets[:-1][counts > 0]] = True
    return shingles_by_text.where(is_first_occurrence)

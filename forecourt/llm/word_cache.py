"""Batch text encoding with a word-level cache, so each distinct word is encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import Ragged, concat_ranges

TOKEN_ID = np.dtype("<u4")

# Longer words rarely repeat, and caching them would make memory usage unbounded.
_MAX_CACHED_WORD_BYTES = 32
_LANES = _MAX_CACHED_WORD_BYTES // 8
# Row n pads a key after its first n bytes with 0xFF, which never occurs in UTF-8.
_PADDING = np.triu(
    np.full((_MAX_CACHED_WORD_BYTES + 1, _MAX_CACHED_WORD_BYTES), 0xFF, np.uint8)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """Cache of ``encode_words`` results for up to ``capacity`` words.

    When full, it evicts the newer half, since frequent words tend to appear early. Words are stored
    in an array-backed hash table, so batch lookups do not create a Python object per word.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], capacity: int = 1_000_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._count = 0
        self._slot_bits = capacity.bit_length() + 2
        self._entry_at = np.full(1 << self._slot_bits, -1, np.int32)
        self._keys = np.zeros((capacity, _LANES), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = np.empty(0, TOKEN_ID)

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Encode UTF-8 texts as token ids, starting a new word at each byte set in ``split_mask``.

        The caller must split only at positions where doing so cannot change the token ids.
        """
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        bounds = np.flatnonzero(split_mask)
        words = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return ids.joined(np.searchsorted(bounds, texts.offsets))

    def _look_up(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.from_binary(words)
        keys = _build_cache_keys(word_bytes)
        is_cacheable = word_bytes.lengths <= _MAX_CACHED_WORD_BYTES
        entries = self._entry_at[self._slots_of(keys)]
        is_miss = (entries < 0) | ~is_cacheable
        cached_ids = self._recall(entries[~is_miss])
        if not is_miss.any():
            return cached_ids
        ids, offsets = self._encode_words(words.filter(is_miss).cast(pa.string()))
        new_ids = Ragged(ids.astype(TOKEN_ID, copy=False), offsets)
        self._remember(
            keys[is_miss & is_cacheable],
            new_ids.take(np.flatnonzero(is_cacheable[is_miss])),
        )
        return cached_ids.interleaved(new_ids, is_miss)

    def _recall(self, entries: np.ndarray) -> Ragged:
        starts = self._offsets.take(entries)
        lengths = self._offsets.take(entries + 1) - starts
        return Ragged.from_lengths(
            self._ids.take(concat_ranges(starts, lengths)), lengths
        )

    def _remember(self, keys: np.ndarray, ids: Ragged) -> None:
        if self._count == self._capacity:
            self._count //= 2
            self._entry_at.fill(-1)
            self._enter(np.arange(self._count))
        start = self._count
        n_added = min(len(keys), self._capacity - self._count)
        self._count += n_added
        offsets = self._offsets[start] + ids.offsets[: n_added + 1]
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1]))
        self._ids[offsets[0] : offsets[-1]] = ids.values[: ids.offsets[n_added]]
        self._offsets[start : self._count + 1] = offsets
        self._keys[start : self._count] = keys[:n_added]
        self._enter(np.arange(start, self._count))

    def _enter(self, entries: np.ndarray) -> None:
        """Assign each entry a hash table slot, probing again for entries that collide."""
        while len(entries):
            slots = self._slots_of(self._keys.take(entries, axis=0))
            self._entry_at[slots] = entries
            entries = entries[self._entry_at[slots] != entries]

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        hashes = np.zeros(len(keys), np.uint64)
        for lane in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ lane) * _GOLDEN_RATIO
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self._entry_at.take(slots[pending])
            mismatches = self._keys.take(entries, axis=0) != keys.take(pending, axis=0)
            pending = pending[
                (entries >= 0) & (mismatches.view(f"u{_LANES}")[:, 0] > 0)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._entry_at)
        return slots


def _build_cache_keys(words: Ragged) -> np.ndarray:
    """Pad or truncate each word's bytes to a fixed-width key, stored as a row of uint64 values."""
    padded = np.pad(words.values, (0, _MAX_CACHED_WORD_BYTES))
    windows = np.ndarray(
        len(words.values) + 1, f"V{_MAX_CACHED_WORD_BYTES}", padded, strides=1
    )
    keys = windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _LANES)
    return keys | _PADDING.view(np.uint64).take(words.lengths, axis=0, mode="clip")

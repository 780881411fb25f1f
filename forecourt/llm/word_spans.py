"""Locate word spans in a batch of texts and remove selected words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import Ragged

WHITE_SPACE = b" \t\n\v\f\r"


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``texts.values[starts[i]:ends[i]]``, and ``offsets`` groups the words by text.
    """

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, separators: bytes = WHITE_SPACE) -> "WordSpans":
        texts = Ragged.from_binary(column)
        starts, ends = mask_to_ranges(
            Ragged(~is_one_of(texts.values, separators), texts.offsets)
        )
        return cls(texts, starts.values, ends, starts.offsets)

    def encoded(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the vocabulary."""
        # Words and gaps alternate, so both can be indexed without copying any bytes.
        bounds = np.append(
            np.stack((self.starts, self.ends), axis=1), len(self.texts.values)
        )
        words = Ragged(self.texts.values, bounds).take(2 * np.arange(len(self.starts)))
        encoded = words.to_binary().dictionary_encode()
        return Ragged(
            encoded.indices.to_numpy(), self.offsets
        ), encoded.dictionary.view(pa.string())

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked words and their trailing separators removed."""
        run_starts, run_stops = mask_to_ranges(Ragged(drop_mask, self.offsets))
        next_word_starts = np.append(self.starts, len(self.texts.values))[run_stops]
        gap_ends = np.minimum(
            next_word_starts, self.texts.offsets[run_starts.owners + 1]
        )
        gaps = np.stack((self.starts[run_starts.values], gap_ends), axis=1).reshape(-1)

        # Each text is now a retained segment followed by (gap, retained segment) pairs.
        bounds = np.insert(gaps, 2 * run_starts.offsets, self.texts.offsets)
        keep_indices = np.delete(
            np.arange(len(bounds) - 1), np.arange(1, len(gaps), 2) + run_starts.owners
        )
        segments = Ragged(self.texts.values, bounds).take(keep_indices)
        filtered_texts = segments.joined(
            run_starts.offsets + np.arange(len(self.offsets))
        )
        return filtered_texts.to_binary().view(pa.string())


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Convert possibly overlapping half-open ranges to a boolean mask of length ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_ranges(mask: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the flat start and stop indices of each row's maximal runs of true values."""
    is_set = np.append(mask.values, False)
    prev_is_set = np.roll(is_set, 1)
    edges = is_set != prev_is_set
    edges[mask.offsets] = True
    starts = np.flatnonzero(edges & is_set)
    stops = np.flatnonzero(edges & prev_is_set)
    return Ragged(starts, np.searchsorted(starts, mask.offsets)), stops

"""SetSketch (Ertl, 2021): mergeable, locality-sensitive registers that summarize a set.

Each element generates an exponentially distributed value per register. A register stores the
minimum over all elements, quantized to an integer power of ``_BASE``. The probability that two sets
match on a register approximates their Jaccard similarity, and the sketch of a union can be computed
by merging the individual sketches.
"""

from typing import NamedTuple

import numpy as np

from forecourt.llm.batches import Ragged
from forecourt.llm.hashing import GOLDEN_RATIO, mix64

REGISTER = np.dtype("<u2")

# Base and rate from the paper for two-byte registers, supporting sets of up to 10^20 elements.
_BASE, _RATE = 1.001, 20.0
_REGISTER_BITS, _SPACING_BITS = np.uint64(24), 40
_MAX_DRAWS_PER_STEP = 64
_SEARCH_STEPS = 30


def sketch_sets(sets: Ragged, n_registers: int) -> np.ndarray:
    """Compute a row of ``n_registers`` registers per set of 64-bit hashes (all zero if empty).

    Each element draws values in ascending order, with exponential spacings, and assigns each value
    to a random register. It stops once it exceeds the largest register minimum of its set, so most
    elements of a large set draw only one value.
    """
    minima = np.full((len(sets.lengths), n_registers), np.inf)
    elements = sets.values
    set_indices = sets.owners
    last_values = np.zeros(len(sets.values))
    total_draws = 0
    while len(elements):
        n_draws = min(max(total_draws, 1), _MAX_DRAWS_PER_STEP)
        draw_indices = np.arange(
            total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64
        )
        bits = mix64(elements + (draw_indices * GOLDEN_RATIO)[:, None])
        uniform = ((bits >> _REGISTER_BITS).view(np.int64) + 0.5) * 2.0**-_SPACING_BITS
        values = last_values - np.cumsum(np.log(uniform), axis=0)
        registers = (bits & np.uint64(2**_REGISTER_BITS - 1)) * np.uint64(
            n_registers
        ) >> _REGISTER_BITS
        flat_indices = set_indices * n_registers + registers.view(np.int64)
        np.minimum.at(minima.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))

        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        total_draws += n_draws
    levels = np.floor(1 - np.log(minima / (_RATE * n_registers)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches into the sketches of the corresponding set unions."""
    return np.maximum(left, right)


class SketchPairs(NamedTuple):
    """Per-pair register comparison counts and relative set sizes for Jaccard estimation."""

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    first_share: np.ndarray

    @classmethod
    def compare(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> "SketchPairs":
        masks = (left > right, left < right, left == right)
        return cls(
            *(mask.sum(axis=1) for mask in masks), left_size / (left_size + right_size)
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def probability_higher(
            fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            return -np.log1p(
                (other_fraction * similarity - fraction) * (_BASE - 1) / _BASE
            ) / np.log(_BASE)

        p_higher = probability_higher(self.first_share, 1 - self.first_share)
        p_lower = probability_higher(1 - self.first_share, self.first_share)
        probabilities = np.maximum(
            [p_higher, p_lower, 1 - p_higher - p_lower], np.finfo(float).tiny
        )
        return (
            np.array([self.higher, self.lower, self.equal]) * np.log(probabilities)
        ).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search (log-likelihood is concave)."""
        min_fraction = np.minimum(self.first_share, 1 - self.first_share)
        low = np.zeros(len(min_fraction))
        high = min_fraction / (1 - min_fraction)
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            is_increasing = self.log_likelihood(low + third) < self.log_likelihood(
                high - third
            )
            low = low + third * is_increasing
            high = high - third * ~is_increasing
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Flag pairs whose similarity may reach ``threshold``, using a likelihood-ratio test.

        At most ``false_negative_rate`` of the pairs with that similarity are rejected.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= np.log(false_negative_rate))

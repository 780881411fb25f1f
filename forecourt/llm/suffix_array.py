"""Find runs (maximal repetitions) in a batch of sequences using an enhanced suffix array.

A square, or tandem repeat, is a substring immediately followed by a copy of itself. It is branching
if the next symbol breaks its period, and every square is a left rotation of a branching one (Stoye
and Gusfield, 2002). The two halves of a branching square start suffixes in different children of
one LCP interval, whose depth equals the square's period (Abouelhoda et al., 2004).

All steps are vectorized. For ``n`` symbols, they use ``O(n)`` memory and ``O(n * log(n) ** 2)``
comparisons, no matter how repetitive the input is.
"""

from typing import NamedTuple

import numpy as np

from forecourt.llm.batches import Ragged, ascending, concat_ranges

# Maximum symbols or suffixes processed per step, unless a single item needs more.
_STEP_SIZE = 1 << 20


class Runs(NamedTuple):
    """Maximal periodic intervals ``[start, stop)`` at least twice as long as their smallest period."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def find_runs(rows: Ragged) -> Runs:
    """Return all runs within rows of non-negative symbols, unordered, as offsets into ``rows.values``."""
    # Give each row a disjoint alphabet and surround it with unique sentinels so that comparisons
    # never cross row boundaries. Duplicate rows then cost no more than distinct ones.
    sentinels = np.arange(len(rows.offsets))
    remapped = (
        rows.owners * (int(rows.values.max(initial=0)) + 1)
        + rows.values
        + len(sentinels)
    )
    symbols = np.insert(remapped, rows.offsets, sentinels)

    suffixes, ranks = build_suffix_array(symbols)
    squares = _find_branching_squares(
        suffixes, ranks, build_lcp_array(symbols, suffixes, ranks)
    )
    runs = _rotate_and_merge(symbols, *squares)
    sentinels_before = np.searchsorted(rows.offsets + sentinels, runs.starts)
    return Runs(
        runs.starts - sentinels_before, runs.stops - sentinels_before, runs.periods
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. The last symbol must be unique.

    Each iteration sorts only the suffixes that are still tied, which are few in natural language.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied, keys, depth = np.arange(size), symbols, 1
    while len(tied):
        keys, order = ascending(keys)
        positions = suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[positions] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * size + ranks[positions + depth]
        depth *= 2
    return suffixes, ranks


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    If both are preceded by the same symbol, their LCP is one less than that of the pair starting
    there. Only the remaining, irreducible pairs are compared (Kärkkäinen et al., 2009).
    """
    predecessors = suffixes[ranks - 1]
    positions = np.arange(len(symbols))
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _longest_common_extension(
        symbols, irreducible, predecessors[irreducible], direction=1
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffixes]


def _find_branching_squares(
    suffixes: np.ndarray, ranks: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stop offset and period of every branching square.

    Each nonzero entry of the LCP array ``shared`` splits an LCP interval of that depth between one
    child and its later siblings. Only suffixes on the smaller side probe the other side for a match
    ``depth`` symbols before or after them, so each suffix probes at most ``log2(n)`` times.
    """
    size, padded = len(shared), np.append(shared, 0)
    splits = np.flatnonzero(shared)
    depths = shared[splits]
    starts = size - _find_next_below(padded[::-1], size - splits + 1, depths + 1)
    stops = _find_next_below(padded, splits + 1, depths)

    probe_from_left = splits - starts <= stops - splits
    probe_starts = np.where(probe_from_left, starts, splits)
    counts = np.minimum(splits - starts, stops - splits)
    target_starts = np.where(probe_from_left, splits, starts)
    target_stops = np.where(probe_from_left, stops, splits)

    squares = [np.empty((2, 0), np.int64)]
    for chunk in _split_into_chunks(counts):
        split_idx = np.repeat(chunk, counts[chunk])
        positions = suffixes[concat_ranges(probe_starts[chunk], counts[chunk])]
        depth = depths[split_idx]
        low = target_starts[split_idx]
        high = target_stops[split_idx]
        for candidates in (positions - depth, positions + depth):
            rank = ranks.take(candidates, mode="clip")
            hits = np.flatnonzero((low <= rank) & (rank < high))
            squares.append(
                (
                    np.maximum(positions[hits], candidates[hits]) + depth[hits],
                    depth[hits],
                )
            )
    return tuple(np.concatenate(squares, axis=1))


def _rotate_and_merge(
    symbols: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> Runs:
    """Extend the shortest square at each stop into a run by rotating it left as far as possible.

    Longer squares contained in that run are multiples of its period and are merged into it. The
    rest carry over to the next iteration; the number of iterations is at most logarithmic.
    """
    order = np.lexsort((periods, stops))
    stops = stops[order]
    periods = periods[order]
    runs = [np.empty((3, 0), np.int64)]
    while len(stops):
        is_shortest = np.append(True, stops[1:] != stops[:-1])
        stop = stops[is_shortest]
        period = periods[is_shortest]
        prev_pos = stop - 2 * period - 1
        start = (
            prev_pos
            + 1
            - _longest_common_extension(
                symbols, prev_pos, prev_pos + period, direction=-1
            )
        )
        runs.append((start, stop, period))
        exceeds_run = stops - 2 * periods < start[np.cumsum(is_shortest) - 1]
        stops = stops[exceeds_run]
        periods = periods[exceeds_run]
    return Runs(*np.concatenate(runs, axis=1))


def _longest_common_extension(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length in ``direction`` from each pair of positions, using doubling windows."""
    lengths = (symbols[a] == symbols[b]).astype(np.int64)
    active, n_compared = np.flatnonzero(lengths), 1
    while len(active):
        width = max(min(n_compared, _STEP_SIZE // len(active)), 1)
        offsets = direction * np.arange(n_compared, n_compared + width)
        window_a, window_b = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (a, b)
        )
        mismatches = window_a != window_b
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, n_compared = active[~has_mismatch], n_compared + width
    return lengths


def _find_next_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is below the corresponding limit.

    The last value must be below every limit. Searches that do not match immediately recurse on the
    pairwise minima, which halves the array.
    """
    positions = starts.copy()
    pending = np.flatnonzero(values[starts] >= limits)
    if len(pending):
        minima = values[::2].copy()
        np.minimum(
            minima[: len(values) // 2], values[1::2], out=minima[: len(values) // 2]
        )
        limits = limits[pending]
        pair_starts = 2 * _find_next_below(minima, (starts[pending] + 1) // 2, limits)
        positions[pending] = pair_starts + (values[pair_starts] >= limits)
    return positions


def _split_into_chunks(counts: np.ndarray) -> list[np.ndarray]:
    """Split item indices into chunks whose counts sum to roughly ``_STEP_SIZE``."""
    chunk_ids = (np.cumsum(counts) - counts) // _STEP_SIZE
    return np.split(np.arange(len(counts)), np.flatnonzero(np.diff(chunk_ids)) + 1)

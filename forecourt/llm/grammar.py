"""Re-Pair grammar compression (Larsson and Moffat, 2000) for one shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by new nonterminals. Each pass replaces
all pairs that are frequent at its start, resolving overlaps in favour of the more frequent pair, so
a shard needs about a dozen vectorized passes instead of one iteration per rule.
"""

from typing import NamedTuple

import numpy as np

from forecourt.llm.batches import ascending

# A rule is stored as three integers, so it only saves space if it is used more than three times.
MIN_USES = 4


class Grammar(NamedTuple):
    """A compressed shard. Symbols below ``terminals`` are token ids. Nonterminal ``terminals + i``
    produces the pair ``rules[i]`` and expands to ``expansion_lengths[i]`` ids. Expanding
    ``sequence`` restores the shard.
    """

    terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding symbols outside the range."""
        ends = np.cumsum(self._lengths(self.sequence))
        total_length = int(ends[-1]) if len(ends) else 0
        start, stop, _ = slice(start, stop).indices(total_length)
        ids = np.empty(max(stop - start, 0), "<u4")
        symbols, ends = self.sequence, ends - start
        left, right = np.ascontiguousarray(self.rules.T)
        right_lengths = self._lengths(right)
        while len(symbols):
            if len(ids) < total_length:
                in_range = np.maximum(ends - self._lengths(symbols), 0) < np.minimum(
                    ends, len(ids)
                )
                symbols, ends = symbols[in_range], ends[in_range]
            # A nonterminal is written at the position of its last token id and overwritten later.
            ids[np.minimum(ends, len(ids)) - 1] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rule_ids = np.subtract(
                symbols.take(nonterminal_idx), self.terminals, dtype=np.int64
            )
            symbols = np.concatenate((left.take(rule_ids), right.take(rule_ids)))
            ends = ends.take(nonterminal_idx)
            ends = np.concatenate((ends - right_lengths.take(rule_ids), ends))
        return ids

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        length_lookup = np.append(1, self.expansion_lengths)
        return length_lookup[
            np.maximum(symbols.astype(np.int64) - self.terminals + 1, 0)
        ]


def build_grammar(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Build a grammar by replacing pairs until no new pair can be replaced ``min_uses`` times."""
    terminals = int(ids.max(initial=0)) + 1
    grammar = Grammar(
        terminals, np.empty((0, 2), "<u4"), np.empty(0, np.int64), ids.astype("<u4")
    )
    # Existing pairs never become more frequent, so later passes only check pairs with a new symbol.
    positions = np.arange(len(ids) - 1)
    while len(positions) >= min_uses:
        sequence = grammar.sequence
        n_symbols = terminals + len(grammar.rules)
        positions, pair_ids = _find_frequent_pairs(
            sequence, positions, n_symbols, min_uses
        )
        positions, pair_ids = _drop_overlaps(positions, pair_ids)
        is_frequent = np.bincount(pair_ids) >= min_uses
        mask = is_frequent.take(pair_ids)
        positions = positions[mask]
        new_ids = (np.cumsum(is_frequent) - 1).take(pair_ids[mask])

        sample_positions = np.empty(is_frequent.sum(), np.int64)
        sample_positions[new_ids] = positions
        rules = np.stack(
            (sequence[sample_positions], sequence[sample_positions + 1]), axis=1
        )
        new_ids += n_symbols
        sequence[positions] = new_ids
        grammar = Grammar(
            terminals,
            np.concatenate((grammar.rules, rules)),
            np.concatenate(
                (grammar.expansion_lengths, grammar._lengths(rules).sum(axis=1))
            ),
            _drop_successors(sequence, positions),
        )
        positions -= np.arange(len(positions))
        is_new = _positions_to_mask(positions, len(grammar.sequence))
        positions = np.flatnonzero(is_new[:-1] | is_new[1:])
    return grammar


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted start positions of frequent pairs and pair ids that increase with frequency."""
    keys = np.multiply(sequence.take(positions), n_symbols, dtype=np.int64)
    keys += sequence[1:].take(positions)
    position_bits = len(sequence).bit_length()
    if n_symbols**2 << position_bits < 2**63:
        # Sorting key and position packed into one integer is three times as fast as argsort.
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & (1 << position_bits) - 1
        keys >>= position_bits
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    counts = np.diff(np.flatnonzero(is_boundary))
    frequent_idx = np.flatnonzero(counts >= min_uses)
    pair_ids = np.zeros(len(counts), np.min_scalar_type(2 * len(frequent_idx) + 1))
    pair_ids[frequent_idx[ascending(counts[frequent_idx])[1]]] = (
        np.arange(len(frequent_idx)) + 1
    )

    pair_id_by_position = np.zeros(len(sequence), pair_ids.dtype)
    pair_id_by_position[positions] = np.repeat(pair_ids, counts)
    positions = np.flatnonzero(pair_id_by_position > 0)
    return positions, pair_id_by_position.take(positions)


def _drop_overlaps(
    positions: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select non-overlapping pairs, highest id first, alternating within a run."""
    priority = 2 * pair_ids + (positions.astype(np.uint8) & 1)
    overlaps_next = np.diff(positions) == 1
    prefer_current = overlaps_next & (priority[:-1] > priority[1:])
    prefer_next = overlaps_next & ~prefer_current
    pending = np.ones(len(positions), bool)
    selected = np.zeros(len(positions), bool)
    while pending.any():
        is_local_max = pending.copy()
        is_local_max[:-1] &= ~(prefer_next & pending[1:])
        is_local_max[1:] &= ~(prefer_current & pending[:-1])
        selected |= is_local_max
        pending &= ~is_local_max
        pending[:-1] &= ~(overlaps_next & is_local_max[1:])
        pending[1:] &= ~(overlaps_next & is_local_max[:-1])
    selected = np.flatnonzero(selected)
    return positions.take(selected), pair_ids.take(selected)


def _drop_successors(sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sequence), bool)
    mask[1:][positions] = False
    # Boolean indexing copies contiguous runs, so it is faster than compress() only for long runs.
    return (
        sequence[mask]
        if 16 * len(positions) < len(sequence)
        else sequence.compress(mask)
    )


def _positions_to_mask(positions: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[positions] = True
    return mask

"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history. It has an arc for each word observed after that history, and a
failure arc that backs off to the history without its oldest word. Weights are smoothed with a
hierarchical Dirichlet prior (MacKay and Peto, 1995), which requires only counts:

    P(w | h) = (count(h w) + strength * P(w | shorter h)) / (count(h) + strength)
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from forecourt.llm.batches import ascending, find, numbered
from forecourt.llm.hashing import END, extend

_ROOT = 0
_LANE_TOKENS = 64


class Ngrams(NamedTuple):
    """End positions and hashes of the n-grams of one order in a word stream."""

    ends: np.ndarray
    keys: np.ndarray


def iter_ngrams(words: np.ndarray, order: int) -> Iterator[Ngrams]:
    """Yield the n-grams of orders 1 to ``order`` from a stream of word hashes.

    ``END`` starts the stream and follows each text, so it also serves as the history of a text's
    first word. N-grams never cross this boundary.
    """
    ngrams = Ngrams(np.arange(len(words)), words)
    yield ngrams
    for length in range(1, order):
        can_extend = (
            ngrams.ends < len(words) - 1 if length == 1 else words[ngrams.ends] != END
        )
        ends = ngrams.ends[can_extend] + 1
        ngrams = Ngrams(ends, extend(ngrams.keys[can_extend], words[ends]))
        yield ngrams


class Automaton(NamedTuple):
    """An automaton with log10 probability weights, arcs sorted by ``state * n_labels + label``."""

    order: int
    n_labels: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        The stream is split into lanes for vectorized processing. A state depends only on the last
        ``order - 1`` labels, so each lane starts that many labels early to warm up its state.
        """
        warmup = self.order - 1
        padded = np.pad(labels, (warmup, -len(labels) % _LANE_TOKENS), "edge")
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        weights = np.empty(len(padded))
        for step in range(warmup + _LANE_TOKENS):
            weights[lane_starts + step] = self._advance(
                states, padded[lane_starts + step]
            )
        return weights[warmup : warmup + len(labels)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance states in place, following failure arcs as needed. The root matches any label."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Look up arcs in sorted order for CPU cache locality.
            arc_keys, sort_indices = ascending(
                states[pending] * self.n_labels + labels[pending]
            )
            arc = find(self.arcs, arc_keys)
            pending = pending[sort_indices]
            matched, arc, pending = pending[arc >= 0], arc[arc >= 0], pending[arc < 0]
            weights[matched] += self.arc_weights[arc]
            states[matched] = self.arc_targets[arc]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights


def build_automaton(
    vocabulary: np.ndarray,
    labels: np.ndarray,
    unigram_probs: np.ndarray,
    counts: Iterable[np.ndarray],
    strengths: Sequence[float],
) -> Automaton:
    """Build the part of the model that is reachable from one stream of ``labels``.

    Labels index into ``vocabulary`` (the stream's sorted word hashes) and ``unigram_probs``. For
    each order, ``counts`` has the training counts of the stream's distinct n-grams, sorted by hash.
    """
    order = len(strengths) + 1
    words = vocabulary[labels]
    counts = iter(counts)
    is_end = vocabulary == END
    # These arrays describe the n-grams of the current order, starting with unigrams.
    count = next(counts)
    probs = unigram_probs
    id_by_position = labels
    backoff_states = np.full(len(vocabulary), _ROOT, np.int32)
    states = (
        backoff_states
        if order == 1
        else np.arange(1, len(vocabulary) + 1, dtype=np.int32)
    )
    targets = states

    arcs = [(np.arange(len(vocabulary)), np.log10(probs), targets)]
    failure_arcs = [(np.zeros(1), backoff_states[:1])]
    higher_order_ngrams = iter_ngrams(words, order)
    next(higher_order_ngrams)
    for length, (strength, ngrams) in enumerate(zip(strengths, higher_order_ngrams), 2):
        failure_arcs.append((np.log10(strength / (count + strength)), backoff_states))
        ngram_ids = numbered(ngrams.keys)[1]
        ends = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
        ends[ngram_ids] = ngrams.ends
        history = id_by_position[ends - 1]
        suffix = id_by_position[ends]
        label = labels[ends]

        history_count = count[history]
        count = next(counts)
        probs = (count + strength * probs[suffix]) / (history_count + strength)
        sources = states[history].astype(np.int64)
        backoff_states = states[suffix]
        first_state = sum(len(weights) for weights, _ in failure_arcs)
        states = np.arange(first_state, first_state + len(ends), dtype=np.int32)
        targets = np.where(is_end[label] | (length == order), targets[suffix], states)

        observed = np.flatnonzero(count)
        arc_keys, sort_indices = ascending(
            sources[observed] * len(vocabulary) + label[observed]
        )
        observed = observed[sort_indices]
        arcs.append((arc_keys, np.log10(probs[observed]), targets[observed]))
        id_by_position = np.empty(len(labels), np.int32)
        id_by_position[ngrams.ends] = ngram_ids
    columns = (np.concatenate(column) for column in (*zip(*arcs), *zip(*failure_arcs)))
    return Automaton(order, len(vocabulary), *columns)

"""Vectorized subword segmentation using Viterbi search over batches of equal-length words.

For a unigram model, the best path maximizes the sum of piece scores. A BPE model's scores only
rank its merges, but its output is the unique path in which every adjacent pair of pieces stays
unmerged when BPE is run on that pair alone. The same search finds that path once all other
transitions are masked, so both model types produce the same ids as SentencePiece.
"""

from collections.abc import Iterator

import numpy as np

from forecourt.llm.batches import Ragged, find, concat_ranges
from forecourt.llm.hashing import BEGIN, extend
from forecourt.llm.piece_model import PieceModel, to_code_points, neighbour_keys
from forecourt.llm.word_cache import TOKEN_ID

_BATCH_CHARACTERS = 1 << 17
_NO_PIECE = -1

# A vectorized step costs as much for one word as for this many. Very long words produce smaller
# batches, which are searched sequentially in chunks instead.
_FEWEST_IN_STEP = 32
_STRETCH_CHARACTERS = 1 << 10


def segment_words(words: list[str], model: PieceModel) -> Ragged:
    """Return one row of piece ids for each normalised word."""
    code_points, offsets = to_code_points(words)
    # Split the search at character pairs that occur in no piece, since no piece can span them.
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = find(model.inner_pairs, neighbour_keys(code_points)) < 0
    is_boundary[offsets] = True

    piece_by_end = np.full(len(code_points), _NO_PIECE, np.int32)
    for indices in _equal_length_batches(np.flatnonzero(is_boundary)):
        search = (
            _find_best_paths
            if indices.shape[1] >= _FEWEST_IN_STEP
            else _find_best_paths_sequential
        )
        piece_by_end[indices] = search(
            _build_lattice(code_points[indices], model), model
        )
    pieces = Ragged(piece_by_end, offsets).where(piece_by_end != _NO_PIECE)
    return _apply_unknown_fallback(
        pieces, code_points[piece_by_end == model.unknown_id], model
    )


def _equal_length_batches(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield matrices of character indices, with one row per position and one column per word."""
    lengths = np.diff(bounds)
    for length in np.unique(lengths).tolist():
        starts = bounds[:-1][lengths == length]
        batch_size = max(_BATCH_CHARACTERS // length, 1)
        for batch_start in range(0, len(starts), batch_size):
            yield np.arange(length)[:, None] + starts[
                batch_start : batch_start + batch_size
            ]


def _build_lattice(code_points: np.ndarray, model: PieceModel) -> np.ndarray:
    """Build a lattice of piece ids or ``_NO_PIECE``, indexed by [end, piece length - 1, word]."""
    length, n_words = code_points.shape
    flat, layers = code_points.reshape(-1), []
    ends = np.arange(len(flat))
    hashes = np.full(len(flat), BEGIN)
    while len(ends):
        hashes = extend(hashes, flat[ends])
        key_indices = find(model.keys, hashes)
        matches = np.flatnonzero(key_indices >= 0)
        layers.append(np.full(len(flat), _NO_PIECE, np.int32))
        layers[-1][ends[matches]] = model.key_ids[key_indices[matches]]
        matches = matches[ends[matches] + n_words < len(flat)]
        ends = ends[matches] + n_words
        hashes = hashes[matches]
    layers[0][layers[0] == _NO_PIECE] = model.unknown_id
    return np.stack([layer.reshape(length, n_words) for layer in layers], axis=1)


def _find_best_paths(lattice: np.ndarray, model: PieceModel) -> np.ndarray:
    """Return the id of the piece ending at each position on each word's best path."""
    length, max_piece_length, n_words = lattice.shape
    word_indices = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    last_piece = np.full((length + 1, n_words), model.unknown_id, np.int32)
    backpointers = np.zeros((length + 1, n_words), np.int32)
    for end in range(1, length + 1):
        # Order candidates longest first so that ties resolve to the longer piece.
        candidates = lattice[end - 1, ::-1]
        rows, columns = np.nonzero(candidates != _NO_PIECE)
        pieces = candidates[rows, columns]
        starts = end - max_piece_length + rows
        scores = best_scores[starts, columns] + model.scores[pieces]
        if model.merges:
            scores[
                ~_is_valid_transition(last_piece[starts, columns], pieces, model)
            ] = -np.inf
        path_scores = np.full(candidates.shape, -np.inf)
        path_scores[rows, columns] = scores
        best_rows = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end] = (
            path_scores[best_rows, word_indices],
            candidates[best_rows, word_indices],
        )
        backpointers[end] = end - max_piece_length + best_rows

    piece_by_end = np.full((length, n_words), _NO_PIECE, np.int32)
    ends = np.full(n_words, length)
    while len(word_indices):
        piece_by_end[ends - 1, word_indices] = last_piece[ends, word_indices]
        ends = backpointers[ends, word_indices]
        ends, word_indices = ends[ends > 0], word_indices[ends > 0]
    return piece_by_end


def _find_best_paths_sequential(lattice: np.ndarray, model: PieceModel) -> np.ndarray:
    """Compute the same result as :func:`_find_best_paths` sequentially, for small batches.

    Takes a few microseconds per character regardless of batch size. Valid transitions are
    precomputed for each chunk before it is traversed.
    """
    length, max_piece_length, n_words = lattice.shape
    flat_lattice = lattice.transpose(2, 0, 1).reshape(-1, max_piece_length)
    # The extra element at index -1 is a sentinel for the start of every word.
    best_scores = [-np.inf] * len(flat_lattice) + [0.0]
    backpointers = [0] * (len(flat_lattice) + 1)
    for chunk_start in range(0, len(flat_lattice), _STRETCH_CHARACTERS):
        ends, rows = np.nonzero(
            flat_lattice[chunk_start : chunk_start + _STRETCH_CHARACTERS, ::-1]
            != _NO_PIECE
        )
        ends, layers = ends + chunk_start, max_piece_length - 1 - rows
        pieces, starts = flat_lattice[ends, layers], ends - layers
        prev_ends = np.where(starts % length > 0, starts - 1, -1)
        allowed = np.ones((len(pieces), max_piece_length), bool)
        if model.merges:
            prev_pieces = flat_lattice[prev_ends]
            pairs = np.nonzero((prev_pieces != _NO_PIECE) & (prev_ends >= 0)[:, None])
            allowed[pairs] = _is_valid_transition(
                prev_pieces[pairs], pieces[pairs[0]], model
            )
        edges = (
            column.tolist()
            for column in (ends, layers, prev_ends, model.scores[pieces])
        )
        for end, layer, prev_end, score, can_follow in zip(*edges, allowed.tolist()):
            if (
                can_follow[backpointers[prev_end]]
                and best_scores[prev_end] + score > best_scores[end]
            ):
                best_scores[end], backpointers[end] = (
                    best_scores[prev_end] + score,
                    layer,
                )

    piece_by_end = np.full(len(flat_lattice), _NO_PIECE, np.int32)
    end = len(flat_lattice) - 1
    while end >= 0:
        piece_by_end[end] = flat_lattice[end, backpointers[end]]
        end -= backpointers[end] + 1
    return piece_by_end.reshape(n_words, length).T


def _is_valid_transition(
    left: np.ndarray, right: np.ndarray, model: PieceModel
) -> np.ndarray:
    n_pieces = len(model.scores)
    pairs, inverse = np.unique(
        left.astype(np.int64) * n_pieces + right, return_inverse=True
    )
    return model.merges.stay_apart(*np.divmod(pairs, n_pieces))[inverse]


def _apply_unknown_fallback(
    pieces: Ragged, unknown_chars: np.ndarray, model: PieceModel
) -> Ragged:
    """Apply byte fallback to unknown characters, or collapse each run to one id if unsupported."""
    is_unknown = pieces.values == model.unknown_id
    counts = np.ones(len(is_unknown), np.int64)
    if model.byte_ids is None:
        counts[1:] = ~(is_unknown[1:] & is_unknown[:-1]) | (np.diff(pieces.owners) > 0)
    else:
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
    token_ids = Ragged.from_lengths(
        np.repeat(pieces.values, counts).astype(TOKEN_ID), counts
    )
    if model.byte_ids is not None:
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        indices = concat_ranges(token_ids.offsets[:-1][is_unknown], counts[is_unknown])
        token_ids.values[indices] = model.byte_ids[utf8_bytes]
    return token_ids.joined(pieces.offsets)

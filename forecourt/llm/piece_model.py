"""Parse a SentencePiece model file into arrays for batched encoding."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from forecourt.llm.batches import Ragged, find
from forecourt.llm.corpus import PathLike
from forecourt.llm.hashing import BEGIN, extend

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX = 1, 2, 3, 3, 24
_UNIGRAM, _BPE, _NORMAL, _USER_DEFINED, _UNUSED = 1, 2, 1, 4, 5

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0


class Merges(NamedTuple):
    """The BPE merge steps that build each piece from its characters.

    Before merge number ``step``, a piece's first and last parts are ``firsts[piece, step]`` and
    ``lasts[piece, step]``. ``step_scores[piece, step]`` is that merge's score, or -inf if there is
    no such merge. ``pairs`` holds ``left * n_pieces + right`` for every mergeable pair of pieces.
    """

    step_scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair as the same two pieces.

        Replays both pieces' merges in order and checks whether a cross-boundary merge comes first.
        """
        n_pieces, width = self.step_scores.shape
        scores, first_parts, last_parts = (table.reshape(-1) for table in self[:3])
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_pos = left.astype(np.int64) * width
        right_pos = right.astype(np.int64) * width
        while len(pending):
            pair_indices = find(
                self.pairs,
                last_parts[left_pos].astype(np.int64) * n_pieces
                + first_parts[right_pos],
            )
            boundary_scores = self.pair_scores[pair_indices]
            left_scores = scores[left_pos]
            right_scores = scores[right_pos]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_scores, right_scores) > -np.inf)
            )
            left_first = (left_scores >= right_scores)[active]
            left_pos = left_pos[active] + left_first
            right_pos = right_pos[active] + ~left_first
            pending = pending[active]
        return is_separate


class PieceModel(NamedTuple):
    """Array representation of a SentencePiece model.

    ``keys`` holds the sorted hashes of all pieces and their prefixes. ``key_ids`` holds each key's
    piece id, or -1 for a prefix that is not itself a piece. ``merges`` is None for unigram models,
    and ``byte_ids`` is None for models without byte fallback.
    """

    serialized: bytes
    keys: np.ndarray
    key_ids: np.ndarray
    scores: np.ndarray
    merges: Merges | None
    inner_pairs: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: Ragged

    @classmethod
    def load(cls, path: PathLike) -> "PieceModel":
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Read a unigram or BPE model whose pieces each lie within one word."""
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_parse_protobuf_fields(serialized))
        trainer_spec = dict(
            _parse_protobuf_fields(
                b"".join(value for field, value in fields if field == _TRAINER)
            )
        )
        types = [
            dict(_parse_protobuf_fields(v)).get(_PIECE_TYPE, _NORMAL)
            for f, v in fields
            if f == _PIECES
        ]
        pieces = processor.id_to_piece(list(range(len(types))))
        ids = {piece: i for i, piece in enumerate(pieces) if types[i] == _NORMAL}
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or {_USER_DEFINED, _UNUSED}.intersection(types)
            or any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids)
        ):
            raise ValueError(
                "the model must be unigram or BPE, with plain pieces within words"
            )

        scores = np.array(processor.get_score(list(range(len(pieces)))))
        scores[processor.unk_id()] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        merges = None
        if model_type == _BPE:
            merges, ids = _replay_merges(ids, scores)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        has_byte_fallback = processor.unk_id() not in byte_ids

        surfaces = [
            piece.encode() if t == _NORMAL else b"" for piece, t in zip(pieces, types)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        code_points = to_code_points(list(ids))
        is_same_piece = code_points.owners[1:] == code_points.owners[:-1]
        return cls(
            serialized,
            *_prefix_keys(code_points, np.array(list(ids.values()), np.int32)),
            scores,
            merges,
            np.unique(neighbour_keys(code_points.values)[is_same_piece]),
            processor.unk_id(),
            np.array(byte_ids) if has_byte_fallback else None,
            Ragged.from_binary(pa.array(surfaces, pa.binary())),
        )


def to_code_points(texts: list[str]) -> Ragged:
    values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged.from_lengths(values, [len(text) for text in texts])


def neighbour_keys(code_points: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent code points into a 64-bit key."""
    return code_points[:-1].astype(np.int64) << 32 | code_points[1:]


def _prefix_keys(pieces: Ragged, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, key_ids = [], []
    rows = np.arange(len(ids))
    hashes = np.full(len(ids), BEGIN)
    for length in range(1, pieces.lengths.max() + 1):
        hashes = extend(hashes, pieces.values[pieces.offsets[rows] + length - 1])
        is_complete = pieces.lengths[rows] == length
        keys.append(hashes)
        key_ids.append(np.where(is_complete, ids[rows], -1))
        rows = rows[~is_complete]
        hashes = hashes[~is_complete]
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    piece_ids = np.full(len(unique_keys), -1, np.int32)
    np.maximum.at(piece_ids, inverse, np.concatenate(key_ids))
    return unique_keys, piece_ids


def _replay_merges(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[Merges, dict[str, int]]:
    """Run BPE on every piece and return the merge tables and the reachable pieces."""
    if not all(character in ids for piece in ids for character in piece):
        raise ValueError("every character of a BPE piece must be a piece itself")
    score_by_piece = {piece: float(scores[i]) for piece, i in ids.items()}
    shape = len(scores), max(map(len, ids))
    step_scores = np.full(shape, -np.inf, np.float32)
    first_parts, last_parts = (np.indices(shape, np.int32)[0] for _ in range(2))
    reachable, pairs = {}, {}
    for piece, i in ids.items():
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                pairs[ids[piece[:split]] * len(scores) + ids[piece[split:]]] = (
                    score_by_piece[piece]
                )
        parts = list(piece)
        for step in range(len(piece) - 1):
            merge_scores = [
                score_by_piece.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
            ]
            best_pos = merge_scores.index(max(merge_scores))
            if merge_scores[best_pos] == -np.inf:
                break
            step_scores[i, step] = merge_scores[best_pos]
            first_parts[i, step], last_parts[i, step] = ids[parts[0]], ids[parts[-1]]
            parts[best_pos : best_pos + 2] = [parts[best_pos] + parts[best_pos + 1]]
        else:
            reachable[piece] = i
    keys = np.array(sorted(pairs), np.int64)
    # The trailing -inf is a sentinel for lookups that find no pair.
    pair_scores = np.array(
        [*(pairs[key] for key in keys.tolist()), -np.inf], np.float32
    )
    return Merges(step_scores, first_parts, last_parts, keys, pair_scores), reachable


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[offset : offset + size]
            offset += size

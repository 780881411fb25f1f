"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.batches import Ragged
from forecourt.llm.corpus import PathLike
from forecourt.llm.word_cache import TOKEN_ID, WordCache

_Encode = Callable[[pa.Array], Ragged]

# Pre-tokenizer regex used by word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Steps known to process words independently, listed as the fields a definition must match.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLITTERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

_DELIMITERS = ".,;:!?#$%&*\n"
_WORDS_PER_CALL = 256
_TEXTS_PER_CALL = 16

# Words that the byte-level pre-tokenizer never splits, regardless of Unicode version.
_LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# The symbol for byte 0xFF, which never occurs in valid UTF-8.
_WORD_SEPARATOR = "\xff"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the id that is appended to every document.

    The definition is serialized with the job, so only the driver needs the file.
    """

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: PathLike, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text("utf-8"), end_id)


class Encoder:
    """Encodes texts to the same ids as ``tokenizers``, without its added special tokens.

    If the tokenizer processes words independently, each distinct word is encoded once and cached,
    which is several times faster than tokenizing the full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id

        definition = json.loads(vocabulary.definition)
        self._cache = (
            WordCache(self._encode_words) if _is_wordwise(definition) else None
        )
        if self._cache:
            # Each word has one boundary marker: a suffix on its last token, or a space on its first.
            self._suffix = definition["model"].get("end_of_word_suffix")
            tokens = definition["model"]["vocab"]
            self._is_marked = np.zeros(max(tokens.values()) + 1, bool)
            self._is_marked[
                [i for t, i in tokens.items() if (self._suffix or "Ġ") in t]
            ] = True
            self._merger = (
                _DirectWordEncoder(self._tokenizer)
                if _DirectWordEncoder.suits(definition)
                else None
            )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text, each terminated by ``end_id``."""
        if not self._cache:
            return self._encode_each(texts).appended(self._end_id)
        data = Ragged.from_binary(texts)
        return self._cache.encode(data, _word_starts(data.values)).appended(
            self._end_id
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        return _encode_with_tokenizer(
            self._tokenizer, texts.to_numpy(zero_copy_only=False).tolist()
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        def encode_fallback(remaining: pa.Array) -> Ragged:
            return _encode_by_pattern(
                remaining, r"^ \pL+$", self._encode_plain_words, self._encode_each
            )

        if not self._merger:
            return encode_fallback(words)
        return _encode_by_pattern(
            words, _LATIN_WORD_PATTERN, self._merger.encode, encode_fallback
        )

    def _encode_plain_words(self, words: pa.Array) -> Ragged:
        """Encode words in concatenated batches, then split the ids at word-boundary tokens."""
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        joined_words = (
            Ragged.from_binary(words)
            .joined(batch_offsets)
            .to_binary()
            .cast(pa.string())
        )
        ids = self._encode_each(joined_words).values
        boundaries = np.flatnonzero(self._is_marked[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return Ragged(ids, offsets)


class _DirectWordEncoder:
    """Encodes already-split words directly with a byte-level tokenizer's model.

    This skips pre-tokenization, which costs more than the BPE merges. Words are batched into one
    string, each terminated by a separator that appears in no merge rule.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model_only = Tokenizer(tokenizer.model)
        self._fence_id = tokenizer.token_to_id(_WORD_SEPARATOR)
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        is_printable = np.isin(
            np.arange(256), [ord(symbol) for symbol in ByteLevel.alphabet()]
        )
        self._symbols = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")

    @staticmethod
    def suits(definition: dict) -> bool:
        model = definition["model"]
        whole_word_options = (
            "end_of_word_suffix",
            "continuing_subword_prefix",
            "ignore_merges",
        )
        return (
            not definition["normalizer"]
            and not any(map(model.get, whole_word_options))
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and not any(_WORD_SEPARATOR in "".join(merge) for merge in model["merges"])
        )

    def encode(self, words: pa.Array) -> Ragged:
        data, offsets = Ragged.from_binary(words).appended(ord(_WORD_SEPARATOR))
        symbols = self._symbols[data].tobytes().decode("utf-16-le")
        bounds = [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(data)]
        ids = _encode_with_tokenizer(
            self._model_only, [symbols[a:b] for a, b in pairwise(bounds)]
        ).values
        is_separator = ids == self._fence_id
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    """Encode texts in small batches to limit memory, since ``tokenizers`` stores a string per token."""
    rows = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL]
        rows += [
            e.ids for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    ids = np.fromiter(chain.from_iterable(rows), TOKEN_ID)
    return Ragged.from_lengths(ids, [len(row) for row in rows])


def _encode_by_pattern(
    words: pa.Array, pattern: str, encode_matched: _Encode, encode_unmatched: _Encode
) -> Ragged:
    matches = pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
    return encode_unmatched(words.filter(~matches)).interleaved(
        encode_matched(words.filter(matches)), matches
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether splitting texts at :func:`_word_starts` is guaranteed to preserve token ids."""

    def get_steps(stage: str) -> list[dict]:
        step = definition[stage]
        return step.get(stage.replace("_", "") + "s", [step]) if step else []

    def matches(step: dict, fields: dict) -> bool:
        return all(step.get(name) == value for name, value in fields.items())

    pre_tokenizers = get_steps("pre_tokenizer")
    return (
        matches(definition["model"], {"type": "BPE", "dropout": None})
        and all(
            any(matches(s, f) for f in _WORDWISE_NORMALIZERS)
            for s in get_steps("normalizer")
        )
        and any(
            len(f) == len(pre_tokenizers) and all(map(matches, pre_tokenizers, f))
            for f in _WORDWISE_SPLITTERS
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and matches(token, {"lstrip": False, "rstrip": False, "single_word": False})
            for token in definition["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: spaces after non-whitespace, delimiters after an ASCII letter,
    and ASCII letters after a newline that follows a visible ASCII character.
    """

    def build_mask(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(raw.translate(table), bool)

    raw = data.tobytes()
    starts = np.zeros(len(data), bool)
    starts[1:] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    multibyte_ends = np.flatnonzero(starts[1:] & (data[:-1] > 127))
    endings = data[multibyte_ends - 1].astype(np.int64) << 8 | data[multibyte_ends]
    starts[multibyte_ends[np.isin(endings, _WIDE_SPACE_ENDINGS)] + 1] = False
    is_letter = build_mask(string.ascii_letters)
    starts[1:] |= build_mask(_DELIMITERS)[1:] & is_letter[:-1]
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    starts[line_starts] |= (
        is_letter[line_starts]
        & (data[line_starts - 2] > ord(" "))
        & (data[line_starts - 2] < 127)
    )
    return starts


# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]

"""Array-backed stripes for one task: build them from text, partition them by shard, and merge them.

A stripe maps each word that follows a prefix to its count. Each entry represents a phrase, which
keys a stripe in the next level, forming a trie. Prefixes are therefore never materialized, and a
serialized entry is little more than its last word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import ArrayLike

from forecourt.llm.batches import (
    Ragged,
    compress,
    decompress,
    find,
    numbered,
    concat_ranges,
)
from forecourt.llm.hashing import BEGIN, extend, hash_words
from forecourt.llm.word_spans import WordSpans, is_one_of

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

SHARD_PAYLOAD_SCHEMA = (
    "shard long, spellings binary, lengths binary, counts binary, followers binary"
)
STRIPE_SCHEMA = "lang string, prefix string, total long, next map<string, long>"


class Level(NamedTuple):
    """One trie level: the entries of all stripes with the same prefix length, grouped by stripe.

    Entry ``i`` records that ``vocabulary[words[i]]`` occurs ``counts[i]`` times after the phrase at
    entry ``prefixes[i]`` of the previous level. The first level holds languages instead of words,
    with their total word counts. An entry whose count is stored in another shard has a count of 0.
    """

    prefixes: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def build_stripes(batch: pa.RecordBatch, max_words: int) -> list[Level]:
    """Build stripes for all phrases in the lowercased ``text``, per ``lang``."""
    spans = WordSpans.of(pc.ascii_lower(batch["text"]), b" \t" + SEGMENT_DELIMITERS)
    (words, vocabulary), remaining_words = spans.encoded(), _count_remaining_words(
        spans
    )
    languages = batch["lang"].dictionary_encode()
    level, entries = _aggregate_level(
        0, languages.indices.to_numpy()[words.owners], languages.dictionary
    )
    levels = [level]
    starts = np.arange(len(remaining_words))
    for length in range(max_words):
        extendable = np.flatnonzero(remaining_words[starts] > length)
        starts = starts[extendable]
        level, entries = _aggregate_level(
            entries[extendable], words.values[starts + length], vocabulary
        )
        levels.append(level)
    return levels


def merge_stripes(payloads: pa.Table, min_count: int = 1) -> list[Level]:
    """Sum the payloads' stripes element-wise, pruning those of prefixes rarer than ``min_count``."""

    def decompress_column(name: str) -> Ragged:
        rows = [decompress(frame) for frame in payloads[name].to_pylist()]
        return Ragged.from_lengths(np.concatenate(rows), [len(row) for row in rows])

    text = b"".join(map(zstandard.decompress, payloads["spellings"].to_pylist()))
    word_bytes = Ragged.from_lengths(
        np.frombuffer(text, np.uint8), decompress_column("lengths").values
    )
    counts, (n_children, offsets) = decompress_column("counts").values.view(
        "<i8"
    ), decompress_column("followers")

    # Payloads are in breadth-first order: languages first, then the children of each entry in turn.
    child_offsets = np.append(0, np.cumsum(n_children, dtype=np.int64))
    first_child = child_offsets[:-1] + np.repeat(
        offsets[1:] - child_offsets[offsets[1:]], np.diff(offsets)
    )
    frontier = concat_ranges(offsets[:-1], np.diff(offsets - child_offsets[offsets]))
    prefixes = 0
    levels = []
    while len(frontier):
        encoded = (
            word_bytes.take(frontier).to_binary().view(pa.string()).dictionary_encode()
        )
        words = encoded.indices.to_numpy()
        level, entries = _aggregate_level(
            prefixes, words, encoded.dictionary, counts[frontier]
        )
        levels.append(level)
        to_expand = np.flatnonzero(
            ((level.counts >= min_count) | (level.counts == 0))[entries]
        )
        sizes = n_children[frontier[to_expand]].astype(np.int64)
        frontier = concat_ranges(first_child[frontier[to_expand]], sizes)
        prefixes = np.repeat(entries[to_expand], sizes)
    return levels


def phrase_hashes(levels: list[Level]) -> Iterator[np.ndarray]:
    """Yield per-level hashes of each entry's language and phrase, deterministic across tasks."""
    hashes, vocabulary = np.array([BEGIN]), None
    for level in levels:
        if level.vocabulary is not vocabulary:
            vocabulary, (part_hashes, offsets) = level.vocabulary, hash_words(
                level.vocabulary
            )
            word_hashes = np.diff(
                np.append(np.uint64(0), np.cumsum(part_hashes))[offsets]
            )
        hashes = extend(hashes[level.prefixes], word_hashes[level.words])
        yield hashes


def to_shard_payloads(
    levels: list[Level], heavy_hashes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Partition the entries into one compressed row per non-empty shard.

    A stripe is co-located with its parent entry, unless the parent is a language or a phrase in
    ``heavy_hashes``. Its entries are then hash-partitioned individually, each with its own subtree.
    """
    owners = [np.zeros(1, np.int64)]
    is_heavy = np.ones(1, bool)
    for level, hashes in zip(levels, phrase_hashes(levels)):
        reassigned = np.flatnonzero(is_heavy[level.prefixes])
        shards = owners[-1][level.prefixes]
        shards[reassigned] = (hashes[reassigned] >> 32) * n_shards >> 32
        is_heavy = np.full(len(hashes), level is levels[0])
        is_heavy[reassigned] |= find(heavy_hashes, hashes[reassigned]) >= 0
        owners.append(shards)

    # Traverse bottom-up, since a shard also needs the ancestors of each entry it owns.
    columns, parent_keys = [], np.empty(0, np.int64)
    for level, owner in zip(reversed(levels), reversed(owners)):
        remote_keys = np.unique(
            parent_keys[parent_keys >> 32 != owner[parent_keys.astype(np.int32)]]
        )
        keys = np.sort(np.append(owner << 32 | np.arange(len(owner)), remote_keys))
        shards = keys >> 32
        entries = keys.astype(np.int32)
        level_columns = {
            "shard": shards.astype(np.min_scalar_type(n_shards)),
            "word": level.vocabulary.take(level.words[entries]),
            "count": level.counts[entries] * (owner[entries] == shards),
            "followers": np.diff(
                np.searchsorted(parent_keys, keys), append=len(parent_keys)
            ).astype("u4"),
        }
        columns.insert(0, pa.record_batch(level_columns))
        parent_keys = shards << 32 | level.prefixes[entries]
    columns = pa.concat_batches(columns)
    return _serialize_payloads(
        columns.take(np.argsort(columns["shard"], kind="stable"))
    )


def filter_frequent_stripes(levels: list[Level], min_count: int) -> pa.Table:
    """Return a row per phrase that is frequent or has frequent next words, omitting rare next words."""
    languages = levels[0].vocabulary.take(levels[0].words)
    frontier = np.arange(len(languages))
    phrases = pa.array([""] * len(languages))
    tables = []
    empty_level = Level(*np.empty((3, 0), np.int64), languages)
    for level, next_level in zip(levels, [*levels[1:], empty_level]):
        frequent = np.flatnonzero(next_level.counts >= min_count)
        offsets = np.append(
            np.searchsorted(next_level.prefixes[frequent], frontier), len(frequent)
        )
        words = next_level.vocabulary.take(next_level.words[frequent])
        totals = level.counts[frontier]
        next_counts = pa.MapArray.from_arrays(
            offsets.astype(np.int32), words, next_level.counts[frequent]
        )
        columns = {
            "lang": languages,
            "prefix": phrases,
            "total": totals,
            "next": next_counts,
        }
        tables.append(pa.table(columns).filter((totals > 0) | (np.diff(offsets) > 0)))

        to_expand = np.flatnonzero(
            (next_level.counts >= min_count) | (next_level.counts == 0)
        )
        parents = np.searchsorted(frontier, next_level.prefixes[to_expand])
        last_words = next_level.vocabulary.take(next_level.words[to_expand])
        phrases = pc.binary_join_element_wise(phrases.take(parents), last_words, " ")
        frontier = to_expand
        languages = languages.take(parents)
        phrases = pc.ascii_ltrim(phrases, " ")
    return pa.concat_tables(tables).combine_chunks()


def _aggregate_level(
    prefixes: ArrayLike, words: np.ndarray, vocabulary: pa.Array, counts: ArrayLike = 1
) -> tuple[Level, np.ndarray]:
    """Sum counts by (prefix, word), returning the level and each occurrence's entry index."""
    word_bits = len(vocabulary).bit_length()
    keys, entries = numbered(np.left_shift(prefixes, word_bits, dtype=np.int64) | words)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, entries, counts)
    prefixes = keys >> word_bits
    words = keys & ((1 << word_bits) - 1)
    return (
        Level(prefixes.astype(np.int32), words.astype(np.int32), sums, vocabulary),
        entries,
    )


def _count_remaining_words(spans: WordSpans) -> np.ndarray:
    """For each word, count the words remaining in its segment, including itself."""
    delimiter_positions = np.flatnonzero(
        is_one_of(spans.texts.values, SEGMENT_DELIMITERS)
    )
    offsets = np.sort(
        np.concatenate(
            (np.searchsorted(spans.starts, delimiter_positions), spans.offsets)
        )
    )
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(spans.starts))


def _serialize_payloads(entries: pa.RecordBatch) -> pa.RecordBatch:
    shards = entries["shard"].to_numpy()
    word_bytes = Ragged.from_binary(entries["word"])
    offsets = np.flatnonzero(np.diff(shards.astype(np.int64), prepend=-1, append=-2))

    def compress_column(values: np.ndarray, per_entry: int = 1) -> pa.Array:
        return pa.array(
            map(compress, Ragged(values, per_entry * offsets).rows()), pa.binary()
        )

    zstd_compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "shard": shards[offsets[:-1]].astype(np.int64),
            "spellings": pa.array(
                map(zstd_compress, word_bytes.joined(offsets).rows()), pa.binary()
            ),
            "lengths": compress_column(word_bytes.lengths),
            "counts": compress_column(
                entries["count"].to_numpy().view("<u4"), per_entry=2
            ),
            "followers": compress_column(entries["followers"].to_numpy()),
        }
    )

"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block is a sliding window over a text's words. Blocks overlap by half, so every notice is fully
contained in some block regardless of line wrapping. A block matches a template if it contains
enough of the template's tokens. As in PPJoin (Xiao et al., 2008), tokens are ordered by corpus
frequency, and the length, prefix and positional filters prune only pairs that cannot match.

Long templates are tokenized into distinct words to tolerate minor rewording. Short templates use
bigrams instead, because a few words can co-occur in ordinary prose by chance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from forecourt.llm.batches import Ragged, find, slice_batches
from forecourt.llm.corpus import select_texts
from forecourt.llm.hashing import ALPHANUMERIC_TABLE, END, extend, hash_words
from forecourt.llm.license_texts import PHRASES, TEMPLATES
from forecourt.storage.scratch import materialize, workspace

_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<word: long, phrase: int>>, "
    "blocks array<struct<start: long, tokens: array<int>>>"
)


def _words(labelled_texts: Sequence[tuple[str, str]]) -> Ragged:
    return hash_words(
        pa.array([text for _, text in labelled_texts]), ALPHANUMERIC_TABLE
    )


@dataclass(frozen=True)
class LicenseRules:
    """Licence matching rules. ``phrases`` and ``templates`` hold ``(label, text)`` pairs.

    A block of ``2 * block_step`` words starts every ``block_step`` words. It matches a template if
    it contains at least ``percent`` of the template's distinct words, or of its bigrams when there
    are fewer than ``min_loose_words`` distinct words. Templates are limited to ``block_step``
    words; use ``license_texts.split_texts`` to build templates from longer texts.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    percent: int = 90
    block_step: int = 32
    min_loose_words: int = 12

    def __post_init__(self):
        if not (self.phrases and self.templates and 0 < self.percent <= 100):
            raise ValueError(
                "a scan needs phrases, templates and a percentage in (0, 100]"
            )
        if not _words([*self.phrases, *self.templates]).lengths.all():
            raise ValueError("every phrase and template needs a word")
        if _words(self.templates).lengths.max() > self.block_step:
            raise ValueError("a template may have at most block_step words")


def scan_licenses(
    documents: DataFrame, rules: LicenseRules = LicenseRules()
) -> DataFrame:
    """Scan each row's text for licence phrases and template matches.

    Words are split on ASCII control characters, spaces and punctuation, with A-Z lower-cased, and
    are indexed from 0. The output columns are:

    - ``doc_id``, ``n_words``: the document id and word count.
    - ``n_base``: the number of phrase occurrences.
    - ``first_word``, ``last_word``: start positions of the first and last occurrence, or null.
    - ``base_labels``: labels of the matched phrases, sorted and comma-separated.
    - ``labels``: labels of the matched phrases and templates, in the same format.
    - ``score``: 1 if a phrase matches, otherwise the highest containment of a matched template,
      or 0 if nothing matches.
    - ``matches``: all block-template matches.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and null ids each
    produce an output row, and empty input gives empty output. Other columns are ignored.
    """
    template_hashes = [
        _extract_tokens(words, rules) for words in _words(rules.templates).rows()
    ]
    vocabulary = np.unique(np.concatenate(template_hashes))
    templates = [find(vocabulary, tokens) for tokens in template_hashes]
    with workspace(documents.sparkSession) as persist_result:
        min_tokens = min(_min_overlap(len(tokens), rules) for tokens in templates)
        scanned = _scan_texts(select_texts(documents), vocabulary, min_tokens, rules)
        scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
        blocks = scanned.select("row", inline("blocks"))
        match = struct("start", "label", "containment")
        matches = _match_templates(blocks, templates, len(vocabulary), rules).groupBy(
            "row"
        )
        matches = matches.agg(sort_array(collect_list(match)).alias("matches"))

        phrase_labels = lit([label for label, _ in rules.phrases])
        base_labels = transform(
            array_distinct("places.phrase"), lambda i: phrase_labels[i]
        )
        has_phrase = (F.size("places") > 0).cast("double")
        joined = scanned.join(matches, "row", "left")
        joined = joined.withColumn("matches", coalesce("matches", array()))
        return persist_result(
            joined.select(
                "doc_id",
                "n_words",
                F.size("places").cast("long").alias("n_base"),
                array_min("places.word").alias("first_word"),
                array_max("places.word").alias("last_word"),
                _listed(base_labels).alias("base_labels"),
                _listed(concat(base_labels, "matches.label")).alias("labels"),
                greatest(array_max("matches.containment"), has_phrase).alias("score"),
                "matches",
            )
        )


def _extract_tokens(words: np.ndarray, rules: LicenseRules) -> np.ndarray:
    is_short = len(words) > 1 and len(np.unique(words)) < rules.min_loose_words
    return np.unique(extend(words[:-1], words[1:]) if is_short else words)


def _min_overlap(size: int, rules: LicenseRules) -> int:
    return -(-size * rules.percent // 100)


def _listed(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _scan_texts(
    texts: DataFrame, vocabulary: np.ndarray, min_tokens: int, rules: LicenseRules
) -> DataFrame:
    """Extract phrase positions and each block's template tokens in a single pass."""
    phrases = _words(rules.phrases)
    step = rules.block_step

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = hash_words(batch["text"], ALPHANUMERIC_TABLE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.lengths,
                    "places": _find_phrase_positions(words, phrases),
                    "blocks": _extract_candidate_blocks(
                        words, vocabulary, step, min_tokens
                    ),
                }
            )

    return texts.mapInArrow(scan, _SCAN_SCHEMA)


def _find_phrase_positions(words: Ragged, phrases: Ragged) -> pa.Array:
    row_indices, match_starts = words.owners, []
    for phrase in phrases.rows():
        starts = np.flatnonzero(words.values == phrase[0])
        starts = starts[starts + len(phrase) <= words.offsets[row_indices[starts] + 1]]
        candidates = words.values[starts[:, None] + np.arange(len(phrase))]
        match_starts.append(starts[(candidates == phrase).all(axis=1)])
    by_phrase = Ragged.from_lengths(
        np.concatenate(match_starts), [len(starts) for starts in match_starts]
    )
    order = np.argsort(by_phrase.values)
    starts, phrase_ids = by_phrase.values[order], by_phrase.owners[order].astype(
        np.int32
    )
    columns = [starts - words.offsets[row_indices[starts]], phrase_ids]
    positions = pa.StructArray.from_arrays(columns, ["word", "phrase"])
    return Ragged(positions, np.searchsorted(starts, words.offsets)).to_lists()


def _extract_candidate_blocks(
    words: Ragged, vocabulary: np.ndarray, step: int, min_tokens: int
) -> pa.Array:
    """Return each text's blocks that contain at least ``min_tokens`` distinct vocabulary tokens.

    A bigram is assigned to the blocks that contain its first word.
    """
    next_words = np.roll(words.values, -1)
    next_words[words.offsets[1:][words.lengths > 0] - 1] = END
    tokens = find(
        vocabulary, np.stack((words.values, extend(words.values, next_words)))
    )
    token_types, positions = np.nonzero(tokens >= 0)
    row_indices = words.owners[positions]
    block_offsets = np.append(0, np.cumsum(-(-words.lengths // step)))
    local_block_ids = (positions - words.offsets[row_indices]) // step
    keys = (block_offsets[row_indices] + local_block_ids) * len(vocabulary) + tokens[
        token_types, positions
    ]
    keys = np.sort(np.concatenate((keys, keys[local_block_ids > 0] - len(vocabulary))))
    block_ids, tokens = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(vocabulary))

    sizes = np.bincount(block_ids)
    candidate_ids = np.flatnonzero(sizes >= min_tokens)
    token_sets = Ragged.from_lengths(
        tokens[sizes[block_ids] >= min_tokens].astype(np.int32), sizes[candidate_ids]
    )
    per_text = Ragged(candidate_ids, np.searchsorted(candidate_ids, block_offsets))
    starts = (candidate_ids - block_offsets[per_text.owners]) * step
    blocks = pa.StructArray.from_arrays(
        [starts, token_sets.to_lists()], ["start", "tokens"]
    )
    return Ragged(blocks, per_text.offsets).to_lists()


def _match_templates(
    blocks: DataFrame, templates: list[np.ndarray], n_tokens: int, rules: LicenseRules
) -> DataFrame:
    """Return one row per block-template match, with its ``label`` and ``containment``."""
    # Safe to collect: there is at most one row per template token, regardless of corpus size.
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    frequencies = [token_counts.get(token, 0) for token in range(n_tokens)]
    ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)

    postings = []
    for (label, _), tokens in zip(rules.templates, templates):
        sorted_ranks = sorted(ranks[tokens].tolist())
        min_overlap = _min_overlap(len(tokens), rules)
        for token in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]:
            postings.append(
                {
                    "token": token,
                    "label": label,
                    "needed": min_overlap,
                    "template": sorted_ranks,
                }
            )
    schema = "token int, label string, needed int, template array<int>"
    prefixes = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist(postings), schema
    )

    rarest_first = sort_array(transform("tokens", lambda token: lit(ranks)[token]))
    max_prefix_length = F.size("block") - (
        min(posting["needed"] for posting in postings) - 1
    )
    probes = blocks.select("row", "start", rarest_first.alias("block")).select(
        "*",
        posexplode(F.slice("block", 1, max_prefix_length)).alias("position", "token"),
    )
    # Length and positional filters: the block needs enough tokens from the first shared one onward.
    # Templates always satisfy this because only their prefixes are indexed.
    candidates = probes.join(broadcast(prefixes), "token").where(
        F.size("block") - col("position") >= col("needed")
    )
    overlap = array_intersect("template", "block")
    # A pair can join on several tokens, so deduplicate by keeping only the first shared token.
    matches = candidates.where(
        (F.size(overlap) >= col("needed")) & (overlap[0] == col("token"))
    )
    return matches.withColumn("containment", F.size(overlap) / F.size("template"))

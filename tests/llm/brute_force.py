"""Naive single-machine reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items: list, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(lower(text))
    return set(sliding_windows(tokens, min(width, len(tokens))))


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0


def components(sets: dict[int, set], percent: int = 80) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, comparing all overlapping sets."""
    inverted_index = defaultdict(list)
    for doc_id, elements in sorted(sets.items()):
        for element in elements:
            inverted_index[element].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += count

    parent = {doc_id: doc_id for doc_id in sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {doc_id: find_root(doc_id) for doc_id in sets}


class DirichletModel:
    """Interpolated n-gram model computed directly from the formula. None marks a text boundary."""

    def __init__(self, texts: list[str | None], strengths: tuple[float, ...]):
        self.strengths, self.counts = strengths, Counter()
        for text in texts:
            tokens = self.stream(text)
            self.counts.update(sliding_windows(tokens[1:], 1))
            for order in range(2, len(strengths) + 2):
                self.counts.update(sliding_windows(tokens, order))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.different = len(unigram_counts)

    @staticmethod
    def stream(text: str | None) -> list[str | None]:
        return [None, *words(lower(text)), None]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.tokens + 0.5 * (self.different + 1)
            )
        strength = self.strengths[len(ngram) - 2]
        smoothed = self.counts[ngram] + strength * self.chance(ngram[1:])
        return smoothed / (self.counts[ngram[:-1]] + strength)

    def scores(self, text: str | None) -> tuple[int, int, int, float, float]:
        tokens = self.stream(text)
        context_size = len(self.strengths)
        ngrams = [
            tuple(tokens[max(i - context_size, 0) : i + 1])
            for i in range(1, len(tokens))
        ]
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


class KneserNeyModel:
    """Recursive interpolated modified Kneser-Ney model. 0 and 1 are the BOS and EOS tokens."""

    def __init__(self, texts: list[str], order: int, open_vocabulary: int):
        self.order = order
        self.open_vocabulary = open_vocabulary
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = (
                0,
                *self.estimate_discounts(Counter(counts.values())),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return discounts
        return [0.5, 1.0, 1.5]

    def grams(self, text: str) -> list[tuple]:
        return sliding_windows(
            [*[0] * (self.order - 1), *words(lower(text)), 1], self.order
        )

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.open_vocabulary
        next_counts = self.followers.get(ngram[:-1])
        backoff = self.chance(ngram[1:])
        if not next_counts:
            return backoff
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        weight = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (count - discounts[min(count, 3)] + weight * backoff) / sum(
            next_counts.values()
        )

    def log_perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return -sum(math.log10(self.chance(ngram)) for ngram in ngrams) / len(ngrams)


def text_signals(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + j for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_phrase_positions(text: str | None, phrases) -> list[tuple[int, str]]:
    tokens = alphanumeric_words(text)
    tokenized_phrases = [
        (label, alphanumeric_words(phrase)) for label, phrase in phrases
    ]
    return [
        (i, label)
        for i, word in enumerate(tokens)
        for label, phrase in tokenized_phrases
        if word == phrase[0] and tokens[i : i + len(phrase)] == phrase
    ]


def template_matches(
    text: str | None, templates, percent: int, step: int
) -> list[tuple]:
    def to_terms(template: str) -> set:
        unigrams = alphanumeric_words(template)
        return set(
            unigrams if len(set(unigrams)) >= 12 else sliding_windows(unigrams, 2)
        )

    tokens = alphanumeric_words(text)
    term_sets = [(label, to_terms(t)) for label, t in templates]
    blocks = {
        i: {
            *tokens[i : i + 2 * step],
            *sliding_windows(tokens[i : i + 2 * step + 1], 2),
        }
        for i in range(0, len(tokens), step)
    }
    return sorted(
        (start, label, len(template & block) / len(template))
        for start, block in blocks.items()
        for label, template in term_sets
        if 100 * len(template & block) >= percent * len(template)
    )


def runs(
    items: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by checking every period at every position."""
    periods = {}
    for period in range(1, len(items) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(items, items[period:])):
            matches = len(list(group))
            if is_equal and matches + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, matches + period), period)
            start += matches
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def exclude_intervals(items: list, intervals: list[tuple[int, int]]) -> list:
    """Return the items not covered by any (start, length) interval."""
    excluded = {i for start, length in intervals for i in range(start, start + length)}
    return [item for i, item in enumerate(items) if i not in excluded]


def repeated_intervals(rows: list[tuple], width: int) -> list[list[tuple[int, int]]]:
    """Return each row's (start, length) spans whose n-grams also occur in a lower-id document."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(words(text), width):
            min_doc_ids.setdefault(window, doc_id)

    def find_intervals(doc_id: int | None, text: str | None) -> list[tuple[int, int]]:
        mask = [" "] * len(words(text))
        for i, window in enumerate(sliding_windows(words(text), width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                mask[i : i + width] = "x" * width
        return [
            (match.start(), len(match[0])) for match in re.finditer("x+", "".join(mask))
        ]

    return [find_intervals(*row) for row in rows]


def phrase_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    """Count phrase occurrences per language. The empty phrase holds the total word count."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(tokens)
            for width in range(1, max_words + 1):
                lang_counts.update(sliding_windows(tokens, width))
    return counts


def collocations(rows: list[tuple], limits) -> list[tuple]:
    ranked = []
    for lang, f in phrase_counts(rows, limits.max_words).items():
        candidates = [
            phrase for phrase in f if len(phrase) > 1 and f[phrase] >= limits.min_count
        ]
        subsumed = {
            subphrase
            for phrase in candidates
            for width in range(2, len(phrase))
            for subphrase in sliding_windows(phrase, width)
            if 100 * f[phrase] >= limits.subsumed_percent * f[subphrase]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            count, n = f[phrase], f[()]
            splits = [(k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, split, left, right = min(
                (1000 * count * n // (s[1] * s[2]), *s) for s in splits
            )
            scored.append((" ".join(phrase), count, left, right, n, score, split))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: limits.best], 1)
        ]
    return sorted(ranked)


def expected_line_removals(
    rows: list[tuple[int, str]], limits
) -> list[tuple[list[int], bool]]:
    """Return removed line numbers and a depleted flag per text. Assumes one host, 3-word lines."""
    texts = [
        [
            " ".join(words(re.sub("[0-9]+", "0", line.lower())))
            for line in text.split("\n")
        ]
        for _, text in rows
    ]
    line_docs, owners = defaultdict(set), {}
    for (doc_id, text), lines in zip(rows, texts):
        n_words, *_, n_repeat = text_signals(text)
        failed = (
            n_words < limits.min_words
            or 100 * n_repeat > limits.max_repeat_percent * n_words
        )
        for line in lines:
            line_docs[line].add(frozenset(lines))
            owners[line] = min(
                owners.get(line, (2,)), (failed, doc_id, frozenset(lines))
            )

    def size(lines) -> int:
        return sum(len(line.split()) for line in lines)

    def is_too_short(part, lines: list[str]) -> bool:
        return size(part) < max(
            limits.min_left_words, limits.min_left_percent * size(lines) / 100
        )

    def is_copy(lines: list[str]) -> bool:
        return is_too_short(
            [line for line in lines if len(line_docs[line]) == 1], lines
        )

    copies = {frozenset(lines) for lines in texts if is_copy(lines)}
    frequent = {
        line for line in line_docs if len(line_docs[line]) > limits.max_line_documents
    }
    copied = {
        line
        for line in frequent
        if 2 * len(line_docs[line] & copies) > len(line_docs[line])
    }

    def compute_removals(lines: list[str]) -> tuple[list[int], bool]:
        owned = [line for line in lines if owners[line][2] == frozenset(lines)]
        removed = frequent & set(lines)
        if is_copy(lines) and not is_too_short(owned, lines):
            would_deplete = is_too_short(
                [line for line in owned if line not in removed], lines
            )
            removed -= copied if would_deplete else copied & set(owned)
        remaining = [
            line
            for line in (owned if removed & copied else lines)
            if line not in removed
        ]
        line_numbers = [i for i, line in enumerate(lines) if line in removed]
        return line_numbers, bool(removed) and is_too_short(remaining, lines)

    return list(map(compute_removals, texts))

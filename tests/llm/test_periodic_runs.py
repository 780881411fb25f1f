"""Test suffix arrays and periodic runs against brute-force Python implementations."""

import random
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest

from forecourt.llm import suffix_array
from forecourt.llm.batches import Ragged
from forecourt.llm.periodic_runs import RunLimits, collapse_runs
from forecourt.llm.queries import summarize_runs
from tests.llm import brute_force
from tests.llm.texts import (
    digest,
    documents,
    make_edge_case_corpus,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, to_sorted_rows


def fibonacci_word(length: int) -> list[int]:
    """Return a Fibonacci word, a near worst case for run count and nesting depth."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def stuttering(seed: int, depth: int = 3) -> list[int]:
    rng = random.Random(seed)
    if not depth:
        return rng.choices(range(3), k=rng.randint(0, 2))
    parts = [stuttering(rng.random(), depth - 1) * rng.randint(1, 5) for _ in range(2)]
    return [symbol for part in parts for symbol in part]


def assert_finds_all_runs(sequences: list) -> None:
    values = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    rows = Ragged.from_lengths(values, [len(sequence) for sequence in sequences])
    expected = [
        (offset + start, offset + start + length, period)
        for offset, sequence in zip(rows.offsets, sequences)
        for start, length, period in brute_force.runs(sequence, 2, 2)
    ]
    assert sorted(zip(*suffix_array.find_runs(rows))) == sorted(expected)


@pytest.mark.parametrize("sequence", [[], [0] * 70, fibonacci_word(200), stuttering(1)])
def test_suffix_and_lcp_arrays_match_brute_force(sequence):
    symbols = [9, *sequence, 5]
    suffixes, ranks = suffix_array.build_suffix_array(np.array(symbols))
    expected = sorted(symbols[i:] for i in range(len(symbols)))
    assert [symbols[i:] for i in suffixes] == expected
    assert ranks[suffixes].tolist() == list(range(len(symbols)))
    lcp = suffix_array.build_lcp_array(np.array(symbols), suffixes, ranks)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]


def test_finds_runs_in_all_short_sequences():
    assert_finds_all_runs(
        [word for n in range(13) for word in product(range(2), repeat=n)]
    )
    assert_finds_all_runs(list(product(range(3), repeat=8)))


@pytest.mark.parametrize("step_size", [7, 1 << 20])
def test_finds_nested_and_overlapping_runs_for_any_step_size(monkeypatch, step_size):
    monkeypatch.setattr(suffix_array, "_STEP_SIZE", step_size)
    assert_finds_all_runs(
        [fibonacci_word(500), [], *map(stuttering, range(25)), stuttering(0)]
    )


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(min_words=3, min_repeats=2)])
def test_collapse_runs_matches_brute_force_on_edge_cases(spark, limits):
    vocabulary = ["été", "Été", "a b"]
    texts = [
        " ".join(vocabulary[symbol] for symbol in stuttering(seed))
        for seed in range(25)
    ]
    rows = [
        *make_edge_case_corpus(1500),
        *enumerate(texts, 100),
        (100, texts[0]),
        (None, texts[1]),
    ]
    result = collapse_runs(
        with_conflicting_columns(documents(spark, rows), "runs n_words"), limits
    )

    def expected(text: str | None) -> tuple:
        words = brute_force.words(text)
        runs = brute_force.runs(words, limits.min_words, limits.min_repeats)
        remaining = brute_force.exclude_intervals(
            words, [(i + period, n - period) for i, n, period in runs]
        )
        return len(words), runs, len(words) - len(remaining), remaining

    actual = [
        (doc_id, n_words, list(map(tuple, runs)), n_dropped, brute_force.words(text))
        for doc_id, n_words, runs, n_dropped, text in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, *expected(text)) for n, text in rows), key=str
    )


def test_preserves_whitespace_outside_runs(spark):
    rows = [
        (1, "  Hi\tha ha ha\nha ha ha\n\nthere  you\n"),
        (2, "o o o o o o "),
        (3, " a  b "),
    ]
    collapsed = to_sorted_rows(collapse_runs(documents(spark, rows)), "doc_id", "text")
    assert collapsed == [(1, "  Hi\tha there  you\n"), (2, "o "), (3, " a  b ")]


def test_long_runs_avoid_quadratic_time_and_shuffle(spark):
    passage = " ".join(f"w{n % 977}x{n % 13}" for n in range(50_000))
    rows = [(1, "la " * 400_000), (2, f"{passage} ! " * 4)]
    result = collapse_runs(create_df(spark, "doc_id long, text string", rows))
    assert [
        (list(map(tuple, row.runs)), row.n_dropped) for row in result.collect()
    ] == [
        ([(0, 400_000, 1)], 399_999),
        ([(0, 200_004, 50_001)], 150_003),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_summary_reports_first_longest_run(spark):
    rows = [
        (1, "x " + "a b " * 4 + "a y " + "c " * 9 + "d " * 6),
        (2, "a b a b"),
        (3, None),
    ]
    assert to_sorted_rows(summarize_runs(documents(spark, rows))) == [
        (
            1,
            3,
            1,
            9,
            2,
            4500,
            digest("1,9,2\n11,9,1\n20,6,1\n"),
            digest("x a b y c d"),
            26,
            20,
        ),
        (2, 0, None, None, None, None, digest(""), digest("a b a b"), 4, 0),
        (3, 0, None, None, None, None, digest(""), digest(""), 0, 0),
    ]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert to_sorted_rows(summarize_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="twice"):
        RunLimits(min_repeats=1)

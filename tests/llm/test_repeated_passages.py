"""Tests for repeated passage removal against a brute-force index of all sliding windows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.llm import repeated_passages
from forecourt.llm.corpus import read_table
from forecourt.llm.hashing import GOLDEN_RATIO
from forecourt.llm.queries import deduplicated_passages
from forecourt.llm.repeated_passages import remove_repeated_passages, rolling_hashes
from tests.llm import brute_force
from tests.llm.texts import (
    digest,
    documents,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


@pytest.mark.parametrize("width", [1, 13, 30, 31, 40])
def test_rolling_hashes_match_per_window_hashes(width):
    symbols = [random.Random(seed).getrandbits(64) for seed in range(30)]
    expected = [
        sum(
            symbol * int(GOLDEN_RATIO) ** power
            for power, symbol in enumerate(reversed(window))
        )
        % 2**64
        for window in brute_force.sliding_windows(symbols, width)
    ]
    assert rolling_hashes(np.array(symbols, np.uint64), width).tolist() == expected


@pytest.mark.parametrize(("width", "passes"), [(13, 3), (4, 1), (1, 2)])
def test_removed_passages_match_reference_on_edge_cases(spark, width, passes):
    passage = generate_text(50, 70)
    texts = [
        f"{generate_text(n, n % 9)} {apply_random_edits(passage, n, n % 4)} {generate_text(n, 15)}"
        for n in range(60, 90)
    ]
    texts += [
        passage.upper(),
        f"{generate_text(51, 20)}\n" * 5,
        "spam " * 5000,
        "spam " * 13,
        "spam " * 12,
    ]
    rows = [
        *make_edge_case_corpus(),
        *enumerate(texts, 100),
        (2**62 + 1, generate_text(0, 60_000)),
        (-9, texts[7]),
    ]
    rows += [
        (None, passage),
        (None, generate_text(52, 30)),
        (300, generate_text(52, 30)),
        (300, generate_text(52, 30)),
    ]
    rows += [(300, passage), (301, None), (301, generate_text(52, 30))]
    input_df = with_conflicting_columns(
        documents(spark, rows), "hash check repeats removed"
    )

    expected = []
    for (doc_id, text), removed_intervals in zip(
        rows, brute_force.repeated_intervals(rows, width)
    ):
        words = brute_force.words(text)
        remaining_words = brute_force.exclude_intervals(words, removed_intervals)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(remaining_words),
                removed_intervals,
                remaining_words,
            )
        )
    actual = [
        (*row[:3], list(map(tuple, row.removed)), brute_force.words(row.text))
        for row in remove_repeated_passages(input_df, width, passes).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_detects_repeats_in_original_text_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta\n b  c\n\nd\ne"),
        (3, "c d e f\n"),
        (4, "z a b c c d e"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert to_sorted_rows(cleaned_df.selectExpr("doc_id", "text", "size(removed)")) == [
        (1, "a b c", 0),
        (2, " x\td\ne", 1),
        (3, "f\n", 1),
        (4, "z ", 1),
    ]


def test_window_shared_by_all_documents_does_not_skew_partitions(spark):
    texts_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "'a a a a a' AS text"
    )
    repeats_df = repeated_passages._find_repeated_windows(
        repeated_passages._windows(texts_df, 3, 0, 1)
    )
    row_counts = [
        count
        for _, count in to_sorted_rows(repeats_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(row_counts) == 19_999 and max(row_counts) < 1.2 * sum(row_counts) / len(
        row_counts
    ) < sum(row_counts)


def test_removed_passages_match_reference_on_sample_corpus(spark, samples):
    rows = to_sorted_rows(
        read_table(spark, samples / "sf0.01", "documents"), "doc_id", "text"
    )
    expected = []
    for (doc_id, text), removed_intervals in zip(
        rows, brute_force.repeated_intervals(rows, 13)
    ):
        words = brute_force.words(text)
        remaining_words = brute_force.exclude_intervals(words, removed_intervals)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(remaining_words),
                digest(" ".join(remaining_words)),
            )
        )
    assert (
        to_sorted_rows(deduplicated_passages(spark, samples / "sf0.01").drop("removed"))
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_window_size(spark):
    assert to_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window_words=0)

"""Test stripe counts and collocations against brute-force phrase counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from forecourt.llm import collocations, stripe_table, stripes
from forecourt.llm.collocations import PhraseLimits, cohesion, mine_collocations
from forecourt.llm.corpus import read_table
from forecourt.llm.queries import phrase_collocations
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import create_df, to_sorted_rows

TEXTS_SCHEMA = "lang string, text string"

ROWS = [
    *(
        (lang, text)
        for text in EDGE_CASE_TEXTS
        for lang in (None, None, "und", "", "en")
    ),
    *(
        (lang, generate_text(seed, 400, lang))
        for seed in range(12)
        for lang in ("en", "de")
    ),
    ("en", generate_text(99, 40_000)),
    *[
        (
            "fr",
            "New\tYork City, new york; NEW YORK CITY hall:city hall\rx y\vx y\fx y!x y?x",
        )
    ]
    * 4,
    # Ties broken only by the phrase text, which sorts differently in UTF-8 and UTF-16.
    *[("ties", "￿ a. 😀 b. é c. z d")] * 3,
]


@pytest.mark.parametrize(
    ("limits", "fan_out", "slice_bytes"),
    [
        (PhraseLimits(min_count=3), stripes.FAN_OUT, stripes.SLICE_BYTES),
        (PhraseLimits(min_count=2, max_words=3, subsumed_percent=60, best=25), 4, 8000),
    ],
    ids=["one round", "three rounds"],
)
def test_ranking_matches_brute_force(spark, monkeypatch, limits, fan_out, slice_bytes):
    monkeypatch.setattr(stripes, "FAN_OUT", fan_out)
    monkeypatch.setattr(stripes, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "_LISTS_PER_MERGE", 3)
    df = with_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, ROWS).repartition(3), "seed prefix phrase rank n"
    )
    expected = brute_force.collocations(ROWS, limits)
    assert to_sorted_rows(mine_collocations(df, limits=limits)) == expected
    assert {row[0] for row in expected} == {"", "de", "en", "fr", "ties", "und"}


def test_stripes_include_all_frequent_phrases_and_split_hot_keys(spark):
    rows = [
        ("en", f"of the w{n % 2000}x {generate_text(n % 1000, 3)}")
        for n in range(10_000)
    ]
    counts = brute_force.phrase_counts(rows, 4)["en"]
    actual = to_sorted_rows(
        stripes.count_stripes(create_df(spark, TEXTS_SCHEMA, rows).repartition(3), 4, 5)
    )

    totals = Counter()
    n_parts = Counter()
    entries = {(): counts[()]}
    for _, prefix, total, next_counts in actual:
        words = tuple(prefix.split())
        totals[words] += total
        n_parts[words] += 1
        entries |= {(*words, word): count for word, count in next_counts}
    assert (
        entries
        == totals
        == {phrase: count for phrase, count in counts.items() if count >= 5}
    )
    assert n_parts[("of", "the")] > 200 and n_parts[("w7x",)] == 1


def test_shard_payloads_preserve_counts_beyond_32_bits():
    levels = stripe_table.build_stripes(
        pa.record_batch({"lang": ["en"], "text": ["a b"]}), 2
    )
    scaled = [level._replace(counts=level.counts << 40) for level in levels]
    payloads = pa.Table.from_batches(
        [stripe_table.to_shard_payloads(scaled, np.empty(0, "u8"), 1)] * 3
    )
    assert stripe_table.merge_stripes(payloads)[2].counts.tolist() == [3 << 40]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**16
    cases = [
        (big - 1, big + 1, big, big),
        (big, 9 * big, big, 3 * big),
        (100, big + 1, 101, 103),
    ]
    counts_df = create_df(spark, "a long, n long, l long, r long", cases)
    scored_df = counts_df.withColumn("score", cohesion(*map(col, "anlr")))
    assert to_sorted_rows(scored_df) == sorted(
        (*c, 1000 * c[0] * c[1] // (c[2] * c[3])) for c in cases
    )


def test_sample_corpus_matches_brute_force(spark, samples):
    rows = to_sorted_rows(
        read_table(spark, samples / "sf0.01", "documents"), "lang", "text"
    )
    expected = brute_force.collocations(rows, PhraseLimits(100, 5, 100, 2000))
    assert (
        to_sorted_rows(phrase_collocations(spark, samples / "sf0.01")) == expected != []
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " .")], [("en", "one. " * 200)]]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert to_sorted_rows(mine_collocations(create_df(spark, TEXTS_SCHEMA, rows))) == []

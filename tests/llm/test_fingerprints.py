"""Test bottom-k sketches against exact shingle sets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_hex,
    merge_fingerprints,
)
from tests.llm.brute_force import jaccard, shingles
from tests.llm.texts import (
    documents,
    apply_random_edits,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows

SCHEME = BottomK()


def estimated_and_exact_values(
    spark, pairs: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    df = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    sketches_df = df.select(
        "n", SCHEME.sketch("a").alias("a"), SCHEME.sketch("b").alias("b")
    )
    a, b = col("a"), col("b")
    metrics = (
        SCHEME.resemblance(a, b),
        SCHEME.containment(a, b),
        SCHEME.distinct_shingles(a),
    )
    sets = [(shingles(first, 5), shingles(second, 5)) for first, second in pairs]
    exact = [(jaccard(x, y), len(x & y) / len(x) if x else 1, len(x)) for x, y in sets]
    return np.array(sketches_df.orderBy("n").select(*metrics).collect()), np.array(
        exact
    )


def test_short_texts_are_compared_exactly(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        generate_text(1, 60),
        apply_random_edits(generate_text(1, 60), 1, 2),
    ]
    estimated, exact = estimated_and_exact_values(
        spark, [(a, b) for a in texts for b in texts]
    )
    assert estimated == pytest.approx(exact)


def test_estimates_for_long_texts_are_unbiased_with_low_variance(spark):
    texts = [generate_text(seed, 400 + 10 * seed) for seed in range(150)]
    pairs = [
        (text, apply_random_edits(text, n, n) + " " + generate_text(999 - n, n))
        for n, text in enumerate(texts)
    ]
    estimated, exact = estimated_and_exact_values(spark, pairs)
    errors = np.column_stack(
        [estimated[:, :2] - exact[:, :2], estimated[:, 2] / exact[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < [0.015, 0.015, 0.03]).all()
    assert (errors.std(axis=0) < [0.07, 0.07, 0.15]).all()


def test_merging_overlapping_chunks_matches_full_text_fingerprint(spark):
    words = generate_text(5, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    rows = [
        *(("book", chunk) for chunk in chunks * 2),
        (None, " ".join(words)),
        ("blank", None),
    ]
    sketches_df = fingerprint_documents(
        create_df(spark, "hash string, text string", rows)
    )
    merged = dict(merge_fingerprints(sketches_df, ["hash"]).collect())
    assert (
        merged["book"] == merged[None]
        and len(merged[None]) == 64
        and merged["blank"] == []
    )

    first, second, third = (SCHEME.sketch(lit(chunk)) for chunk in chunks)
    pairwise_df = spark.range(1).select(
        SCHEME.merge(SCHEME.merge(first, second), third)
    )
    assert pairwise_df.first()[0] == merged["book"]


def test_fingerprinting_preserves_columns_and_matches_equal_texts(spark):
    rows = [*make_edge_case_corpus(), (0, "one"), (None, "one")]
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows), "sketch fingerprint")
    )
    actual = result.select(
        "text", "fingerprint", from_hex(col("fingerprint")) == col("sketch")
    )
    actual = actual.collect()
    assert len(actual) == len(rows) and "odd.name" in result.columns
    assert all(round_trips for _, _, round_trips in actual)
    pairs = {
        (frozenset(shingles(text, 5)), fingerprint) for text, fingerprint, _ in actual
    }
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert to_sorted_rows(fingerprint_documents(documents(spark, []))) == []

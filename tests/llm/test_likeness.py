"""Test pairing of adjacent documents against a sort-based Python reference."""

import pytest
from pyspark.sql.functions import concat, lit

from forecourt.llm.likeness import compare_with_edit, with_next_document
from tests.llm import brute_force
from tests.llm.texts import (
    digest,
    documents,
    make_edge_case_corpus,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

ROWS = [
    *make_edge_case_corpus(),
    *make_edge_case_corpus()[:25],
    (2**62, "also the largest id"),
    (None, "no id"),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[3:4], []], ids=["odd", "one", "none"])
def test_pairs_each_document_with_next_smaller_id(spark, rows):
    df = with_conflicting_columns(
        documents(spark, rows), "range is_guest sketch next_text"
    )
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    expected = [(*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)]
    assert to_sorted_rows(
        with_next_document(df), "doc_id", "text", "next_text"
    ) == sorted(expected)


def test_short_texts_are_compared_exactly(spark):
    texts = ["a b c d e f g h", "c d e f g h i"]
    paired_df = with_next_document(documents(spark, enumerate(texts)))
    result = compare_with_edit(paired_df, concat("text", lit(" z")))
    next_similarity = brute_force.jaccard(
        *(brute_force.shingles(text, 5) for text in texts)
    )
    assert to_sorted_rows(
        result, "doc_id", "n_chars", "edited_sha256", "near_edited", "near_next"
    ) == [
        (0, 15, digest(f"{texts[0]} z"), 4 / 5, next_similarity),
        (1, 13, digest(f"{texts[1]} z"), 3 / 4, next_similarity),
    ]

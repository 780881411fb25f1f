"""Tests for each pipeline stage on edge-case rows. All texts and labels are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import create_df, to_sorted_rows

DOCUMENTS_SCHEMA = "text string, doc_id long, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept row count document language content host partition component_id ids start"
)

TEXTS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80)),
    (3, "b " + generate_text(2, 80)),
    (3, "a " + generate_text(3, 80)),
    (4, None),
    (5, ""),
    (6, "too short"),
    (7, generate_text(4, 30_000)),
    (None, generate_text(5, 80)),
    (4, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels_df = create_df(
        spark, "doc_id long, quality int, toxic int", [(1, 1, None), (None, 1, 0)]
    )
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def table(spark):
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(text, doc_id, None, None, None) for doc_id, text in TEXTS],
    )
    tags = create_map(lit("kind"), lit("unsortable"))
    return with_conflicting_columns(
        documents_df.repartition(3), CONFLICTING_COLUMNS
    ).withColumn("tags", tags)


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_surprising, [0, 1, 2, 3, 4, 7, 8]),
        (corpus_pipeline.clean_lines, [0, 1, 2, 3, 4, 8, 9]),
        (corpus_pipeline.drop_near_duplicates, [0, 4, 5, 6, 7, 8]),
    ],
)
def test_filter_stage_keeps_expected_rows_and_preserves_schema(
    spark, table, folder, stage, staying
):
    filtered_df = stage(spark, table, folder)
    assert filtered_df.dtypes == table.dtypes
    assert Counter(to_sorted_rows(filtered_df, "doc_id", "text")) == Counter(
        TEXTS[i] for i in staying
    )


def test_packing_covers_all_tokens_of_every_row(spark, table, folder):
    pieces = corpus_pipeline.pack(spark, table, folder).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in TEXTS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert [piece.doc_tokens for piece in first_pieces if piece.doc_id in (4, 5)] == [
        1,
        1,
        1,
    ]

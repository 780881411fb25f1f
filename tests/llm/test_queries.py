"""Tests for the queries and the pipeline on the sample corpus."""

import re
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import queries
from forecourt.llm.corpus import read_table
from forecourt.llm.fingerprints import fingerprint_documents
from forecourt.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.texts import documents, make_edge_case_corpus, with_conflicting_columns
from tests.support import get_physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def folder(samples) -> Path:
    return samples / "sf0.01"


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.quality_rule_verdicts,
        lambda spark, folder: fingerprint_documents(
            read_table(spark, folder, "documents")
        ),
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, folder, written_plans, query
):
    result_df = query(spark, folder)
    assert len(result_df.collect()) in (250, 1000)
    for plan in (*written_plans, get_physical_plan(result_df)):
        assert not re.search(
            "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan
        )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_text(spark, folder):
    held_out_df = queries.language_model_scores(spark, folder).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.sentence_piece_ids, "round_trip"),
        (queries.license_labels, "contains(labels, base_labels)"),
        (queries.packed_pieces, "start = 0"),
        (queries.stored_token_ids, "n_tokens > 0"),
    ],
)
def test_query_covers_every_document(spark, folder, query, condition):
    expected = to_sorted_rows(read_table(spark, folder, "documents"), "doc_id")
    assert to_sorted_rows(query(spark, folder).where(condition), "doc_id") == expected


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        to_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )


def reference_token_ids(
    path: Path, texts: dict[int, str], end_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(str(path))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def test_near_duplicates_are_linked_by_four_word_shingles(spark, folder, texts):
    shingle_sets = {
        doc_id: brute_force.shingles(text, 4) for doc_id, text in texts.items()
    }
    roots = brute_force.components(shingle_sets, 80)
    result_df = queries.near_duplicate_components(spark, folder)
    assert to_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    ]


def test_held_out_split_is_determined_by_doc_id_checksum(spark, folder, texts):
    token_counts = {
        doc_id: len(brute_force.words(text)) + 1 for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    train_tokens = sum(token_counts[doc_id] for doc_id in texts.keys() - held_out_ids)
    result_df = queries.language_model_scores(spark, folder)
    assert to_sorted_rows(
        result_df, "doc_id", "held_out", "n_tokens", "train_tokens"
    ) == [
        (doc_id, doc_id in held_out_ids, token_counts[doc_id], train_tokens)
        for doc_id in texts
    ]


def test_packed_piece_checksums_match_token_ids(spark, folder, texts, tokenizer_folder):
    token_ids = reference_token_ids(
        tokenizer_folder / "word_bpe_49k.json", texts, end_id=2
    )
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert max(piece.offset + piece.length for piece in pieces) == 4096
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_stored_document_checksums_match_token_ids(
    spark, folder, texts, tokenizer_folder
):
    token_ids = reference_token_ids(
        tokenizer_folder / "byte_bpe_50k.json", texts, end_id=0
    )
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), crc32(ids))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert to_sorted_rows(queries.stored_token_ids(spark, folder)) == expected


def test_classifier_keeps_high_quality_and_rejects_low_quality_documents(spark, folder):
    kept_by_id = dict(
        to_sorted_rows(queries.perplexity_verdicts(spark, folder), "doc_id", "kept")
    )
    labels = to_sorted_rows(read_table(spark, folder, "labels"), "doc_id", "quality")
    poor_keep_rate, good_keep_rate = (
        np.mean([kept_by_id[n] for n, quality in labels if quality == q])
        for q in (0, 1)
    )
    assert len(kept_by_id) == 1000 and poor_keep_rate < 0.4 and good_keep_rate > 0.98


def test_each_stage_processes_previous_stage_output(spark, folder):
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    *document_dfs, pieces_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    raw, filtered, cleaned, deduplicated = (
        dict(to_sorted_rows(df, "doc_id", "text")) for df in document_dfs
    )
    assert set(raw) > set(filtered) > set(cleaned) > set(deduplicated)
    assert any(len(cleaned[doc_id]) < len(raw[doc_id]) for doc_id in cleaned)
    assert document_dfs[2].where("n_chars <> length(text)").isEmpty()

    labels = to_sorted_rows(read_table(spark, folder, "labels"), "doc_id", "quality")
    good_retained = [
        doc_id in cleaned
        for doc_id, quality in labels
        if quality and len(raw[doc_id].split()) >= 50
    ]
    poor_retained = [doc_id in cleaned for doc_id, quality in labels if not quality]
    assert sum(good_retained) > 0.97 * len(good_retained) and sum(
        poor_retained
    ) < 0.05 * len(poor_retained)

    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in cleaned.items()
    }
    assert deduplicated == {
        root: cleaned[root] for root in brute_force.components(shingle_sets).values()
    }
    assert {doc_id for (doc_id,) in to_sorted_rows(pieces_df, "doc_id")} == set(
        deduplicated
    )


@pytest.mark.parametrize(
    "rows",
    [[], make_edge_case_corpus() + make_edge_case_corpus()[:20]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    null_columns = dict.fromkeys(["lang", "source"], lit(None).cast("string"))
    input_df = with_conflicting_columns(
        documents(spark, rows).withColumns(null_columns), "kept document"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = input_df.selectExpr(
        "doc_id", "nullif(doc_id % 2, 0) AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    first_id_by_text = {
        text: doc_id
        for doc_id, text in reversed(rows)
        if len(brute_force.words(text)) >= 50
    }
    packed_ids = {
        doc_id
        for (doc_id,) in to_sorted_rows(corpus_pipeline.run(spark, tmp_path), "doc_id")
    }
    assert packed_ids == set(first_id_by_text.values())

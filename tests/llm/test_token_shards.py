"""Tests for lossless round trips and random access in Re-Pair grammars and the token store built on them."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from forecourt.llm.grammar import build_grammar
from forecourt.llm.token_ids import Vocabulary
from forecourt.llm.token_shards import (
    read_documents,
    read_token_range,
    write_token_shards,
)
from forecourt.session import session_settings
from tests.llm.test_packing import reference_token_ids
from tests.llm.texts import documents, make_edge_case_corpus, with_conflicting_columns
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder) -> Vocabulary:
    return Vocabulary.load(tokenizer_folder / "byte_bpe_50k.json", end_id=0)


@settings(max_examples=400)
@given(st.lists(st.integers(0, 2)), st.integers(1, 9), st.integers(2, 4), st.data())
def test_expand_restores_original_ids_for_any_range(pattern, repeats, min_uses, data):
    ids = pattern * repeats
    grammar = build_grammar(np.array(ids, np.uint32), min_uses)
    start, stop = (data.draw(st.integers(0, len(ids) + 1)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_more_frequent_overlapping_pair_is_replaced_first():
    grammar = build_grammar(np.array([1, 2, 3, 9, 2, 3, 8, 1, 2, 3]), min_uses=2)
    assert grammar.rules.tolist() == [[2, 3], [1, 10]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [11, 9, 10, 8, 11]


@pytest.mark.parametrize("motif", [[5], list(range(300)), [2**30, 1, 2**29]])
def test_repeated_patterns_compress_to_few_symbols(motif):
    ids = np.resize(motif, 60_000)
    grammar = build_grammar(ids)
    assert grammar.rules.size + len(grammar.sequence) < 2 * len(motif) + 60
    assert (grammar.expand() == ids).all()


def test_store_returns_all_token_ids_in_order(
    spark, vocabulary, tmp_path, many_partitions
):
    rows = sorted([*make_edge_case_corpus(), (0, "one")], key=lambda row: row[0])
    input_df = with_conflicting_columns(
        documents(spark, [(None, "no id"), *rows[::-1]]), "partition shard"
    )
    store_path = tmp_path / "with [odd] name"
    write_token_shards(input_df, vocabulary, store_path, shard_bytes=2000)

    token_ids = [
        np.array(ids, "<u4")
        for ids in reference_token_ids(vocabulary, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, token_ids)
    ]
    assert to_sorted_rows(read_documents(spark, store_path)) == expected
    assert to_sorted_rows(read_documents(spark, store_path, 2, 17)) == [
        row for row in expected if 2 <= row[0] <= 17
    ]

    token_stream = np.concatenate(token_ids)
    for start, stop in [
        (700, 9000),
        (len(token_stream) - 1, 10**12),
        (len(token_stream), 10**12),
    ]:
        chunks = to_sorted_rows(read_token_range(spark, store_path, start, stop))
        assert (
            b"".join(chunk for _, chunk in chunks) == token_stream[start:stop].tobytes()
        )
    assert sum(
        file.stat().st_size for file in store_path.rglob("*.parquet")
    ) < 1.5 * len(token_stream)


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_document_order_is_independent_of_partition_count(
    spark, vocabulary, tmp_path, partitions
):
    doc_ids = [-(2**63), -1, 7, 7, 7, 7, 2**62 + 1, 2**62 + 2, 2**63 - 1]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        write_token_shards(
            documents(spark, [(doc_id, None) for doc_id in doc_ids]),
            vocabulary,
            tmp_path,
        )
    stored_df = read_documents(spark, tmp_path).select("start", "doc_id")
    assert to_sorted_rows(stored_df) == list(enumerate(doc_ids))


def test_empty_store_can_be_read_but_not_overwritten(spark, vocabulary, tmp_path):
    write_token_shards(documents(spark, []), vocabulary, tmp_path)
    assert to_sorted_rows(read_documents(spark, tmp_path)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(documents(spark, []), vocabulary, tmp_path)

"""Test the backoff automaton and its sharded counts against the reference model."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm import corpus, shared_counts
from forecourt.llm.batches import numbered
from forecourt.llm.language_model import score_documents
from tests.llm.brute_force import DirichletModel
from tests.llm.texts import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


@pytest.mark.parametrize("strengths", [(), (20.0, 5.0), (3.0, 2.0, 0.5)])
def test_scores_match_reference_model_across_many_blocks(spark, strengths):
    rows = [
        *make_edge_case_corpus(20_000),
        (1, "one"),
        (1, "one"),
        (None, "no id"),
        (99, "never seen"),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "held_out partition block score"
    )
    result = score_documents(df, col("doc_id") % 3 == 0, strengths, block_bytes=4000)

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and doc_id % 3 == 0

    model = DirichletModel([text for n, text in rows if not is_held_out(n)], strengths)
    expected = sorted(
        ((n, is_held_out(n), *model.scores(text)) for n, text in rows), key=str
    )
    approx_rows = [
        (*row[:-2], *(pytest.approx(x, rel=1e-9) for x in row[-2:])) for row in expected
    ]
    assert sorted(to_sorted_rows(result), key=str) == approx_rows


def test_scores_are_unchanged_when_blocks_share_a_task(
    spark, monkeypatch, written_plans
):
    df = documents(spark, make_edge_case_corpus(2000))
    held_out = col("doc_id") % 3 == 0
    baseline = to_sorted_rows(score_documents(df, held_out, block_bytes=1000))
    monkeypatch.setattr(corpus, "_MOST_TASKS", 1)
    written_plans.clear()
    assert to_sorted_rows(score_documents(df, held_out, block_bytes=1000)) == baseline
    partition_counts = re.findall(r"passthrough\(.*?, (\d+)\)", "".join(written_plans))
    assert set(partition_counts) == {spark.conf.get("spark.sql.shuffle.partitions")}


def test_scores_are_unchanged_with_multi_round_count_requests(spark, monkeypatch):
    df = documents(spark, make_edge_case_corpus(2000))
    held_out = col("doc_id") % 3 == 0
    baseline = to_sorted_rows(score_documents(df, held_out, (5.0,), block_bytes=1000))
    monkeypatch.setattr(shared_counts, "FAN_OUT", 2)
    assert shared_counts.plan_rounds(8) == [2, 4, 8]
    assert (
        to_sorted_rows(score_documents(df, held_out, (5.0,), block_bytes=1000))
        == baseline
    )


@settings(max_examples=300)
@given(st.integers(1, 20_000) | st.integers(1, 2**30))
def test_planned_rounds_respect_fan_out_limit(n_shards):
    rounds = shared_counts.plan_rounds(n_shards)
    assert n_shards <= rounds[-1] <= 1.05 * n_shards
    for n_groups, n_parts in zip([1, *rounds], rounds):
        assert n_parts % n_groups == 0 and n_parts // n_groups <= shared_counts.FAN_OUT


@settings(max_examples=300)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_keys_are_indexed_in_sorted_order_even_when_nearly_equal(keys):
    unique_keys, indices = numbered(np.array(keys, np.uint64))
    assert unique_keys.tolist() == sorted(set(keys))
    assert unique_keys[indices].tolist() == keys


def test_reference_probabilities_sum_to_one_for_any_context():
    model = DirichletModel([generate_text(seed, 40) for seed in range(5)], (20.0, 5.0))
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (None,),
        (None, tokens[0]),
        tuple(tokens[:2]),
        ("unknown", tokens[3]),
    ]:
        assert sum(
            model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("fan_in", "finer"), [(100, ()), (2, ()), (100, (15, 30)), (3, (10,))]
)
def test_each_block_receives_global_counts_for_its_keys(spark, fan_in, finer):
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 60, np.uint64)
    blocks = [
        (
            np.sort(rng.choice(pool, 25, replace=False)),
            rng.choice([0, 0, 0, 127, 128, 2**40], 25),
        )
        for _ in range(7)
    ]
    requests = [
        shared_counts.build_count_requests(n, *block, shards=5)
        for n, block in enumerate(blocks)
    ]
    requests = spark.createDataFrame(pa.Table.from_batches(requests))
    responses = shared_counts.resolve_count_requests(
        requests, len(blocks), 5, fan_in, finer
    ).toArrow()

    totals = sum(
        (Counter(dict(zip(keys, counts))) for keys, counts in blocks), Counter()
    )
    for block_id, (keys, _) in enumerate(blocks):
        block_rows = responses.filter(pc.equal(responses["block"], block_id))
        assert shared_counts.extract_totals(block_rows).tolist() == [
            totals[key] for key in keys
        ]
    assert pc.sum(responses["n_counted"]).as_py() == len(totals)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, True, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    assert (
        to_sorted_rows(score_documents(documents(spark, rows), lit(True))) == expected
    )

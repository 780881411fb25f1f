"""Tests for Kneser-Ney perplexity against a recursive reference, and for the classifier that uses it."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from forecourt.llm import count_table, kneser_ney
from forecourt.llm.batches import find
from forecourt.llm.hashing import HashIndex
from forecourt.llm.kneser_ney import ModelConfig
from forecourt.llm.quality_classifier import CalibrationConfig, classify_by_perplexity
from forecourt.session import session_settings
from forecourt.storage.scratch import materialize, get_shared_folder
from tests.llm.brute_force import KneserNeyModel
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    NO_BROADCASTS,
    create_df,
    to_sorted_rows,
    get_shuffle_row_counts,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize(("order", "digest_bits"), [(3, 16), (3, 2), (1, 8), (4, 10)])
def test_perplexities_match_reference_for_any_digest_size(spark, order, digest_bits):
    training_texts = {
        -1: [generate_text(seed, 300) for seed in range(12)] + ["", "one"],
        2: [generate_text(seed, 8, "de") for seed in range(2)],
    }
    unseen_texts = [
        generate_text(50, 20_000),
        generate_text(51, 90, "de"),
        *EDGE_CASE_TEXTS[1:],
    ]
    rows = [
        (lang, text)
        for lang in (-1, 2, 3)
        for text in [*training_texts.get(lang, [])[:3], *unseen_texts]
    ]

    config = ModelConfig(order, 1000, digest_bits)
    training_rows = [
        (lang, text) for lang, texts in training_texts.items() for text in texts
    ]
    model = kneser_ney.train(
        create_df(spark, "language long, text string", training_rows), config
    )
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    texts_df = create_df(
        spark, "doc_id long, language long, text string", rows_with_ids
    )
    actual = to_sorted_rows(
        kneser_ney.compute_log_perplexities(texts_df, model), "doc_id", "log_perplexity"
    )

    references = {
        lang: KneserNeyModel(texts, order, 1000)
        for lang, texts in training_texts.items()
    }
    expected = [
        references[lang].log_perplexity(text) if lang in references else None
        for lang, text in rows
    ]
    assert [value for _, value in actual] == [
        x and pytest.approx(x, rel=1e-9) for x in expected
    ]
    assert references[-1].discounts[1][1:] != kneser_ney.FALLBACK_DISCOUNTS


def test_rejects_corrupted_and_wrong_language_text_and_keeps_clean_text(spark):
    clean = [
        (generate_text(n, 150, lang), lang) for n in range(60) for lang in ("en", "de")
    ]
    # Deliberately corrupted texts.
    invalid = [
        (generate_text(n, 150).replace(" ", separator), "en")
        for n, separator in enumerate(["$$$ ", " | "])
    ]
    invalid += [
        (generate_text(70, 150, "de"), "en"),
        (generate_text(71, 150), "de"),
        (None, "en"),
        (" ", "xx"),
    ]
    edge_cases = [
        ("unknown language", "xx"),
        ("no language", None),
        (generate_text(72, 60_000), "en"),
    ]
    rows = [(n, *row) for n, row in enumerate(clean + invalid + edge_cases)]
    duplicates = [(n, *clean[n % 10]) for n in range(1000, 1400)]
    input_df = create_df(
        spark, DOCUMENTS_SCHEMA, [*rows, *duplicates, rows[100], (None, "no id", "en")]
    )
    trusted_ids = [*range(80), *range(1000, 1400), 0, 999, None]
    trusted_df = create_df(spark, "doc_id long", [(n,) for n in trusted_ids])
    result_df = classify_by_perplexity(
        with_conflicting_columns(input_df, "language content perplexity kept"),
        with_conflicting_columns(trusted_df, "language text"),
        CalibrationConfig(max_training_texts=15),
    )
    actual = result_df.where("doc_id < 1000").orderBy("doc_id").collect()
    assert result_df.count() == len(rows) + len(duplicates)
    assert [row.kept for row in actual] == [True] * 120 + [False] * 6 + [True] * 3
    assert [row.perplexity for row in actual[-3:-1]] == [None, None]

    for lang in ("en", "de"):
        lang_rows = [row for row in actual[:80] if row.lang == lang]
        held_out = np.sort(np.log10([row.perplexity for row in lang_rows]).round(3))[
            15:
        ]
        median, upper = np.quantile(held_out, [0.5, 0.9])
        assert np.log10(lang_rows[0].threshold) == pytest.approx(
            upper + 3 * (upper - median)
        )


def test_perplexity_threshold_is_inclusive(spark):
    input_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(n, generate_text(n, 80), "en") for n in range(22)]
    )
    median_config = CalibrationConfig(upper_quantile=0.5, reach=0)
    actual = (
        classify_by_perplexity(input_df, input_df, median_config)
        .orderBy("perplexity")
        .collect()
    )
    last_kept = [row for row in actual if row.kept][-1]
    assert round(np.log10(last_kept.perplexity), 3) == pytest.approx(
        np.log10(last_kept.threshold)
    )
    assert [row.kept for row in actual] == [
        row.perplexity <= last_kept.perplexity for row in actual
    ]
    assert not actual[-1].kept


@pytest.mark.parametrize("rows", [[], [(1, "some words", "en")]])
def test_keeps_documents_unscored_when_trusted_set_is_empty(spark, rows):
    result_df = classify_by_perplexity(
        create_df(spark, DOCUMENTS_SCHEMA, rows), create_df(spark, "doc_id long", [])
    )
    assert to_sorted_rows(result_df) == [(1, "en", 3, None, None, True)][: len(rows)]


def test_trains_on_half_of_trusted_texts_regardless_of_count(spark):
    # The synthetic texts share no words, so only training texts get a low perplexity.
    rows = [
        (n, f"a{n} b{n} c{n} d{n}", "en" if n < 2401 else "de") for n in range(2431)
    ]
    input_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    low_perplexity_df = classify_by_perplexity(input_df, input_df).where(
        "perplexity < 10000"
    )
    assert to_sorted_rows(low_perplexity_df.groupBy("lang").count()) == [
        ("de", 15),
        ("en", 1201),
    ]


def test_multi_pass_model_join_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_PASS", 10)
    training_texts = [generate_text(seed, 300) for seed in range(12)]
    training_df = create_df(
        spark, "language long, text string", [(1, text) for text in training_texts]
    )
    model = kneser_ney.train(training_df, ModelConfig(3, 1000, 8))
    rows = [
        (n, 1, text)
        for n, text in enumerate(
            [training_texts[0], generate_text(50, 900), "", "one", ""]
        )
    ]
    texts_df = create_df(spark, "doc_id long, language long, text string", rows)
    actual = to_sorted_rows(
        kneser_ney.compute_log_perplexities(texts_df, model), "doc_id", "log_perplexity"
    )

    reference = KneserNeyModel(training_texts, 3, 1000)
    assert actual == [
        (n, pytest.approx(reference.log_perplexity(text), rel=1e-9))
        for n, _, text in rows
    ]


def test_sharded_model_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(count_table, "KEYS_PER_TASK", 2000)
    training_texts = [generate_text(seed % 10, 300) for seed in range(12)]
    training_df = create_df(
        spark, "language long, text string", [(1, text) for text in training_texts]
    )
    model = kneser_ney.train(training_df, ModelConfig(3, 1000, 8))
    rows = [
        (n, 1, text)
        for n, text in enumerate([*training_texts, generate_text(50, 2000), "", "one"])
    ]
    texts_df = create_df(spark, "doc_id long, language long, text string", rows)
    actual = to_sorted_rows(
        kneser_ney.compute_log_perplexities(texts_df, model), "doc_id", "log_perplexity"
    )

    reference = KneserNeyModel(training_texts, 3, 1000)
    assert model.shards > 1
    assert actual == [
        (n, pytest.approx(reference.log_perplexity(text), rel=1e-9))
        for n, _, text in rows
    ]


def test_training_disk_usage_per_word_is_bounded(spark, monkeypatch):
    scratch_folder = get_shared_folder(spark)
    sizes = []
    original_parquet = DataFrameWriter.parquet

    def get_stored_bytes():
        return scratch_folder.file_system.getContentSummary(
            scratch_folder.hadoop_path
        ).getLength()

    def write_and_record_size(writer, *args):
        original_parquet(writer, *args)
        sizes.append(get_stored_bytes())

    baseline_bytes = get_stored_bytes()
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    training_rows = [(1, generate_text(seed, 1000)) for seed in range(100)]
    kneser_ney.train(
        create_df(spark, "language long, text string", training_rows).coalesce(2)
    )
    assert (max(sizes) - baseline_bytes) / 100_000 < 20


def test_shuffle_rows_grow_at_most_linearly_when_digest_is_full(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def get_max_shuffle_rows(n_texts):
        rows = [(n, 1, generate_text(n, 300)) for n in range(n_texts)]
        row_counts = []
        texts_df = create_df(
            spark, "doc_id long, language long, text string", rows
        ).coalesce(2)
        model = kneser_ney.train(
            texts_df.where("doc_id % 5 = 0"), ModelConfig(digest_bits=8)
        )

        def record_shuffles_and_write(writer, *args):
            row_counts.extend(get_shuffle_row_counts(writer._df))
            original_parquet(writer, *args)

        with monkeypatch.context() as patch, session_settings(spark, NO_BROADCASTS):
            patch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
            materialize(kneser_ney.compute_log_perplexities(texts_df, model))
        return max(row_counts)

    assert get_max_shuffle_rows(50) <= 5 * get_max_shuffle_rows(10)


def test_scoring_sorts_each_ngram_once(spark, monkeypatch):
    rows = [(n, 1, generate_text(n, 1000)) for n in range(20)]
    texts_df = create_df(spark, "doc_id long, language long, text string", rows)
    model = kneser_ney.train(
        texts_df.where("doc_id % 5 = 0"), ModelConfig(digest_bits=8)
    )
    sorted_key_count = spark.sparkContext.accumulator(0)
    original_numbered = kneser_ney.numbered

    def numbered_spy(keys):
        sorted_key_count.add(len(keys))
        return original_numbered(keys)

    for module in (kneser_ney, count_table):
        monkeypatch.setattr(module, "numbered", numbered_spy)
    assert kneser_ney.compute_log_perplexities(texts_df, model).count() == 20
    assert sorted_key_count.value / 20_000 == pytest.approx(model.shape.order, abs=0.1)


def count_scoring_shuffle_rows(texts_df, model, monkeypatch):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args):
        row_counts.extend(get_shuffle_row_counts(writer._df))
        original_parquet(writer, *args)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
        kneser_ney.compute_log_perplexities(texts_df, model)
    return sum(row_counts)


def test_scoring_does_not_shuffle_model(spark, monkeypatch):
    monkeypatch.setattr(count_table, "KEYS_PER_TASK", 100)
    training_texts = [generate_text(seed, 300) for seed in range(10)]
    tables_before = spark.catalog.listTables()
    training_df = create_df(
        spark, "language long, text string", [(1, text) for text in training_texts]
    )
    model = kneser_ney.train(training_df, ModelConfig(digest_bits=2))
    texts_df = create_df(
        spark, "doc_id long, language long, text string", [(1, 1, "one")]
    )
    assert (
        0
        < count_scoring_shuffle_rows(texts_df, model, monkeypatch)
        < model.counts.count()
    )
    assert spark.catalog.listTables() == tables_before


def test_small_partitions_are_scored_together(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = [(n, 1, generate_text(n, 30)) for n in range(10 * cores)]
    texts_df = create_df(
        spark, "doc_id long, language long, text string", rows
    ).coalesce(1)
    model = kneser_ney.train(texts_df, ModelConfig(digest_bits=1))
    baseline_count = count_scoring_shuffle_rows(
        texts_df.repartition(cores), model, monkeypatch
    )
    assert (
        count_scoring_shuffle_rows(texts_df.repartition(5 * cores), model, monkeypatch)
        <= baseline_count
    )


@pytest.mark.parametrize(
    ("spread", "crowded"), [(0, 0), (1, 0), (5000, 0), (0, 500), (50, 500)]
)
def test_hash_index_matches_binary_search(spread, crowded):
    rng = np.random.default_rng(0)
    uniform = rng.integers(0, 2**64, spread, "u8")
    clustered = rng.integers(9, 999, crowded, "u8")
    hashes = np.unique(np.concatenate((uniform, clustered)))
    extra_keys = np.append(
        rng.integers(0, 2**64, 999, "u8"), np.array([0, 2**63, 2**64 - 1], "u8")
    )
    lookup_keys = rng.permutation(
        np.concatenate((hashes, hashes, hashes - 1, hashes + 1, extra_keys))
    )
    assert (
        HashIndex(hashes).find(lookup_keys).tolist()
        == find(hashes, lookup_keys).tolist()
    )


def test_model_matches_reference_when_path_contains_glob_characters(spark, tmp_path):
    training_texts = [generate_text(seed, 300) for seed in range(3)]
    rows = [(n, 1, text) for n, text in enumerate(training_texts)]
    texts_df = create_df(spark, "doc_id long, language long, text string", rows)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path / "a [b] {c} *")}
        ):
            scores_df = kneser_ney.compute_log_perplexities(
                texts_df, kneser_ney.train(texts_df, ModelConfig(3, 99))
            )

    reference = KneserNeyModel(training_texts, 3, 99)
    expected = [
        (n, pytest.approx(reference.log_perplexity(text), rel=1e-9))
        for n, _, text in rows
    ]
    assert to_sorted_rows(scores_df, "doc_id", "log_perplexity") == expected


def test_extract_counts_returns_empty_when_digest_covers_all_ngrams():
    entries = count_table.KeyCounts(
        np.zeros(0, "u8"), np.zeros((0, count_table.WIDTH), int)
    )
    empty_table = pa.Table.from_batches(
        [], count_table.build_count_updates(0, 1, entries, 3).schema
    )
    known, counts = count_table.extract_counts(empty_table, 1)
    assert (known.shape, counts.shape) == ((0,), entries.counts.shape)


@pytest.mark.parametrize(("shards", "buckets"), [(1, 1), (20, 20), (60, 20)])
def test_shards_are_evenly_distributed_across_buckets(spark, shards, buckets):
    slot_col = count_table.assign_shard_slots(spark, shards, buckets)
    slots_df = (
        spark.range(shards)
        .selectExpr("int(id) AS shard")
        .select(slot_col.alias("slot"))
        .distinct()
    )
    bucket_counts_df = (
        slots_df.selectExpr(f"pmod(hash(slot), {buckets}) AS bucket")
        .groupBy("bucket")
        .count()
    )
    assert set(to_sorted_rows(bucket_counts_df)) == {
        (bucket, shards // buckets) for bucket in range(buckets)
    }

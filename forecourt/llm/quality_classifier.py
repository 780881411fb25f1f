"""Flag high-perplexity documents using per-language models trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile, when, xxhash64

from forecourt.llm import kneser_ney
from forecourt.llm.corpus import select_texts
from forecourt.llm.kneser_ney import ModelConfig
from forecourt.operators.joins import attach
from forecourt.operators.ordering import (
    group_sum,
    running_count,
    with_window_aggregates,
)
from forecourt.storage.scratch import materialize, workspace


@dataclass(frozen=True)
class CalibrationConfig:
    """Settings for each language's training split and perplexity threshold.

    Trusted texts are deduplicated but not sampled. Half of them train the model. Because a model
    underestimates perplexity on its training data, the other half is held out to set the threshold
    from the median and ``upper_quantile`` of their log-perplexities:
    ``upper + reach * (upper - median)``. With fewer than ``min_held_out`` held-out texts, no
    threshold is set.

    Set ``max_training_texts`` to train a smaller model. All remaining texts are held out.
    """

    max_training_texts: int | None = None
    upper_quantile: float = 0.9
    reach: float = 3.0
    min_held_out: int = 10


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    calibration: CalibrationConfig = CalibrationConfig(),
    model_config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Classify documents by comparing their perplexity with a per-language threshold.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.

    ``trusted_ids`` lists the ``doc_id`` of known high-quality documents; unknown and duplicate ids
    have no effect. Words are split on ASCII whitespace, with A-Z lower-cased. A document is kept if
    it has at least one word and its perplexity does not exceed its language's threshold. A language
    with too little trusted text has a null threshold, and possibly null perplexities, so all of its
    documents with words are kept.

    Null text is treated as empty, and a null ``lang`` as a separate language. Rows with the same
    ``doc_id`` are parts of one document and produce one row, and rows with a null ``doc_id`` are
    dropped. Texts are never truncated, and empty input gives empty output. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    texts = select_texts(documents, xxhash64("lang").alias("language")).dropna(
        subset="doc_id"
    )
    language_names = documents.select(
        xxhash64("lang").alias("language"), "lang"
    ).distinct()
    with workspace(spark) as persist_result:
        content_hashes = texts.select(
            "doc_id", "language", xxhash64("text").alias("content")
        )
        trusted_docs = content_hashes.join(
            trusted_ids.select("doc_id"), "doc_id", "left_semi"
        )
        trusted_docs = materialize(
            trusted_docs.groupBy("language", "content").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        training_ids = materialize(
            _select_training_ids(trusted_docs, calibration.max_training_texts)
        )
        model = kneser_ney.train(
            texts.join(training_ids, "doc_id", "left_semi"), model_config
        )

        scores = materialize(kneser_ney.compute_log_perplexities(texts, model))
        held_out = trusted_docs.join(training_ids, "doc_id", "left_anti")
        thresholds = _compute_thresholds(
            scores.join(held_out, "doc_id", "left_semi"), calibration
        )
        languages = materialize(language_names.join(thresholds, "language", "left"))
        exceeds_threshold = coalesce(
            F.round("log_perplexity", 3) > col("limit"), lit(False)
        )
        return persist_result(
            attach(scores, languages, ["language"]).select(
                "doc_id",
                "lang",
                "n_tokens",
                F.pow(10, "log_perplexity").alias("perplexity"),
                F.pow(10, "limit").alias("threshold"),
                (col("has_words") & ~exceeds_threshold).alias("kept"),
            )
        )


def _select_training_ids(trusted_docs: DataFrame, max_texts: int | None) -> DataFrame:
    """Return the first half of each language's ids by content hash, capped at ``max_texts``."""
    ranked = with_window_aggregates(
        trusted_docs,
        ["language"],
        ["content"],
        place=running_count(),
        texts=group_sum(lit(1)),
    )
    lower_half = ranked.where("2 * place <= texts + 1")
    return (
        lower_half if max_texts is None else lower_half.where(col("place") <= max_texts)
    ).select("doc_id")


def _compute_thresholds(scores: DataFrame, calibration: CalibrationConfig) -> DataFrame:
    """Compute each language's log-perplexity threshold from exact quantiles over all its rows.

    Rounding the scores bounds the size of the histogram each task holds in memory.
    """
    quantiles = percentile(
        F.round("log_perplexity", 3), [0.5, calibration.upper_quantile]
    )
    median, upper = quantiles[0], quantiles[1]
    threshold = upper + calibration.reach * (upper - median)
    has_enough_samples = count("*") >= calibration.min_held_out
    return scores.groupBy("language").agg(
        when(has_enough_samples, threshold).alias("limit")
    )

"""Queries that run the operators with production settings on the tables in a folder.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
plus ``quality`` and ``toxic`` as 0 or 1) and ``pages`` (``page_id``, ``url``). Vocabulary files are
read from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
)

from forecourt.llm.collocations import mine_collocations
from forecourt.llm.corpus import PathLike, read_table, normalize_whitespace
from forecourt.llm.language_model import score_documents
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from forecourt.llm.packing import pack_documents
from forecourt.llm.periodic_runs import collapse_runs
from forecourt.llm.piece_model import PieceModel
from forecourt.llm.quality_classifier import classify_by_perplexity
from forecourt.llm.quality_rules import apply_quality_rules
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.llm.sentence_pieces import encode_pieces
from forecourt.llm.token_ids import Vocabulary
from forecourt.llm.token_shards import read_documents, write_token_shards
from forecourt.llm.url_filter import SiteRule, classify_urls, mine_block_rules, url_path
from forecourt.storage.scratch import Output, resolve_output_folder

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def read_trusted_documents(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality and not labelled toxic."""
    labels_df = read_table(spark, folder, "labels")
    return labels_df.where("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def read_labelled_urls(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return each ``url`` of a labelled document, flagged ``blocked`` if low quality or toxic.

    The join key is the last number in the URL path, which is the ``doc_id`` of the page's text.
    """
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)[^0-9]*$", 1).try_cast("long")
    pages_df = read_table(spark, folder, "pages").select("url", doc_id.alias("doc_id"))
    labels_df = read_table(spark, folder, "labels")
    block_flags_df = labels_df.selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS blocked"
    )
    # Force a sort-merge join: labels grow with the corpus, but their small file size could
    # trigger an automatic broadcast.
    return pages_df.join(block_flags_df.hint("merge"), "doc_id")


def load_packing_vocabulary(tokenizer_folder: PathLike | None = None) -> Vocabulary:
    return Vocabulary.load(
        _tokenizer_file(tokenizer_folder, "word_bpe_49k.json"), end_id=2
    )


def near_duplicate_components(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag which to keep."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, SimilarityConfig(shingle_words=4))


def language_model_scores(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, folder, "documents"), is_held_out)


def url_verdicts(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from the labels."""
    block_rules = mine_block_rules(read_labelled_urls(spark, folder))
    return classify_urls(read_table(spark, folder, "pages"), block_rules, SITE_RULES)


def sentence_piece_ids(
    spark: SparkSession, folder: PathLike, tokenizer_folder: PathLike | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to its text."""
    model = PieceModel.load(_tokenizer_file(tokenizer_folder, "piece_bpe_32k.model"))
    return encode_pieces(read_table(spark, folder, "documents"), model, check=True)


def license_labels(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents")).drop("matches")


def packed_pieces(
    spark: SparkSession, folder: PathLike, tokenizer_folder: PathLike | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    documents = read_table(spark, folder, "documents")
    packed_df = pack_documents(documents, load_packing_vocabulary(tokenizer_folder))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def perplexity_verdicts(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Score document perplexity with a model trained on trusted text and flag which to keep."""
    documents = read_table(spark, folder, "documents")
    return classify_by_perplexity(documents, read_trusted_documents(spark, folder))


def stored_token_ids(
    spark: SparkSession,
    folder: PathLike,
    output: Output = None,
    tokenizer_folder: PathLike | None = None,
) -> DataFrame:
    """Write token ids to ``<output>/tokens``, then read them back and summarize each document."""
    vocabulary = Vocabulary.load(
        _tokenizer_file(tokenizer_folder, "byte_bpe_50k.json"), end_id=0
    )
    shards_uri = (resolve_output_folder(spark, output) / "tokens").uri
    write_token_shards(read_table(spark, folder, "documents"), vocabulary, shards_uri)
    checksum = crc32("ids").alias("ids_crc32")
    return read_documents(spark, shards_uri).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_rule_verdicts(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Compute repetition and boilerplate signals per document and flag which to keep."""
    return apply_quality_rules(read_table(spark, folder, "documents")).drop("document")


def phrase_collocations(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the 2,000 most cohesive phrases of two to five words for each language."""
    return mine_collocations(read_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the spans each document shares with earlier ones and a digest of the remainder."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = _words_digest("text").alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest, "removed")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Summarize the periodic runs in each document.

    Returns the run count, the longest run, and digests of all runs and of the collapsed text. Ties
    for the longest run are broken by earliest start, then shortest period. The longest-run columns
    are null for documents without runs.
    """

    def build_sort_key(run: Column) -> Column:
        return struct(-run["length"], run["start"], run["period"], run.alias("run"))

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    longest_run = array_min(transform("runs", build_sort_key))["run"]
    collapsed_df = collapse_runs(documents).withColumn("longest", longest_run)
    return collapsed_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        _words_digest("text").alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def _words_digest(text_col: str) -> Column:
    return sha2(normalize_whitespace(text_col), 256)


def _tokenizer_file(folder: PathLike | None, name: str) -> Path:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_folder or set TOKENIZER_DIR to the folder with {name}"
        )
    return Path(folder, name)

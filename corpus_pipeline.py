"""From raw documents to packed training sequences, in four stages.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from forecourt.llm.corpus import filter_documents, deduplicate_by_id, read_table
from forecourt.llm.near_duplicates import find_near_duplicate_groups
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality_classifier import classify_by_perplexity
from forecourt.llm.quality_rules import apply_quality_rules
from forecourt.llm.queries import load_packing_vocabulary, read_trusted_documents
from forecourt.session import build_session
from forecourt.storage.scratch import materialize


def drop_surprising(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by a per-language perplexity threshold derived from trusted text.

    Rows with a null ``doc_id`` or no words are dropped. A null ``lang`` is treated as a separate
    language, and languages with too little trusted text are not filtered. Rows that share a
    ``doc_id`` are scored together and kept or dropped as a group. The threshold is inclusive,
    regardless of text length.
    """
    return filter_documents(
        docs, classify_by_perplexity(docs, read_trusted_documents(spark, sf_dir))
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop low-quality documents.

    Documents are dropped if they are short, repetitive or lose too much text in cleaning. Each row
    is evaluated on its full text regardless of ``doc_id``, so duplicate rows get the same result.
    Null and empty texts count as short, and rows with a null ``source`` form a single source.
    ``n_chars`` is recomputed if present.
    """
    cleaned = apply_quality_rules(docs).where("kept").select("document.*")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using five-word shingles and a similarity threshold of 0.8.

    The document with the smallest ``doc_id`` in each group is kept. Texts are compared without
    truncation. Rows are first deduplicated by ``doc_id``, keeping the text that sorts first, and
    rows with a null ``doc_id`` are dropped. Null and blank texts never match and are kept.
    """
    docs = deduplicate_by_id(docs)
    return filter_documents(docs, find_near_duplicate_groups(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the chunks with their token IDs.

    Every row is packed regardless of ``doc_id``. A null or empty text produces only the
    end-of-document token, and a long text spans multiple sequences.
    """
    return pack_documents(docs, load_packing_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_surprising),
    ("quality_rules", clean_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.result)


if __name__ == "__main__":
    main()

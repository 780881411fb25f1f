"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    instr,
    lit,
    make_valid_utf8,
    map_values,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.stripes import count_stripes
from forecourt.operators.lookups import salted_join
from forecourt.session import fixed_shuffle_width
from forecourt.storage.scratch import materialize, workspace

UNKNOWN_LANGUAGE = "und"

# Merge fan-in: the number of partial top-k lists that one task combines.
_LISTS_PER_MERGE = 64


@dataclass(frozen=True)
class PhraseLimits:
    """Thresholds for selecting phrases.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is subsumed
    if a longer candidate that contains it has at least ``subsumed_percent`` of its occurrences.
    The top ``best`` remaining candidates are returned for each language.
    """

    min_count: int = 100
    max_words: int = 5
    subsumed_percent: int = 100
    best: int = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a candidate needs two words and an occurrence")


def mine_collocations(
    documents: DataFrame,
    language: Column | str = "lang",
    limits: PhraseLimits = PhraseLimits(),
) -> DataFrame:
    """Return the phrases with the highest cohesion scores for each language.

    Texts are lowercased (A-Z only) and split into segments at ``.,;:!?`` and line breaks. Words are
    delimited by spaces and tabs, and phrases never span segments. A ``phrase`` occurs ``a`` times,
    including overlaps, among the ``n`` words of its ``lang``. Splitting it after ``cut`` words
    gives parts that occur ``l`` and ``r`` times and the exact ``score`` floor(1000 a n / (l r)).
    The lowest-scoring split is used, with ties going to the earliest. ``rank`` starts at 1 and
    orders by score descending, then ``a`` descending, then the phrase's UTF-8 bytes.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, and
    rows are not deduplicated. Empty input gives empty output. Other columns are ignored.
    """
    language = col(language) if isinstance(language, str) else language
    texts = documents.select(
        make_valid_utf8(text_or_empty()).alias("text"),
        coalesce(language.cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    with workspace(documents.sparkSession) as persist_result:
        stripes = materialize(count_stripes(texts, limits.max_words, limits.min_count))
        ranked = _top_k_per_language(_score_candidates(stripes, limits), limits.best)
        return persist_result(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut")
        )


def _compute_prefix_stats(stripes: DataFrame) -> DataFrame:
    """Compute each prefix's ``total`` and the count of its most frequent left/right ``extension``.

    That count is an upper bound for any longer phrase that contains the prefix.
    """
    extension = array_max(map_values("next")).alias("extension")
    right_extensions = stripes.select("lang", "prefix", "total", extension)
    suffix = substr("phrase", instr("phrase", " ") + 1)
    left_extensions = _extract_candidates(stripes).select("lang", suffix, lit(0), "a")
    aggregations = F.sum("total").alias("total"), F.max("extension").alias("extension")
    return (
        right_extensions.union(left_extensions)
        .groupBy("lang", "prefix")
        .agg(*aggregations)
    )


def _extract_candidates(stripes: DataFrame) -> DataFrame:
    entries = stripes.where("prefix <> ''").select("lang", "prefix", explode("next"))
    return entries.selectExpr(
        "lang", "concat(prefix, ' ', key) AS phrase", "value AS a"
    )


def _score_candidates(stripes: DataFrame, limits: PhraseLimits) -> DataFrame:
    """Drop subsumed candidates and score the rest by their lowest-scoring split.

    A single join looks up both sides of every split. This includes the split at position 0, whose
    sides are the empty prefix (which gives ``n``) and the full phrase (which gives its extension).
    """
    words = split("phrase", " ")
    split_pos = col("cut")
    parts = array(
        F.slice(words, 1, split_pos), F.slice(words, split_pos + 1, limits.max_words)
    )
    split_parts = (
        _extract_candidates(stripes)
        .withColumn("cut", explode(sequence(lit(0), size(words) - 1)))
        .select("*", posexplode(parts).alias("side", "part"))
        .withColumn("prefix", array_join("part", " "))
    )
    joined = salted_join(
        split_parts,
        _compute_prefix_stats(stripes),
        ["lang", "prefix"],
        "phrase",
        "left",
    )

    def collect_totals(side: int) -> Column:
        split_total = when(
            (split_pos > 0) & (col("side") == side), struct("cut", "total")
        )
        return sort_array(collect_list(split_total))["total"]

    phrases = joined.groupBy("lang", "phrase", "a").agg(
        F.max(when(col("prefix") == "", col("total"))).alias("n"),
        F.max(when(col("prefix") == col("phrase"), col("extension"))).alias(
            "extension"
        ),
        collect_totals(0).alias("lefts"),
        collect_totals(1).alias("rights"),
    )

    def score_split(left: Column, index: Column) -> Column:
        right = col("rights")[index]
        words_before = (index + 1).cast("long")
        score = cohesion(col("a"), col("n"), left, right).alias("score")
        return struct(
            score, words_before.alias("cut"), left.alias("l"), right.alias("r")
        )

    not_subsumed = expr(
        f"extension IS NULL OR 100 * extension < {limits.subsumed_percent} * a"
    )
    min_score_split = inline(array(array_min(transform("lefts", score_split))))
    return phrases.where(not_subsumed).select(
        "lang", "phrase", "a", "n", min_score_split
    )


def cohesion(count: Column, n_words: Column, left: Column, right: Column) -> Column:
    """Compute floor(1000 * count * n_words / (left * right)), exact for counts up to 17 digits."""
    count, n_words, left, right = (
        n.cast("decimal(17,0)") for n in (count, n_words, left, right)
    )
    return call_function("div", 1000 * count * n_words, left * right)


def _top_k_per_language(phrases: DataFrame, best: int) -> DataFrame:
    """Rank phrases by merging partial top-k lists in rounds, limiting the rows sent to one task."""
    n_lists = fixed_shuffle_width(phrases.sparkSession)
    phrases = phrases.withColumn("list", pmod(xxhash64("phrase"), lit(n_lists)))
    window = Window.partitionBy("lang", "list").orderBy(
        desc("score"), desc("a"), "phrase"
    )
    while True:
        phrases = phrases.withColumn("rank", row_number().over(window)).where(
            f"rank <= {best}"
        )
        if n_lists == 1:
            return phrases.withColumn("rank", col("rank").cast("long"))
        n_lists = -(-n_lists // _LISTS_PER_MERGE)
        phrases = phrases.withColumn("list", col("list") % n_lists)

"""Classify URLs using manual site rules, falling back to mined association rules."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from forecourt.llm.corpus import text_or_empty
from forecourt.operators.joins import attach, tiled_join
from forecourt.operators.lookups import salted_join, find_hot_keys
from forecourt.session import fixed_shuffle_width
from forecourt.storage.scratch import materialize, workspace

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Tokenize letters and digits separately so that casino1 and casino2 share a token.
_TOKEN_PATTERN = r"\p{L}+|\p{N}+"
# Keep an IP address as one token, since its unordered components would match other addresses.
_IP_ADDRESS_PATTERN = r"(?<![^@])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\[[^\[\]]+\])(?![^:])"

_TILE_ROWS = 500


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the blocked examples, and no fewer
    than ``min_examples`` of them. At least a ``min_confidence`` fraction of all the examples it
    matches must be blocked.

    FP-growth enumerates every subset of a frequent itemset, so each transaction is truncated to
    ``tree_depth`` tokens. The remaining patterns in longer examples are found by extending the
    mined patterns one token at a time. The depth affects only performance, not the resulting rules.
    """

    min_support: float = 0.001
    min_examples: int = 5
    min_confidence: float = 0.8
    tree_depth: int = 10


def url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, or an empty string if the URL is null or lacks ``://``."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    return _part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into sorted, distinct letter or digit runs, prefixed by URL component.

    The host ``shop24`` yields ``host:24`` and ``host:shop``. An IP address host is a single token.
    """

    def extract_tokens(
        prefix: str, group: int, pattern: str = _TOKEN_PATTERN
    ) -> Column:
        matches = regexp_extract_all(lower(_part(url, group)), lit(pattern), 0)
        return transform(matches, lambda token: concat(lit(f"{prefix}:"), token))

    host_tokens = extract_tokens("host", 1, f"{_IP_ADDRESS_PATTERN}|{_TOKEN_PATTERN}")
    tokens = concat(host_tokens, extract_tokens("path", 2), extract_tokens("query", 3))
    return sort_array(array_distinct(tokens)).alias("tokens")


def mine_block_rules(
    examples: DataFrame, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Mine token sets that predict ``blocked`` from examples with ``url`` and ``blocked`` columns.

    Each rule has a sorted ``pattern``, its ``support`` (the number of matching blocked examples),
    its ``confidence`` and its rarest ``token``, used as the index key. Rules that are supersets of
    another rule are pruned. Examples with a null label are ignored, and duplicates are counted
    every time. The result is empty if there are no blocked examples.
    """
    spark = examples.sparkSession
    labelled = examples.select(url_tokens("url").alias("tokens"), "blocked").dropna()
    with workspace(spark) as keep:
        baskets = materialize(
            labelled.groupBy("tokens").agg(
                count_if("blocked").alias("support"), count("*").alias("examples")
            )
        )
        n_blocked = baskets.agg(F.sum("support")).first()[0] or 0
        min_count = max(limits.min_examples, limits.min_support * n_blocked, 1)
        is_frequent = col("support") >= min_count
        is_confident = col("confidence") >= limits.min_confidence
        postings = baskets.withColumn("token", explode("tokens"))
        token_stats = materialize(
            postings.groupBy("token").agg(*_rule_metrics()).where(is_frequent)
        )

        # Most baskets differ only in infrequent tokens, which cannot appear in any rule.
        grouped = _filter_basket_tokens(
            baskets, token_stats.select("confidence", "token")
        ).groupBy("tokens", "listed")
        baskets = materialize(grouped.agg(*_rule_metrics()).drop("confidence"))
        # A token that is a rule by itself cannot be part of another rule. Sort the remaining
        # tokens by descending confidence.
        low_confidence = F.filter(
            "listed", lambda token: token["confidence"] < limits.min_confidence
        )
        ranked = baskets.where("support > 0").withColumn(
            "tokens", reverse(low_confidence["token"])
        )
        baskets = baskets.drop("listed")
        transactions = materialize(_build_transactions(ranked, limits.tree_depth))
        fp_growth = FPGrowth(
            minSupport=min((min_count - 0.5) / max(transactions.count(), 1), 1.0),
            numPartitions=fixed_shuffle_width(spark),
        )
        itemsets = fp_growth.fit(transactions).freqItemsets
        patterns = itemsets.select(sort_array("items")).union(
            token_stats.select(array("token"))
        )
        pattern_stats = materialize(
            _count_patterns(patterns.toDF("pattern"), baskets, token_stats)
        )

        long_baskets = (
            ranked.where(size("tokens") > limits.tree_depth).select("tokens").distinct()
        )
        long_baskets = materialize(long_baskets)
        while not long_baskets.isEmpty():
            candidates = _extend_patterns(
                pattern_stats.where(is_frequent & ~is_confident), long_baskets
            )
            new_patterns = materialize(
                candidates.join(pattern_stats, "pattern", "left_anti")
            )
            if new_patterns.isEmpty():
                break
            pattern_stats = materialize(
                pattern_stats.union(_count_patterns(new_patterns, baskets, token_stats))
            )

        rules = pattern_stats.where(is_frequent & is_confident).drop("examples")
        redundant = _match_patterns(rules.selectExpr("pattern AS tokens"), rules).where(
            "tokens <> pattern"
        )
        return keep(
            rules.join(
                redundant.selectExpr("tokens AS pattern"), "pattern", "left_anti"
            )
        )


def classify_urls(
    pages: DataFrame, block_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, site ``rule`` and ``verdict`` for each row.

    The longest matching site rule takes precedence, with ties broken by list order. If none
    matches, a URL is blocked when it contains every token of any of the ``block_rules``, and
    allowed otherwise. ``mined_rule`` and ``confidence`` describe the matching block rule with the
    highest confidence, with ties broken alphabetically.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate rows
    and null ids are classified normally, long URLs are not truncated, and empty input produces
    empty output. Other columns are ignored.
    """
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_tokens("url").alias("tokens"),
    )
    best_rule = F.min(struct((-col("confidence")).alias("doubt"), "pattern")).alias(
        "best"
    )
    with workspace(pages.sparkSession) as keep:
        rule_tokens = block_rules.select(explode("pattern").alias("token")).distinct()
        baskets = materialize(
            _filter_basket_tokens(
                materialize(parsed.select("tokens").distinct()), rule_tokens
            )
        )
        matches = _match_patterns(
            materialize(baskets.select("tokens").distinct()), block_rules
        )
        best_matches = _join_lookup(
            baskets, matches.groupBy("tokens").agg(best_rule), "tokens"
        )
        best_matches = keep(best_matches.select("basket", "best"))
    classified = attach(
        parsed.withColumn("basket", _hash_tokens("tokens")), best_matches, ["basket"]
    )
    classified = classified.withColumn("site", _match_site_rule(site_rules))
    mined_verdict = when(col("best").isNull(), "allow").otherwise("block")
    return classified.select(
        "page_id",
        "host",
        "path",
        "site.rule",
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        array_join("best.pattern", " ").alias("mined_rule"),
        (-col("best.doubt")).alias("confidence"),
    )


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    host, path = col("host"), col("path")
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _rule_metrics() -> list[Column]:
    support = F.sum("support")
    examples = F.sum("examples")
    confidence = support / examples
    return [
        support.alias("support"),
        examples.alias("examples"),
        confidence.alias("confidence"),
    ]


def _hash_tokens(tokens_col: str) -> Column:
    return unhex(sha1(array_join(tokens_col, " ")))


def _join_lookup(baskets: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    # Materialize the hot keys first. Spark short-circuits a join with an empty table, and any tasks
    # still counting keys would wait for shuffle files that the workspace has already cleaned up.
    hot_keys = materialize(find_hot_keys(baskets, [join_key]))
    return salted_join(baskets, lookup, [join_key], "basket", heavy=hot_keys)


def _filter_basket_tokens(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Filter each basket's ``tokens`` to ``vocabulary``, dropping baskets with no match.

    ``listed`` holds the matching ``vocabulary`` rows, sorted. ``basket`` is a hash of the
    unfiltered tokens.
    """
    # Key baskets by hash, since copying the token array to every exploded row would be quadratic.
    group_cols = ["basket", *baskets.drop("tokens").columns]
    hashed = baskets.withColumn("basket", _hash_tokens("tokens"))
    postings = hashed.select(*group_cols, explode("tokens").alias("token"))
    token_entries = sort_array(collect_list(struct(vocabulary.columns))).alias("listed")
    filtered = (
        _join_lookup(postings, vocabulary, "token")
        .groupBy(group_cols)
        .agg(token_entries)
    )
    return filtered.withColumn("tokens", sort_array("listed.token"))


def _build_transactions(ranked: DataFrame, max_items: int) -> DataFrame:
    """Build one transaction of ``items`` per blocked example."""
    # FP-growth does not support weights, so replicate the rows. Exploding in two stages spreads a
    # very frequent basket across tasks.
    chunk_size = 10_000
    remaining = explode(sequence("support", lit(1), lit(-chunk_size))).alias("left")
    items = F.slice("tokens", 1, max_items).alias("items")
    chunks = ranked.select(items, remaining).repartition("items", "left")
    copies = array_repeat("items", least("left", lit(chunk_size)).cast("int"))
    return chunks.select(explode(copies).alias("items"))


def _count_patterns(
    patterns: DataFrame, baskets: DataFrame, token_stats: DataFrame
) -> DataFrame:
    """Compute rule metrics for each distinct ``pattern`` over all baskets, without truncation.

    Each pattern is indexed by its rarest ``token`` to keep common tokens' posting lists short.
    """
    postings = patterns.withColumn("token", explode("pattern")).join(
        token_stats, "token"
    )
    rarest_token = F.min(struct("examples", "token"))["token"].alias("token")
    index = postings.groupBy("pattern").agg(rarest_token)
    index = materialize(index.withColumn("number", monotonically_increasing_id()))
    metrics = _match_patterns(baskets, index).groupBy("number").agg(*_rule_metrics())
    return index.join(metrics.hint("merge"), "number").drop("number")


def _extend_patterns(patterns: DataFrame, baskets: DataFrame) -> DataFrame:
    """Generate candidates by extending low-confidence patterns with a token of a matching basket.

    In a minimal rule, and in each of its subsets, every token excludes an allowed example that the
    other tokens match. Only patterns with this property are extended, which prunes combinations of
    tokens that always co-occur or where one implies the other.
    """
    patterns = patterns.selectExpr("token", "pattern", "examples - support AS allowed")
    subsets = transform("pattern", lambda token: array_remove("pattern", token))
    subset_counts = patterns.selectExpr(
        "pattern AS subset", "allowed AS allowed_before"
    )
    joined = patterns.withColumn("subset", explode(subsets)).join(
        subset_counts, "subset", "left"
    )
    is_needed = (size("subset") == 0) | (col("allowed") < col("allowed_before"))
    needed_counts = joined.groupBy("token", "pattern").agg(
        count_if(is_needed).alias("needed")
    )
    matches = _match_patterns(
        baskets, materialize(needed_counts.where("needed = size(pattern)"))
    )

    next_tokens = F.filter("tokens", lambda token: token > element_at("pattern", -1))
    extensions = transform(next_tokens, lambda token: array_append("pattern", token))
    return matches.select(explode(extensions).alias("pattern")).distinct()


def _match_patterns(baskets: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per basket and indexed ``pattern`` that is a subset of its ``tokens``.

    A tiled join handles skew by spreading a common token's baskets and patterns across tasks.
    """
    postings = baskets.withColumn("token", explode("tokens"))
    candidates = tiled_join(postings, index, ["token"], tile_rows=_TILE_ROWS)
    return candidates.where(size(array_except("pattern", "tokens")) == 0)

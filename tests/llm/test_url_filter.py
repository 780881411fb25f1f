"""Tests for URL parsing, site rules and mined block rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from forecourt.llm.queries import SITE_RULES
from forecourt.llm.url_filter import (
    RuleLimits,
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_tokens,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import create_df, to_sorted_rows

EXAMPLES = "url string, blocked boolean"
PAGES = "page_id long, url string"


def make_labelled_examples(
    seed: int, count: int, noise: float
) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked if they contain "casino", or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["casino", "free", "news", "wiki", "shop"])
        topic = rng.choice(["pills", "sport", "maps"])
        tld = rng.choice(["test", "invalid"])
        is_blocked = site == "casino" or (site, topic) == ("free", "pills")
        url = f"https://{site}{rng.randrange(9)}.{tld}/{topic}/{rng.randrange(999)}"
        rows.append((url, is_blocked != (rng.random() < noise)))
    return rows


@pytest.fixture(scope="module")
def examples(spark):
    return create_df(
        spark,
        EXAMPLES,
        [*make_labelled_examples(1, 900, 0.03), (None, True), ("http://a.test", None)],
    )


@pytest.fixture(scope="module")
def rules(examples):
    return mine_block_rules(with_conflicting_columns(examples, "tokens support"))


def brute_force_minimal_rules(examples) -> dict[tuple, tuple[int, float]]:
    """Compute the expected minimal rules by counting every token subset of every example."""
    blocked_counts = Counter()
    total_counts = Counter()
    for tokens, is_blocked in (
        examples.select(url_tokens("url"), "blocked").dropna().collect()
    ):
        subsets = [c for n in range(len(tokens)) for c in combinations(tokens, n + 1)]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    strong_rules = {
        p: (n, n / total_counts[p])
        for p, n in blocked_counts.items()
        if n >= 5 and n / total_counts[p] >= 0.8
    }
    return {
        p: v
        for p, v in strong_rules.items()
        if not any(set(q) < set(p) for q in strong_rules)
    }


def collect_rules_by_pattern(rules) -> dict[tuple, tuple[int, float]]:
    return {
        tuple(rule.pattern): (rule.support, rule.confidence) for rule in rules.collect()
    }


def test_mined_rules_are_minimal_token_sets_meeting_thresholds(examples, rules):
    expected = brute_force_minimal_rules(examples)
    assert collect_rules_by_pattern(rules) == expected
    assert set(expected) == {("host:casino",), ("host:free", "path:pills")}


@pytest.mark.parametrize("tree_depth", [1, 4, 10])
def test_mining_finds_all_rules_when_urls_exceed_tree_depth(spark, tree_depth):
    rng = random.Random(5)
    paths = [rng.sample("abcdefghij", rng.randint(3, 7)) for _ in range(400)]
    rows = [
        (f"x://h/{'/'.join(p)}", set("abcd") <= set(p) or rng.random() < 0.3)
        for p in paths
    ]
    examples = create_df(spark, EXAMPLES, rows)
    expected = brute_force_minimal_rules(examples)
    assert (
        collect_rules_by_pattern(
            mine_block_rules(examples, RuleLimits(tree_depth=tree_depth))
        )
        == expected
    )
    assert max(map(len, expected)) > 4


def test_mined_rules_classify_held_out_urls(spark, rules):
    held_out = make_labelled_examples(2, 300, noise=0)
    pages = create_df(spark, PAGES, enumerate(url for url, _ in held_out))
    verdicts = to_sorted_rows(classify_urls(pages, rules), "page_id", "verdict")
    assert [verdict == "block" for _, verdict in verdicts] == [
        is_blocked for _, is_blocked in held_out
    ]


def test_rules_distinguish_urls_that_differ_only_in_digits(spark):
    blocked = [
        "888.test/",
        "bet365.test/",
        "192.0.2.1/",
        "[2001:db8::1:2]/",
        "a.test/18",
        "a.test?c=7",
    ]
    allowed = [
        "999.test/",
        "bet.test/",
        "bet24.test/",
        "shop365.test/",
        "a.test/12",
        "a.test?c=8",
    ]
    allowed += ["192.0.2.2/", "192.0.1.2/", "[2001:db8::2:1]/"]
    rows = [(f"http://{url}", url in blocked) for url in blocked + allowed]
    rules = mine_block_rules(
        create_df(spark, EXAMPLES, [*rows * 5, ("http://a.test/4711", True)])
    )
    rows.append(("http://a.test/4711", False))
    pages = create_df(spark, PAGES, enumerate(url for url, _ in rows))
    verdicts = to_sorted_rows(classify_urls(pages, rules), "page_id", "verdict")
    assert [verdict == "block" for _, verdict in verdicts] == [
        is_blocked for _, is_blocked in rows
    ]


def test_longest_matching_site_rule_takes_precedence(spark, rules):
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://casino.example.org/de/", "casino.example.org", "/de/", None, "block"),
        (
            "x?y://É.example.com/de/\n://",
            "É.example.com",
            "/de/\n://",
            "example.com/de/",
            "block",
        ),
        (
            "http://a.test/" + "b/" * 50_000,
            "a.test",
            "/" + "b/" * 50_000,
            None,
            "allow",
        ),
        *((url, "", "", None, "allow") for url in ("casino.example.net/", "", None)),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = create_df(spark, PAGES, [(n, case[0]) for n, case in rows])
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host path rule tokens best"), rules, SITE_RULES
    )
    actual = to_sorted_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(
        ((n, *case[1:]) for n, case in rows), key=str
    )


def test_random_url_classification_matches_brute_force(spark):
    rng = random.Random(6)
    fragments = ":// :// Example example .net .org .com / /en/ /fr/ /de/ ? #".split()
    urls = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    # Ties are broken by list order for site rules and alphabetically for mined rules.
    site_rules = [*SITE_RULES, SiteRule("block", "org", "/fr/")]
    mined_rules = [
        (["path:fr"], 0.9),
        (["host:example", "path:en"], 0.9),
        (["query:net"], 1.0),
    ]
    schema = "pattern array<string>, confidence double, token string"
    block_rules = create_df(
        spark, schema, [(*rule, rule[0][-1]) for rule in mined_rules]
    )

    def brute_force_classify(url: str) -> tuple:
        host_and_path, _, query = (
            url.partition("://")[2].partition("#")[0].partition("?")
        )
        host, slash, path = host_and_path.partition("/")
        parts = {"host": host.lower(), "path": slash + path, "query": query}
        tokens = {
            f"{k}:{word}"
            for k, v in parts.items()
            for word in re.findall("[a-z]+", v.lower())
        }
        site_matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in site_rules
            if f".{parts['host']}".endswith(f".{rule.host}")
            and parts["path"].startswith(rule.path)
        ]
        mined_matches = sorted(
            (-confidence, " ".join(p))
            for p, confidence in mined_rules
            if tokens >= set(p)
        )
        fallback = (None, "block" if mined_matches else "allow")
        best_match = max(site_matches, key=lambda rule: len(rule[0]), default=fallback)
        return (
            parts["host"],
            parts["path"],
            *best_match,
            mined_matches[0][1] if mined_matches else None,
        )

    classified_df = classify_urls(
        create_df(spark, PAGES, enumerate(urls)), block_rules, site_rules
    )
    assert to_sorted_rows(classified_df.drop("confidence")) == [
        (n, *brute_force_classify(url)) for n, url in enumerate(urls)
    ]


def test_mining_scales_to_long_high_frequency_url(spark):
    url = "http://spam.test/" + "/".join(a + b for a in "abcdef" for b in "abcdefg")
    examples = spark.range(25_000).selectExpr(f"'{url}' AS url", "true AS blocked")
    actual = to_sorted_rows(
        mine_block_rules(examples, RuleLimits(tree_depth=6)), "support", "confidence"
    )
    assert actual == [(25_000, 1.0)] * 44


def test_mining_scales_to_deeply_nested_paths(spark):
    segments = [a + b for a in "abcdef" for b in "abcdefg"]
    urls = [
        "http://a.test/" + "/".join(segments[: depth + 1])
        for depth in range(len(segments))
    ]
    rows = [(url, is_blocked) for url in urls for is_blocked in (True, False)] * 5
    rows += [(f"{urls[-1]}?zz", True), (f"{urls[-2]}?zz", False)] * 5
    actual = collect_rules_by_pattern(
        mine_block_rules(create_df(spark, EXAMPLES, rows))
    )
    assert actual == {("path:fg", "query:zz"): (5, 1.0)}


def test_empty_inputs_return_no_rows(spark):
    rules = mine_block_rules(create_df(spark, EXAMPLES, []))
    assert (
        to_sorted_rows(rules)
        == to_sorted_rows(classify_urls(create_df(spark, PAGES, []), rules))
        == []
    )

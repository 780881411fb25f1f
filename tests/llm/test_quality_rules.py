"""Tests for text signals against a Python reference, and boilerplate removal against hand-computed cases."""

import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from forecourt.llm.quality_rules import QualityLimits, apply_quality_rules
from forecourt.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.texts import documents, make_edge_case_corpus, with_conflicting_columns
from tests.support import create_df, to_sorted_rows

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LIMITS = QualityLimits()


def line(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(n_words))


def test_signals_and_base_rules_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab#  \n\r", k=n)) for n in range(0, 400, 3)]
    texts += [line(1, 49), line(1, 50), "spam " * 100_000]
    texts += [
        f"{line(2, 15)} {line(3, n_middle_words)} {line(2, 15)}"
        for n_middle_words in (29, 30)
    ]
    rows = [
        *make_edge_case_corpus(),
        *enumerate(texts, 100),
        (0, "one"),
        (None, "no id"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "host content document n_words kept"
    )
    result_df = apply_quality_rules(input_df, col("doc_id"))

    def compute_expected(text: str | None) -> tuple:
        n_words, *_, n_repeat_words = signals = brute_force.text_signals(text)
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        return *signals, failed, not failed

    actual = to_sorted_rows(result_df, "doc_id", *SIGNALS, "base_failed", "kept")
    assert sorted(actual, key=str) == sorted(
        ((n, *compute_expected(text)) for n, text in rows), key=str
    )
    assert to_sorted_rows(
        result_df.select("document.*"), "doc_id", "text", "host"
    ) == to_sorted_rows(input_df, "doc_id", "text", "host")


def test_removes_lines_exceeding_both_thresholds_per_host(spark):
    banner, terms = "Accept {} cookies", line(999, 45)
    cases = [
        # Six distinct texts share the banner, ignoring case, whitespace and numbers.
        *(
            ("a", f"{banner.format(n * 7)}\n\n{line(n, 60)}", f"\n{line(n, 60)}")
            for n in range(5)
        ),
        ("a", f"{line(5, 60)}\n ACCEPT\t1  cookies\r\naccept 2 cookies", line(5, 60)),
        # Five distinct texts do not trigger removal; exact duplicates count only once.
        *(
            ("b", *[f"{banner.format(1)}\n{line(n, 60)}"] * 2)
            for n in [0] * 9 + [1, 2, 3, 4]
        ),
        # Six texts do not trigger removal if they make up at most 5% of the host's texts.
        *(
            ("c", *[f"{banner.format(1)}\n" * (n < 6) + line(n, 60)] * 2)
            for n in range(120)
        ),
        # At least 20 words and 30% of the original word count must remain.
        *(
            (None, f"{terms}\n{line(n, n)}", line(n, n) if n >= 20 else None)
            for n in range(17, 23)
        ),
        (None, f"{terms}\n{terms}\n{line(1, 38)}", None),
        (None, f"{terms}\n{terms}\n{line(1, 39)}", line(1, 39)),
    ]
    input_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, host) for n, (host, text, _) in enumerate(cases)],
    )
    limits = QualityLimits(max_repeat_percent=100, max_line_percent=5)
    result_df = apply_quality_rules(input_df, limits=limits)
    kept_rows = to_sorted_rows(
        result_df.where("kept").select("doc_id", "document.text")
    )
    assert kept_rows == [
        (n, cleaned) for n, (_, _, cleaned) in enumerate(cases) if cleaned
    ]
    assert to_sorted_rows(
        result_df.where("doc_id = 5"), "n_removed_lines", "n_left_words"
    ) == [(2, 60)]


def test_removes_boilerplate_below_one_percent_frequency_on_large_host(spark):
    # Each case: (synthetic line, number of texts containing it, expected n_removed_lines, expected depleted).
    cases = [
        ("All rights reserved.", 6, 1, False),
        (line(9000, 200), 1, 0, False),
        (line(9000, 200), 5, 1, True),
        (line(9001, 200), 5, 0, False),
        ("Read more", 21, 1, False),
        ("Thank you", 20, 0, False),
        ("Yes.", 30, 0, False),
        ("| 12 | 34 | kg", 30, 0, False),
        ("Menu", 31, 1, False),
        ("本网站使用小型文本文件", 6, 1, False),
        ("เว็บไซต์นี้ใช้คุกกี้", 6, 1, False),
        ("阅读更多", 21, 1, False),
        ("是的。", 30, 0, False),
    ]
    rows = [
        (shared_line, *expected)
        for shared_line, n_texts, *expected in cases
        for _ in range(n_texts)
    ]
    rows += [("", 0, False)] * (3000 - len(rows))
    input_rows = [
        (n, f"{row[0]}\n{line(n, 60)}", "large") for n, row in enumerate(rows)
    ]
    result_df = apply_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, input_rows))
    assert to_sorted_rows(
        result_df, "doc_id", "n_removed_lines", "depleted", "kept"
    ) == [
        (n, n_removed, depleted, not depleted)
        for n, (_, n_removed, depleted) in enumerate(rows)
    ]


@pytest.mark.parametrize("copies", [6, 600])
def test_keeps_one_intact_article_among_near_duplicates_on_same_host(spark, copies):
    def make_variants(article: list[str], n: int) -> list[list[str]]:
        edited_article = [
            line_text + f" {line(-n, 1)}" * (i == n % 10)
            for i, line_text in enumerate(article)
        ]
        return [
            [*article[:-1], article[-1] + " " * n],
            [*article, f"Viewed {n} times"],
            edited_article,
        ]

    banner = "We use cookies here"
    articles = [[line(10 * i + n, 20) for n in range(10)] for i in range(3)]
    texts = [
        make_variants(articles[variant], n)[variant]
        for n in range(copies)
        for variant in range(3)
    ]
    texts += [[line(n, 60)] for n in range(1000, 3000)]
    rows = [(n, "\n".join([banner, *lines]), "news") for n, lines in enumerate(texts)]
    cleaned_df = materialize(
        corpus_pipeline.clean_lines(spark, create_df(spark, DOCUMENTS_SCHEMA, rows), "")
    )
    actual = to_sorted_rows(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, ""), "doc_id", "text"
    )
    assert actual == [
        (n, "\n".join(texts[n])) for n in [0, 1, 2, *range(3 * copies, len(texts))]
    ]


def test_removes_long_template_and_keeps_one_copy_of_each_article(spark):
    template = line(1000, 120)
    # On one host a single article has eight versions, and on the other every article has two.
    pages = [("few", article) for article in [*range(20), *[7] * 7]]
    pages += [("all", article) for article in range(20) for _ in range(2)]
    rows = [
        (n, f"{template}\n{line(article, 80)}\n{line(2000 + n, 3)}", host)
        for n, (host, article) in enumerate(pages)
    ]
    filtered_df = apply_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, rows)).where(
        "kept"
    )
    # If every page is duplicated, the template is indistinguishable from an article, so one copy is kept too.
    expected = [(n, 203 if n == 27 else 83) for n in [*range(20), *range(27, 67, 2)]]
    assert to_sorted_rows(filtered_df, "doc_id", "n_left_words") == expected


def test_removed_lines_and_depleted_flag_match_reference(spark):
    rng, rows_by_host = random.Random(4), {}
    for host in ("a", "b", None):
        articles = [
            [line(rng.random(), rng.randint(3, 25)) for _ in range(n)]
            for n in range(12)
        ]
        banners, texts = [f"{line(n, 3)} {{}}" for n in range(4)], []
        for _ in range(110):
            lines = [
                line_text for line_text in rng.choice(articles) if rng.random() < 0.9
            ]
            lines += [
                line(rng.random(), rng.choice([3, 15, 90]))
                for _ in range(rng.randrange(3))
            ]
            lines += [
                banner.format(rng.randrange(99)) for banner in rng.sample(banners, 2)
            ]
            texts.append(
                rng.choice(["\n", " \n\t"]).join(lines * rng.choice([1] * 9 + [2]))
            )
        rows_by_host[host] = list(
            zip(rng.sample(range(10**9), 120), texts + texts[:10])
        )

    expected = [
        (
            doc_id,
            "\n".join(
                brute_force.exclude_intervals(
                    text.split("\n"), [(n, 1) for n in removed]
                )
            ),
            depleted,
        )
        for rows in rows_by_host.values()
        for (doc_id, text), (removed, depleted) in zip(
            rows, brute_force.expected_line_removals(rows, LIMITS)
        )
    ]
    input_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, host) for host, rows in rows_by_host.items() for row in rows],
    )
    result_df = apply_quality_rules(input_df.repartition(3)).select(
        "doc_id", "document.text", "depleted"
    )
    assert to_sorted_rows(result_df) == sorted(expected)
    assert 50 < sum(depleted for *_, depleted in expected) < 300


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_rows(apply_quality_rules(create_df(spark, DOCUMENTS_SCHEMA, [])))
        == []
    )

"""Helpers for building small test corpora. All texts, hosts and labels are synthetic."""

import random
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "ei ch un ge ü sch be ß".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words\n",
    "ÉTÉ été İstanbul ΟΔΟΣ ǅ e\u0301 \u0301e ﬁn",
    "no\u00a0break \u00a0 wide\u3000 gap\u2003  thin\x85 next \x1c file",
    "漢字かな交じり文、😀 emoji 👩‍👩‍👧 and \x00 nul \U0010ffff",
    "  it's 12,345.67!?  we'll   stop...\n\n\n  # $5 & 100% <b>|</b> * ",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>.",
    "x" * 3000,
    "a a a a a a a a a a a a",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate lines of synthetic words, with short words much more frequent than long ones."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], [4, 4, 2, 1], k=n_words)
    words = ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with the columns an operator creates."""
    return df.withColumns(dict.fromkeys([*names.split(), "odd.name"], lit("clash")))


def make_edge_case_corpus(
    long_text_words: int = 60_000,
) -> list[tuple[int, str | None]]:
    """Return edge cases, prose, a duplicate and a very long text, including negative and huge IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 * seed) for seed in range(1, 20)),
        generate_text(3, 60),
    ]
    return [*enumerate(texts, -3), (2**62, generate_text(0, long_text_words))]

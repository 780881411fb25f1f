"""Rule-based cleaning: repetition within a text, and lines that a host repeats across texts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.functions.amounts import sum_or_zero
from forecourt.functions.flags import holds
from forecourt.llm.corpus import (
    WORD,
    let,
    normalize_whitespace,
    text_or_empty,
    split_words,
)
from forecourt.operators.joins import attach, with_group_aggregates
from forecourt.operators.lookups import salted_join, find_hot_keys
from forecourt.storage.scratch import materialize, workspace

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Khmer",
    "Lao",
    "Myanmar",
    "Thai",
    "Tibetan",
)

_TEXT = ["host", "content"]
_LINE = ["host", "line"]


@dataclass(frozen=True)
class QualityLimits:
    """A text fails with fewer than ``min_words`` or over ``max_repeat_percent`` repeated words.

    A line is frequent if it is in more than ``max_line_documents`` of a host's documents, however
    large the host is. Lines with fewer than three words that hold a letter recur by chance, so they
    must also be in more than ``max_line_percent`` of them; for two such words, more than
    ``max_pair_documents`` are enough too. In scripts without spaces, two letters count as such a
    word. A part of a text is too little if it has less than ``min_left_percent`` of its words, or
    fewer than ``min_left_words``.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 5
    max_line_percent: float = 1
    min_left_percent: float = 30
    min_left_words: int = 20
    max_pair_documents: int = 20

    def too_little(self, words: Column) -> Column:
        of_text = self.min_left_percent * col("n_words")
        return (words < self.min_left_words) | (100 * words < of_text)


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Measure, clean and judge every row of ``documents``.

    Of the original text, with words between ASCII white space: ``n_words``, their code points
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in a three-word window that occurs twice or more) and ``base_failed``.
    Of the cleaning: ``n_removed_lines``, ``n_left_words``, ``depleted``, and ``document``, which is
    the whole input row with the cleaned ``text``. It is ``kept`` if neither failed nor depleted.

    Lines are compared in lower case, with all numbers alike and white space squeezed. Texts with
    the same lines count as one document of their host. Frequent lines are removed, blank ones stay,
    and a text that has lost any is depleted if too little is left.

    An article is not lost for being copied. A text is a *copy* if too little of it lies in lines
    that no other document of the host has, and a frequent line is *copied* if most documents that
    have it are copies. Each line's first holder is the document with the smallest id that has it
    and does not fail. A text that loses a copied line is depleted if too little is left of what it
    is first to hold. But a copy that is first to hold enough of its words is the original. It keeps
    the copied lines that it is first to hold, and all of them if it would otherwise be depleted.

    Repeated rows get equal results. A null text is empty, a null host is one host and a null id is
    the largest. Texts of any length are judged whole, and an empty table gives an empty one. Other
    columns, whatever their names, appear only inside ``document``.
    """
    rows = documents.select(
        "doc_id",
        struct("*").alias("document"),
        xxhash64(host).alias("host"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("content"),
    )
    with workspace(documents.sparkSession) as keep:
        measured = materialize(_compute_row_signals(rows, limits))
        texts = measured.select(*_TEXT, *_SIGNALS, "base_failed").distinct()
        verdicts = keep(
            texts.join(
                _summarize_removals(_find_shared_lines(measured, limits), limits),
                _TEXT,
                "left",
            )
        )
        common_texts = keep(find_hot_keys(measured, _TEXT))

    depleted = coalesce("depleted", lit(False))
    cleaned = _remove_lines(col("document.text"), col("removed_lines"))
    return salted_join(rows, verdicts, _TEXT, "doc_id", "left", common_texts).select(
        "doc_id",
        *_SIGNALS,
        "base_failed",
        (~col("base_failed") & ~depleted).alias("kept"),
        size(coalesce("removed_lines", array())).cast("long").alias("n_removed_lines"),
        (col("n_words") - coalesce("removed_words", lit(0))).alias("n_left_words"),
        depleted.alias("depleted"),
        col("document").withField("text", cleaned).alias("document"),
    )


def compute_text_signals(text: Column) -> Column:
    """A struct of the counts that one non-null text gives on its own."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def signals(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_window_words),
        }
        return struct(
            [count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(split_words(text), signals)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    def window(first: Column, at: Column) -> Column:
        return xxhash64(
            first, *(get(words, at + step) for step in range(1, _WINDOW_WORDS))
        )

    windows = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    return transform(F.slice(words, 1, windows), window)


def _count_repeated_window_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side, which keeps long texts from being quadratic."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def up_to_next(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, up_to_next), lit(0), lambda total, n: total + n
        )

    placed = transform(
        windows, lambda key, at: struct(key.alias("hash"), at.alias("start"))
    )
    starts = let(sort_array(placed), repeated_starts)
    return when(_count_duplicates(windows) == 0, 0).otherwise(let(starts, covered))


def _compute_row_signals(rows: DataFrame, limits: QualityLimits) -> DataFrame:
    """Each row's signals and the hashes of its ``lines``, in place of its text."""

    def described(raw: Column, number: Column) -> Column:
        def figures(line: Column) -> Column:
            spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
            return struct(
                number.alias("number"),
                xxhash64(regexp_replace(lower(line), "[0-9]+", "0")).alias("line"),
                (spaces + 1).alias("words"),
                _max_line_frequency(line, limits).alias("ceiling"),
            )

        return when(raw.rlike(WORD), let(normalize_whitespace(raw), figures))

    lines = array_compact(transform(split("text", "\n"), described)).alias("lines")
    signals = inline(array(compute_text_signals(col("text"))))
    n_words = col("n_words")
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    measured = rows.select("doc_id", *_TEXT, lines, signals)
    return measured.withColumn("base_failed", (n_words < limits.min_words) | repetitive)


def _find_shared_lines(measured: DataFrame, limits: QualityLimits) -> DataFrame:
    """Each text's lines that another document has too, with ``is_frequent`` and ``is_first``."""
    turn = coalesce(col("doc_id").try_cast("long"), lit(2**63 - 1))
    document = xxhash64(sort_array(array_distinct("lines.line")))
    # As a generator's output, the hash is computed once per text and not once per line.
    texts = measured.withColumn("turn", turn).withColumn(
        "document", explode(array(document))
    )
    lines = texts.select(
        *_TEXT, "document", "base_failed", "turn", "n_words", inline("lines")
    )

    holders = count_distinct("document").alias("holders")
    hosts = (
        texts.where("size(lines) > 0")
        .groupBy("host")
        .agg(holders)
        .toDF("host", "of_host")
    )
    counts = lines.groupBy(*_LINE, "ceiling").agg(holders).where("holders > 1")
    is_widespread = 100 * col("holders") > limits.max_line_percent * col("of_host")
    above_limit = col("holders") > limits.max_line_documents
    is_frequent = holds(
        above_limit & (is_widespread | (col("holders") > col("ceiling")))
    )
    shared = attach(counts, hosts, ["host"]).select(
        *_LINE, is_frequent.alias("is_frequent")
    )

    held = attach(lines, materialize(shared), _LINE, "inner")
    held = held.groupBy(held.drop("turn", "ceiling").columns).agg(
        F.min("turn").alias("turn")
    )
    first = F.min(struct("base_failed", "turn", "document"))["document"]
    held = with_group_aggregates(held, _LINE, first_holder=first)
    return held.withColumn("is_first", col("document") == col("first_holder"))


def _summarize_removals(shared: DataFrame, limits: QualityLimits) -> DataFrame:
    """``removed_lines``, by number, ``removed_words`` and ``depleted`` of texts that lose any."""

    def words_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("words")))

    frequent = when(col("is_frequent"), struct("number", "line", "words", "is_first"))
    n_words = col("n_words")
    is_first = col("is_first")
    first_held = col("first_held")
    texts = shared.groupBy(*_TEXT, "document", "n_words").agg(
        limits.too_little(n_words - F.sum("words")).alias("is_copy"),
        limits.too_little(n_words - words_where(~is_first | col("is_frequent"))).alias(
            "in_need"
        ),
        (n_words - words_where(~is_first)).alias("first_held"),
        collect_list(frequent).alias("lines"),
    )
    copies = count_distinct(when(col("is_copy"), col("document")))
    lines = texts.select(*texts.columns[:-1], inline("lines"))
    lines = with_group_aggregates(
        lines, _LINE, is_copied=2 * copies > count_distinct("document")
    )

    is_original = col("is_copy") & ~limits.too_little(first_held)
    stays = col("is_copied") & is_original & (is_first | col("in_need"))
    left = n_words - F.sum("words")
    left_of_its_own = first_held - words_where(is_first)
    depleted = limits.too_little(
        when(bool_or("is_copied"), left_of_its_own).otherwise(left)
    )
    return (
        lines.where(~stays)
        .groupBy(*_TEXT, "n_words", "first_held")
        .agg(collect_list("number"), F.sum("words"), depleted)
        .drop("n_words", "first_held")
        .toDF(*_TEXT, "removed_lines", "removed_words", "depleted")
    )


def _max_line_frequency(line: Column, limits: QualityLimits) -> Column:
    """How many texts may share a line on a host of any size; null if only their share counts."""
    unspaced = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS)

    def has_words(count: int) -> Column:
        spaced = line.rlike(rf"^(?:\P{{L}}*+\p{{L}}\S*+){{{count}}}")
        return spaced | line.rlike(rf"^(?:[^{unspaced}]*+[{unspaced}]){{{2 * count}}}")

    pair_ceiling = when(has_words(2), limits.max_pair_documents)
    return when(has_words(3), limits.max_line_documents).otherwise(pair_ceiling)


def _remove_lines(text: Column, numbers: Column) -> Column:
    def others(lines: Column) -> Column:
        left = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(left, lambda number: get(lines, number)), "\n")

    return when(numbers.isNull(), text).otherwise(let(split(text, "\n"), others))

"""Quality rules that clean a document line by line before they judge it, in native expressions.

A good article with a menu and a cookie notice loses those lines and stays. A page that is mostly
such lines loses too much and is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    exists,
    flatten,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from editstream.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    coalesce_empty,
    map_sliding_windows,
    split_words,
)

SYMBOLS = "#*$%&|<>"

# A sentence-ending mark, then any closing quotes, brackets and white space.
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»」)\]\x20\x09-\x0D]*\z"""
# Three marks in a row that are not an ellipsis, or a doubled exclamation or question mark.
PUNCTUATION_RUN_PATTERN = r"[!?]{2,}|[#*$%&<>=_~^@+]{3,}"
# What stands between the items of a menu or a breadcrumb trail.
MENU_SEPARATOR_PATTERN = r"\|| [>›»·•/] "
# Stock phrases of web pages and licence notices, in lower case.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits for a line, then for a document. Shares are in percent."""

    max_punctuation_runs_percent: int = 20
    max_separators_percent: int = 20
    max_notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30


def find_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """The first rule that a line breaks: "navigation", "punctuation" or "boilerplate"; else null.

    Separators and punctuation runs are held against the line's space-separated items. A stock
    phrase condemns only a short line, since a paragraph may be about it.
    """

    def exceeds(pattern: str, percent: int) -> Column:
        items = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        found = regexp_count(line, lit(pattern))
        return bind_once(
            found, lambda count: (count > 1) & (100.0 * count > percent * items)
        )

    def has_phrase(lowered: Column) -> Column:
        return exists(
            lit(list(rules.boilerplate)), lambda phrase: lowered.contains(phrase)
        )

    noisy = exceeds(PUNCTUATION_RUN_PATTERN, rules.max_punctuation_runs_percent)
    complete = line.endswith(".") | line.rlike(SENTENCE_END_PATTERN)
    notice = (length(line) <= rules.max_notice_chars) & bind_once(
        lower(line), has_phrase
    )
    return (
        when(
            exceeds(MENU_SEPARATOR_PATTERN, rules.max_separators_percent), "navigation"
        )
        .when(noisy | ~complete, "punctuation")
        .when(notice, "boilerplate")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row of `docs` (doc_id, text): its `doc_id`, measures, verdict and `clean_text`.

    `clean_text` holds the lines that break no rule and repeat no earlier line; blank lines go too.
    `lost_chars` counts the code points of the other lines that have a word. The measures are of the
    text as it came:

        n_words, word_chars   words, and the code points in them
        n_symbols             characters of `SYMBOLS`
        n_dup_lines           lines with a word that equal an earlier line
        n_repeat_words        words inside a window of words that occurs more than once

    `base_failed` marks a text with too few or too many repeated words. A document is `kept` unless
    it has failed so or loses too much. A null text is empty, and so fails. Every row is judged by
    itself, and other columns are left out.
    """
    text = coalesce_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = struct(
        bind_once(
            split_words(text), lambda words: _compute_word_metrics(words, rules)
        ).alias("words"),
        bind_once(lines, lambda bound: _compute_line_metrics(bound, rules)).alias(
            "lines"
        ),
        regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    )
    measured = docs.select("doc_id", inline(array(measures))).select(
        "*", "words.*", "lines.*"
    )
    n_words = col("n_words")
    repeated = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * repeated > rules.max_repeated_percent * n_words
    )
    lost = col("line_chars") - length(replace("clean_text", lit("\n")))
    return measured.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & (100 * lost <= rules.max_lost_percent * col("line_chars"))).alias(
            "kept"
        ),
        lost.alias("lost_chars"),
        "clean_text",
    )


def _compute_word_metrics(words: Column, rules: QualityRules) -> Column:
    width = rules.repeat_window
    windows = map_sliding_windows(words, width, lambda *run: concat_ws(" ", *run))
    # Equal windows agree in every other word too. That cheap test spares most texts the exact one.
    sketches = map_sliding_windows(words, width, lambda *run: xxhash64(*run[::2]))
    may_repeat = bind_once(
        sketches, lambda bound: size(array_distinct(bound)) < size(bound)
    )
    repeated = when(may_repeat, _count_repeated_words(windows, width)).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        repeated.cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column, width: int) -> Column:
    """How many words lie in a window that occurs twice. Sorting makes equal windows neighbours."""

    def starts_if_equal(left: Column, right: Column) -> Column:
        return when(left.words == right.words, array(left.start, right.start))

    def covered(starts: Column) -> Column:
        gains = map_sliding_windows(
            starts, 2, lambda start, later: least(later - start, lit(width))
        )
        last_window = least(size(starts), lit(1)) * width
        return aggregate(gains, last_window, lambda total, gain: total + gain)

    placed = transform(
        windows, lambda run, at: struct(run.alias("words"), at.alias("start"))
    )
    twins = bind_once(
        sort_array(placed),
        lambda ordered: map_sliding_windows(ordered, 2, starts_if_equal),
    )
    return bind_once(sort_array(flatten(array_compact(twins))), covered)


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    distinct = array_distinct(lines)
    clean = F.filter(distinct, lambda line: find_line_violation(line, rules).isNull())
    return struct(
        (size(lines) - size(distinct)).cast("long").alias("n_dup_lines"),
        length(concat_ws("", lines)).cast("long").alias("line_chars"),
        concat_ws("\n", clean).alias("clean_text"),
    )

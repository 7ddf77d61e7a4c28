"""Line-first cleaning, with built-in functions only: drop bad lines, then documents that lose too much.

Everything is computed within a document's own row, so nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.expressions import (
    WORD,
    bind,
    coalesce_text,
    temp_column_name,
    extract_words,
)

# Words in a window whose return marks a text as repetitive.
REPEAT_WINDOW_SIZE = 8

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&~=+^@_]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›]|[>»](?<=\s.)\s"

# Lines that are nothing but the label of a link or button.
MENU_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases of legal notices, consent banners and filler.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class CleaningRules:
    """When a line fails, and when a document does. A spacing is a mean number of characters between marks."""

    menu_spacing: int = 30
    punctuation_run_spacing: int = 25
    max_boilerplate_chars: int = 200
    max_lost_percent: int = 50
    min_words: int = 20
    max_repeat_percent: int = 30


DEFAULT_RULES = CleaningRules()


def first_failed_rule(line: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name the first rule that a line fails: navigation, boilerplate or punctuation. Null if none, or if blank."""

    def is_dense(pattern: str, at_least: int, spacing: int) -> Column:
        return regexp_count(line, lit(pattern)) >= greatest(
            length(line) / spacing, lit(at_least)
        )

    is_short = length(line) <= rules.max_boilerplate_chars
    is_label = is_short & line.rlike(
        rf"(?i)^[\s\p{{P}}]*+(?:{'|'.join(MENU_LABELS)})[\s\p{{P}}]*+$"
    )
    is_notice = is_short & lower(line).rlike("|".join(BOILERPLATE_PHRASES))
    return (
        when(~line.rlike(WORD), lit(None))
        .when(
            is_label | is_dense(MENU_SEPARATOR_PATTERN, 2, rules.menu_spacing),
            "navigation",
        )
        .when(is_notice, "boilerplate")
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            | is_dense(PUNCTUATION_RUN_PATTERN, 3, rules.punctuation_run_spacing),
            "punctuation",
        )
    )


def clean_lines(
    documents: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Remove failing lines from every whole text, and judge the document. These columns are added:

    - of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
      that equal an earlier one) and ``n_repeat_words`` (words in 8-word windows that occur twice or more);
    - ``clean_text``, ``lost_chars`` (the characters of removed words), and the number of lines removed by
      each rule: ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``;
    - ``base_failed`` (too few words, or too many repeated) and ``kept`` (neither that, nor too much lost).

    A null text counts as empty: all counts are 0, its clean text is empty and it is not kept. Rows are
    judged one by one, so ids, repeated rows and other columns play no part. No rows give no rows.
    """
    text = coalesce_text("text")
    of_words = temp_column_name("words")
    of_lines = temp_column_name("lines")
    measured = documents.withColumns(
        {
            of_words: bind(extract_words(text), _compute_word_stats),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            of_lines: bind(_apply_line_rules(text, rules), _compute_line_stats),
        }
    )
    for group in (of_words, of_lines):
        fields = measured.schema[group].dataType.names
        measured = measured.withColumns(
            {name: col(group)[name] for name in fields}
        ).drop(group)

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost_too_much = 100 * col("lost_chars") > rules.max_lost_percent * col("word_chars")
    return measured.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~lost_too_much}
    )


def _apply_line_rules(text: Column, rules: CleaningRules) -> Column:
    return transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )


def _compute_line_stats(judged: Column) -> Column:
    def n_failing(rule: str) -> Column:
        return (
            size(F.filter(judged, lambda each: each["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    worded = F.filter(judged["line"], lambda line: line.rlike(WORD))
    passed = F.filter(judged, lambda each: each["rule"].isNull())["line"]
    removed = F.filter(judged, lambda each: each["rule"].isNotNull())["line"]
    return struct(
        bind(worded, lambda lines: size(lines) - size(array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        array_join(passed, "\n").alias("clean_text"),
        _count_characters(extract_words(array_join(removed, "\n"))).alias("lost_chars"),
        *map(n_failing, ("navigation", "boilerplate", "punctuation")),
    )


def _compute_word_stats(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW_SIZE - 1))
    # Equal windows hash alike, so a text whose hashes all differ needs no sort.
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW_SIZE))
    )
    may_repeat = (size(words) > REPEAT_WINDOW_SIZE) & (
        size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW_SIZE
    )

    def window_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_SIZE)).alias("words"),
            start.alias("start"),
        )

    n_repeated = when(
        may_repeat,
        bind(sort_array(transform(starts, window_at)), _count_repeated_words),
    ).otherwise(0)
    return struct(
        size(words).cast("long").alias("n_words"),
        _count_characters(words).alias("word_chars"),
        n_repeated.cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by those of the sorted windows that equal a neighbor."""

    def has_twin(window: Column, at: Column) -> Column:
        return window["words"].isin(
            get(windows, at - 1)["words"], get(windows, at + 1)["words"]
        )

    def count_covered(starts: Column) -> Column:
        newly = transform(
            starts,
            lambda start, at: least(
                start - get(starts, at - 1), lit(REPEAT_WINDOW_SIZE)
            ),
        )
        return aggregate(newly, lit(0), lambda total, more: total + more)

    return bind(sort_array(F.filter(windows, has_twin)["start"]), count_covered)


def _count_characters(words: Column) -> Column:
    return length(concat_ws("", words)).cast("long")

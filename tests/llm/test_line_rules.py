"""Tests for line-level text cleaning."""

import random
import re
from collections import Counter

import pytest

from earshot.llm.line_rules import clean_lines, first_failed_rule
from earshot.llm.queries import line_cleaning
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    prose,
    read_rows,
    add_conflicting_columns,
    words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic lines mapped to the rule each should fail, or None if it should pass.
LINE_CASES = {
    "The river rose overnight.": None,
    'She asked, "Why?"\r': None,
    "It rained. Write to jo@example.com": None,
    "今日は晴れです。": None,
    "If a > b, swap them... twice!": None,
    " \t": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "Read more...": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS.!!": "punctuation",
    prose(1, 35)
    + " This is why the privacy policy was changed, as "
    + prose(2, 20): None,
}


def compute_base_stats(text):
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    stats = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *stats, len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)


def test_each_line_fails_expected_rule(spark):
    lines = make_corpus_df(spark, LINE_CASES)
    assert (
        dict(lines.select("text", first_failed_rule(lines.text)).collect())
        == LINE_CASES
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "#", "\t"], [9, 2, 2, 0.2, 0.5], k=size)
        )
        for size in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, "x " * 50_000]
    rows = sorted(
        clean_lines(make_corpus_df(spark, texts))
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in rows] == [compute_base_stats(text) for text in texts]


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    body, menu = prose(3, 30), "Home | News | Sport"
    long_menu = " | ".join(words(prose(4, 60)))
    documents = make_corpus_df(
        spark, [f"{menu}\n{body}\n\nAll rights reserved.", f"{long_menu}\n{body}"]
    )
    accepted, rejected = sorted(clean_lines(documents).collect())
    assert (accepted.clean_text, accepted.lost_chars, accepted.kept) == (
        f"{body}\n",
        33,
        True,
    )
    assert (
        accepted.n_navigation_lines,
        accepted.n_boilerplate_lines,
        accepted.n_punctuation_lines,
    ) == (1, 1, 0)
    assert (rejected.clean_text, rejected.base_failed, rejected.kept) == (
        body,
        False,
        False,
    )


def test_null_and_duplicate_rows_are_evaluated_independently(spark):
    rows = clean_lines(
        add_conflicting_columns(make_df(spark, [(None, None)] * 2, TEXTS_SCHEMA))
    ).collect()
    assert [(row.n_words, row.clean_text, row.kept) for row in rows] == [
        (0, "", False)
    ] * 2
    assert_conflicting_columns_preserved(rows[0], "kept")


def test_filtering_agrees_with_quality_labels(spark, realistic_dir):
    rows = {row.doc_id: row for row in line_cleaning(spark, realistic_dir).collect()}
    assert all(
        rows[doc["doc_id"]][1:7] == compute_base_stats(doc["text"])
        for doc in read_rows(realistic_dir, "documents")
    )
    labels = [
        label
        for label in read_rows(realistic_dir, "labels")
        if not rows[label["doc_id"]].base_failed
    ]
    assert sum(
        rows[label["doc_id"]].kept == label["quality"] for label in labels
    ) == pytest.approx(len(labels), rel=0.02)

"""Tests for source mixing: quotas, flow-based token allocation and document sampling."""

from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import mixing
from earshot.llm.flow import compute_capped_targets, allocate_tokens
from earshot.llm.mixing import mix_sources
from earshot.llm.queries import source_mix
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_rows,
    add_conflicting_columns,
    words,
)

SOURCE_TEXTS_SCHEMA = "doc_id long, text string, source string"
PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 100, None: 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert compute_capped_targets(sizes, weights, 225, 2) == {
        "a": 20,
        "b": 80,
        "c": 125,
        None: 0,
    }
    assert compute_capped_targets(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        None: 0,
    }


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=3, max_size=3))
def test_allocation_is_min_cost_max_flow(quota_values):
    supplies = dict.fromkeys(PATTERNS, 2)
    quotas = dict(zip("abc", quota_values))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = (
            min(amounts) >= 0
            and max(outflow.values()) <= 4
            and inflow <= Counter(quotas)
        )
        return feasible, sum(amounts), -sum(amount**2 for amount in outflow.values())

    flow = allocate_tokens(supplies, quotas, 2)
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, product(range(5), repeat=5))
    )


def test_thousands_of_overlapping_patterns_are_upsampled_evenly():
    supplies = dict.fromkeys(combinations("abcdefghijklmnopqrst", 4), 1600)
    quotas = {
        source: 4845 * (180 if source < "k" else 60)
        for source in "abcdefghijklmnopqrst"
    }
    assert {
        sum(allocation.values())
        for allocation in allocate_tokens(supplies, quotas, 2).values()
    } == {2400}


def test_shared_documents_are_allocated_to_source_without_exclusive_documents(spark):
    rows = [
        (doc_id, "two words", [["wide"], ["wide", "narrow", "wide"]][doc_id % 2])
        for doc_id in range(1000)
    ]
    documents = make_df(spark, rows, "doc_id long, text string, lists array<string>")
    mix = mix_sources(documents, {"wide": 1, "narrow": 1}, budget=1.5, sources="lists")
    copies = mix.copies().collect()
    assert Counter((row.drawn_for, row.doc_id % 2) for row in copies) == {
        ("wide", 0): 750,
        ("narrow", 1): 750,
    }
    assert Counter(Counter(row.doc_id for row in copies).values()) == {1: 500, 2: 500}
    assert bag(mix.sources) == bag(
        [("narrow", 1000, 1500.0, 1500), ("wide", 2000, 1500.0, 1500)]
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "aab"[doc_id % 3]) for doc_id in range(900)
    ]
    documents = make_df(spark, rows, SOURCE_TEXTS_SCHEMA)
    samples = [
        bag(
            mix_sources(
                documents.repartition(n), {"a": 1, "b": 1}, 0.5, seed=seed
            ).copies()
        )
        for n, seed in ((1, 1), (6, 1), (6, 2))
    ]
    assert samples[0] == samples[1] != samples[2]


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "null"),
        (9, "twice", ""),
        (9, "twice", ""),
        (10, "unwanted", "other"),
        (11, "", "blank"),
    ]
    weights = {None: 1, "null": 1, "": 1, "blank": 1}
    copies = (
        mix_sources(
            add_conflicting_columns(make_df(spark, rows, SOURCE_TEXTS_SCHEMA)),
            weights,
            budget=9,
        )
        .copies()
        .collect()
    )
    assert bag(row[:3] for row in copies) == bag(
        2 * [row for row in rows if words(row[1]) and row[2] != "other"]
    )
    assert_conflicting_columns_preserved(copies[0], "size")


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_duplicate_ids_are_sampled_individually(spark, doc_id):
    documents = make_df(
        spark, [(doc_id, f"text {i}", "a") for i in range(500)], SOURCE_TEXTS_SCHEMA
    )
    assert mix_sources(documents, {"a": 1}, budget=0.4).copies().count() == 200


def test_rejects_too_many_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="sets of sources"):
        mix_sources(
            make_df(spark, [(1, "x", "a"), (2, "y", "b")], SOURCE_TEXTS_SCHEMA), {}
        )


@pytest.mark.parametrize("folder", ["realistic_dir", "odd_corpus"])
def test_each_source_is_within_one_document_of_its_target(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = source_mix(spark, data_dir).collect()
    sizes = [
        (doc["doc_id"], len(words(doc["text"])))
        for doc in read_rows(data_dir, "documents")
    ]
    assert bag(row[:2] for row in rows) == bag(sizes)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for source in {row.source for row in rows}:
        group = [row for row in rows if row.source == source]
        assert (
            group[0].source_size
            == sum(row.size for row in group)
            >= group[0].target / 2
        )
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 1
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)

"""Tests for near-duplicate components, checked against brute-force pairwise comparison of shingle sets."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from earshot.llm import near_duplicates, queries
from earshot.llm.components import EDGE_SCHEMA, connected_components
from earshot.llm.minhash import HammingIndex
from earshot.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from earshot.llm.near_tiles import assign_secondary_tiles
from earshot.sources.scratch import materialize
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_words,
    make_corpus_df,
    prose,
    read_rows,
    add_conflicting_columns,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, width, threshold_pct):
    shingles = []
    for tokens in (
        words((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ):
        shingles.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    roots = np.arange(len(shingles))
    for i, j in combinations(range(len(shingles)), 2):
        n_common = len(shingles[i] & shingles[j])
        if n_common and 100 * n_common >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - n_common
        ):
            roots[roots == max(roots[i], roots[j])] = min(roots[i], roots[j])
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots.tolist())
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_key(spark, chunk_errors):
    index = HammingIndex(0.85, chunk_errors=chunk_errors)
    rng = random.Random(1)
    signatures = np.zeros((60, index.length), np.uint16)
    for signature in signatures[1:]:
        # Worst case: give each chunk one more mismatch than it tolerates, up to the Hamming radius in total.
        chunks = rng.sample(index.chunks(), len(index.chunks()))
        signature[
            [pos for chunk in chunks for pos in rng.sample(chunk, chunk_errors + 1)][
                : index.radius
            ]
        ] = 7
    signatures[-1] = 7
    df = make_df(spark, [(sig.tobytes(),) for sig in signatures], "signature binary")
    base_keys, *neighbor_keys, unrelated_keys = (
        set(row[0]) for row in df.select(index.keys("signature")).collect()
    )
    assert (
        all(base_keys & keys for keys in neighbor_keys)
        and not base_keys & unrelated_keys
    )


def test_index_rejects_too_low_similarity_threshold():
    with pytest.raises(ValueError, match="leaves nothing"):
        HammingIndex(0.05)


def test_connected_components_on_long_path_and_large_star_graphs(cramped):
    path = random.Random(2).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (-1, -2),
        (-1, -2),
    ]
    expected = (
        {node: 0 for node in range(1, 400)}
        | {node: 1000 for node in [*range(1001, 1300), 2000]}
        | {-1: -2}
    )
    assert bag(
        connected_components(
            materialize(make_df(cramped, edges, EDGE_SCHEMA).repartition(8))
        )
    ) == bag(expected.items())


@pytest.mark.parametrize(
    ("session", "width", "percent"), [("spark", 5, 80), ("cramped", 3, 85)]
)
def test_components_match_brute_force(request, session, width, percent):
    base = prose(1, 200)
    passage = prose(2, 80)
    chain = [prose(3, 150)]
    for seed in range(30):
        chain.append(replace_words(chain[-1], seed, 3))
    texts = (
        [replace_words(base, seed, seed % 12) for seed in range(120)]
        + chain
        + [base.upper()] * 20
    )
    # Pairs that are similar to the large cluster, but are near-duplicates only of each other.
    texts += [
        replace_words(replace_words(base, 500 + seed // 2, 14), seed, 1)
        for seed in range(40)
    ]
    texts += (
        [f"{passage} {prose(seed, seed % 40)}" for seed in range(100, 160)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[:5]
    )
    texts += [replace_words(EDGE_CASE_TEXTS[-1], 1, 300), "one two", "one two one"]
    random.Random(3).shuffle(texts)
    documents = make_corpus_df(request.getfixturevalue(session), texts)
    components = near_duplicate_components(
        documents, width, HammingIndex(percent / 100)
    )
    assert sorted(components.collect()) == brute_force_near_duplicates(
        texts, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in zip("aabb", (100, 85, 100, 84))
    ]
    components = near_duplicate_components(
        make_corpus_df(spark, texts), 1, HammingIndex(0.85)
    )
    assert [row.component_id for row in sorted(components.collect())] == [0, 0, 2, 3]


@pytest.mark.parametrize(
    ("texts", "n_kept", "expected_visits"),
    [
        ([replace_words(prose(1, 300), seed, 1) for seed in range(400)], 1, [800, 0]),
        (
            [f"{prose(1, 300)} {prose(seed, 100)}" for seed in range(2, 402)],
            400,
            [0, 0],
        ),
    ],
    ids=["close copies", "shared passage"],
)
def test_skewed_bucket_requires_linear_work(
    cramped, monkeypatch, texts, n_kept, expected_visits
):
    assignment_counts = []
    original_link = near_duplicates._link

    def link_spy(documents, assignments, *args):
        assignment_counts.append(assignments.distinct().count())
        return original_link(documents, assignments, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    assert (
        near_duplicate_components(make_corpus_df(cramped, texts)).filter("kept").count()
        == n_kept
    )
    assert assignment_counts == expected_visits


def test_nodes_share_a_tile_when_home_and_component_ids_collide(cramped):
    rows = [(5, 5000, 1, 2), (6, 5000, 1, 2), (9, 1, 5, 1)]
    home_assignments = make_df(
        cramped, rows, "node long, load long, home long, n_blocks long"
    )
    members = make_df(cramped, [(0, 6), (0, 9)], "key long, node long")
    assignments = assign_secondary_tiles(
        members, home_assignments, make_df(cramped, [(6, 5)], EDGE_SCHEMA)
    ).collect()
    assert {row.node for row in assignments} == {6, 9} and len(
        {row.tile for row in assignments}
    ) == 1


def test_shared_doc_id_merges_components_of_all_its_texts(either_session):
    texts = [prose(seed, 150) for seed in range(40)]
    rows = [(50, text) for text in texts] + [
        (100 + seed, replace_words(text, seed, 1)) for seed, text in enumerate(texts)
    ]
    rows += [(7, replace_words(texts[3], 99, 1)), (8, prose(99, 150))]
    components = near_duplicate_components(
        make_df(either_session, rows, TEXTS_SCHEMA)
    ).select("doc_id", "component_id")
    assert bag(components) == bag(
        (doc_id, 8 if doc_id == 8 else 7) for doc_id, _ in rows
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(1, 100)
    rows = [
        (5, text),
        (2, replace_words(text, 1, 1)),
        (2, replace_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA))
    ).collect()
    assert bag(row[:2] for row in deduplicated) == bag(rows[2:])
    assert_conflicting_columns_preserved(deduplicated[0])


def test_query_matches_brute_force(spark, realistic_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_rows(realistic_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert sorted(
        queries.near_duplicates(spark, realistic_dir).collect()
    ) == brute_force_near_duplicates(texts, 3, 85)

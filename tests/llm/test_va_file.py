"""Tests for top-k search in a vector-approximation file (VA-file), checked against brute force."""

import math

import duckdb
import numpy as np
import pytest

from earshot.llm.queries import top_inner_products
from earshot.llm.queries_sql import TOP_INNER_PRODUCTS
from earshot.llm.va_file import Shard, build_va_file
from tests.helpers import assert_same_table, make_df
from tests.llm.corpora import add_conflicting_columns


@pytest.mark.parametrize(("kind", "bits"), [("long", 1), ("double", 5)])
def test_search_matches_brute_force_with_duplicate_vectors(either_session, kind, bits):
    matrix = np.random.default_rng(1).integers(-40, 40, (300, 8)) * (
        1 if kind == "long" else 0.125
    )
    matrix[::3], matrix[5] = matrix[0], 0
    vectors = add_conflicting_columns(
        make_df(
            either_session,
            enumerate(matrix.tolist()),
            f"vec_id long, vector array<{kind}>",
        )
    )
    actual = build_va_file(vectors, bits).search(
        vectors.filter("vec_id % 5 = 0"), 7, exclude_own_id=True
    )
    expected = []
    for query_id in range(0, 300, 5):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert sorted(actual.collect()) == expected


def test_pruning_limits_exact_vector_reads():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 32))
    queries = rng.normal(size=(20, 32))
    for query, result in zip(
        queries, Shard.of(np.arange(4000), vectors, 6).search(queries, 10), strict=True
    ):
        assert result.ids.tolist() == np.argsort(-vectors @ query)[:10].tolist()
        assert result.n_read < 400


def test_running_top_k_reduces_reads_and_breaks_ties_across_shards():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (8000, 16))
    queries = rng.integers(-9, 9, (20, 16))
    ids = np.arange(8000)
    running_top_k, n_independent_reads = [], 0
    for shard in (
        Shard.of(ids[start::16], vectors[start::16], 3) for start in range(16)
    ):
        running_top_k = shard.search(queries, 10, so_far=running_top_k)
        n_independent_reads += sum(
            result.n_read for result in shard.search(queries, 10)
        )
    for query, result in zip(queries, running_top_k, strict=True):
        assert (
            result.ids.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
        )
    assert sum(result.n_read for result in running_top_k) < n_independent_reads / 2


def test_drops_invalid_rows_and_keeps_duplicates_as_candidates(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    rows += [(None, [9.0]), (4, None), (5, [math.nan]), (6, [None])]
    vectors = make_df(spark, rows, "vec_id long, vector array<double>")
    actual = build_va_file(vectors).search(vectors.filter("vec_id IN (1, 4, 5)"), 10)
    assert sorted(actual.collect()) == [
        (1, 1, 1, 5.0),
        (1, 2, 1, 5.0),
        (1, 3, 2, 3.0),
        (1, 4, 3, 0.0),
    ]
    assert build_va_file(vectors).search(vectors.limit(0), 3).isEmpty()
    assert build_va_file(vectors.limit(0)).search(vectors, 3).isEmpty()


@pytest.mark.parametrize("folder", ["realistic_dir", "odd_corpus", "empty_corpus"])
def test_top_inner_products_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        expected = connection.sql(TOP_INNER_PRODUCTS).to_arrow_table()
    assert_same_table(top_inner_products(spark, data_dir).toArrow(), expected)

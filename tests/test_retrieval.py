"""Tests for full-catalog retrieval, using brute-force scoring as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from earshot.functions.arrow import pack_rows_downcast, unpack_to_doubles
from earshot.models import approximate
from earshot.models.factors import FactorModel
from earshot.plans.imported_model import approx_recommend_top_k
from earshot.sources import schemas
from tests.helpers import (
    assert_same_table,
    make_df,
    measure_shuffle_writes,
    collect_vectors,
)


def make_factor_model(spark, user_factors, item_factors):
    users_df = make_df(spark, enumerate(user_factors.tolist()), schemas.USER_VECTORS)
    recording_rows = [
        (f"r{i:05d}", vector) for i, vector in enumerate(item_factors.tolist())
    ]
    return FactorModel(
        users_df,
        make_df(spark, recording_rows, schemas.RECORDING_VECTORS),
        user_factors.shape[1],
    )


def compute_all_scores(model):
    item_vectors = collect_vectors(model.recordings, "recording_msid")
    item_factors = np.array(list(item_vectors.values()))
    return {
        user: dict(
            zip(item_vectors, np.cumsum(item_factors * user_vector, axis=1)[:, -1])
        )
        for user, user_vector in collect_vectors(model.users, "user_id").items()
    }


def brute_force_top_k(model, k, seen_pairs=()):
    for user, scores in sorted(compute_all_scores(model).items()):
        ranked = sorted(
            (-score, key)
            for key, score in scores.items()
            if (user, key) not in seen_pairs
        )
        yield from (
            (user, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked[:k], 1)
        )


def compute_top_k_precision(model, lists_df, k):
    rows = sorted(lists_df.collect())
    scores = compute_all_scores(model)
    n_hits = 0
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(scores) for rank in range(1, k + 1)
    ]
    for start in range(0, len(rows), k):
        entries = [(-row.score, row.recording_msid) for row in rows[start : start + k]]
        user_scores = scores[rows[start].user_id]
        assert entries == sorted({(-user_scores[key], key) for _, key in entries})
        kth_best = sorted(user_scores.values())[-k]
        n_hits += sum(user_scores[key] >= kth_best for _, key in entries)
    return n_hits / len(rows)


@pytest.fixture
def odd_model(any_session):
    """Build an edge-case model: inexact floats, zero vectors, a third of items identical and a user with no positive scores."""
    rng = np.random.default_rng(1)
    user_factors = rng.normal(size=(70, 7))
    item_factors = rng.normal(size=(4500, 7)) * rng.lognormal(size=(4500, 1))
    item_factors[:, 0] = np.abs(item_factors[:, 0])
    item_factors[::3], item_factors[5::400] = 3 * np.abs(user_factors[2]), 0
    user_factors[0], user_factors[1] = 0, [-1, 0, 0, 0, 0, 0, 0]
    return make_factor_model(any_session, user_factors, item_factors)


def test_approximate_top_k_is_exact_with_full_slack(odd_model):
    assert (
        compute_top_k_precision(
            odd_model, approximate.recommend_approximately(odd_model, 300, slack=1), 300
        )
        == 1
    )


@pytest.mark.parametrize("n_recordings", [0, 1, 5])
def test_approximate_top_k_is_exact_for_tiny_catalog(spark, n_recordings):
    model = make_factor_model(
        spark, np.ones((2, 3)), np.arange(3.0 * n_recordings).reshape(-1, 3)
    )
    expected = list(brute_force_top_k(model, 2)) if n_recordings else []
    assert sorted(approximate.recommend_approximately(model, 2).collect()) == expected


def test_approximate_top_k_handles_edge_case_vectors(odd_model):
    assert (
        compute_top_k_precision(
            odd_model, approximate.recommend_approximately(odd_model, 20), 20
        )
        >= 0.9
    )


def test_batching_cells_shuffles_fewer_rows_with_same_results(spark, monkeypatch):
    rng, results = np.random.default_rng(5), []
    model = make_factor_model(
        spark, rng.normal(size=(1500, 8)), rng.normal(size=(640, 8))
    )

    def run_search():
        results.append(approximate.recommend_approximately(model, 40).toArrow())

    unbatched_shuffle = measure_shuffle_writes(spark, run_search)
    monkeypatch.setattr(approximate, "MAX_REQUESTS", 1500 * 3)
    batched_shuffle = measure_shuffle_writes(spark, run_search)
    assert_same_table(*results)
    assert 0 < batched_shuffle["rows"] < unbatched_shuffle["rows"] / 2


def test_vectors_are_downcast_to_float32_only_when_lossless():
    vectors = np.array(
        [[0.5, np.float32(0.1)], [0.5, 0.1], [1e300, 1], [1e-300, 1], [0, -3]]
    )
    packed = pack_rows_downcast(vectors)
    assert list(map(len, packed.to_pylist())) == [8, 16, 16, 16, 8]
    assert unpack_to_doubles(packed, 2).tolist() == vectors.tolist()

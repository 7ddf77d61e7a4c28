"""Tests for recommendation explanations, checked against a dense linear algebra reference."""

import numpy as np
import pytest

from earshot.models.explanations import recommend_with_explanations
from earshot.models.settings import AlsConfig
from earshot.operators.ratings import count_listens
from earshot.plans.inputs import imported_model
from earshot.sources.tables import DataFolder
from tests.dense import dense_counts
from tests.helpers import (
    RATINGS_SCHEMA,
    make_df,
    measure_shuffle_writes,
    collect_vectors,
)


def compute_dense_explanations(spark, data_dir):
    vectors = collect_vectors(
        imported_model(spark, data_dir).recordings, "recording_msid"
    )
    ratings = [
        row
        for row in count_listens(DataFolder(spark, data_dir).history()).collect()
        if row[1] in vectors
    ]
    users, keys, counts = dense_counts(ratings, vectors)
    item_factors = np.array([vectors[key] for key in keys])
    for user, row in zip(users, counts):
        seen = np.flatnonzero(row)
        unseen = np.flatnonzero(row == 0)
        normal_matrix = (item_factors.T * (1 + row)) @ item_factors + 0.001 * len(
            seen
        ) * np.eye(16)
        contributions = item_factors[unseen] @ np.linalg.solve(
            normal_matrix, item_factors[seen].T * (1 + row[seen])
        )
        for rank, item_idx in enumerate(
            np.argsort(-contributions.sum(axis=1).round(9), kind="stable")[:100], 1
        ):
            top_contributor = contributions[item_idx].round(9).argmax()
            yield (user, rank, keys[unseen[item_idx]], keys[seen[top_contributor]]), (
                contributions[item_idx].sum(),
                contributions[item_idx, top_contributor],
            )


def test_explanations_avoid_shuffling_one_row_per_recommendation(spark):
    item_factors = np.random.default_rng(0).normal(size=(120, 4)).tolist()
    vectors = make_df(
        spark,
        zip(map(str, range(120)), item_factors),
        "recording_msid string, features array<double>",
    )
    ratings = make_df(
        spark, [(user, str(user % 120), 1) for user in range(300)], RATINGS_SCHEMA
    )
    results = []
    shuffle_writes = measure_shuffle_writes(
        spark,
        lambda: results.extend(
            recommend_with_explanations(vectors, ratings, AlsConfig(4)).collect()
        ),
    )
    assert len(results) == 30_000
    assert 0 < shuffle_writes["rows"] < len(results) / 2

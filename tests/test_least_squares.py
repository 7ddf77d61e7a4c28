"""Tests for the blocked ALS solver, warm starts and fold-in, checked against a dense linear algebra reference."""

import numpy as np
import pytest
from earshot.operators.ratings import count_listens
from earshot.plans.imported_model import fold_in_new_users
from earshot.plans.inputs import imported_model
from earshot.sources.scratch import materialize
from earshot.sources.store import Store
from earshot.sources.tables import DataFolder
from tests.dense import dense_counts, dense_loss, dense_solve
from tests.helpers import collect_vectors


def train_dense_reference(spark, data_dir, iterations):
    """Run dense ALS from a warm start and return the per-iteration losses and final recording vectors."""
    _, keys, counts = dense_counts(
        count_listens(DataFolder(spark, data_dir).history()).collect()
    )
    initial_factors = collect_vectors(
        imported_model(spark, data_dir).recordings, "recording_msid"
    )
    item_factors = np.array([initial_factors.get(key, np.zeros(16)) for key in keys])
    losses = {}
    for iteration in range(1, iterations + 1):
        user_factors = dense_solve(counts, item_factors)
        item_factors = dense_solve(counts.T, user_factors)
        losses[iteration] = dense_loss(counts, user_factors, item_factors)
    return losses, dict(zip(keys, item_factors))


def test_fold_in_matches_dense_solution_and_replaces_invalid_vectors(
    any_session, awkward_dir, output
):
    data = DataFolder(any_session, awkward_dir)
    model = imported_model(any_session, awkward_dir)
    item_factors = collect_vectors(model.recordings, "recording_msid")
    user_factors = collect_vectors(model.users, "user_id")
    new_user_ratings = [
        row
        for row in count_listens(data.feed()).collect()
        if row[0] not in user_factors and row[1] in item_factors
    ]
    users, keys, counts = dense_counts(new_user_ratings, keys=item_factors)
    expected = dense_solve(counts, np.array([item_factors[key] for key in keys]))

    rows = sorted(fold_in_new_users(any_session, awkward_dir, output).collect())

    assert [row[:2] for row in rows] == [
        (user, factor) for user in users for factor in range(1, 17)
    ]
    np.testing.assert_allclose(
        [row.factor_value for row in rows], expected.ravel(), atol=1e-12
    )
    stored = Store(any_session, output).read("user_vectors", ["user_id"]).collect()
    imported_users = {row.user_id for row in data.user_vectors().collect()}
    assert imported_users & set(users)
    assert sorted(row.user_id for row in stored) == sorted(imported_users | set(users))
    np.testing.assert_allclose(
        [dict(stored)[user] for user in users], expected, atol=1e-6
    )

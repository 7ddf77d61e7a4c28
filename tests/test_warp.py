"""Tests for the distributed WARP model."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from earshot.functions.arrow import from_matrix
from earshot.jobs import warp as experiments
from earshot.jobs.warp import select_epoch
from earshot.models import warp
from earshot.models.factors import FactorModel
from earshot.models.parcels import unpack_messages, pack_messages
from earshot.models.settings import WarpConfig
from earshot.models.warp import WarpTrainer, fit_warp, initial_state
from earshot.models.warp_steps import LOANS, SUMS, TrainingStep
from earshot.operators.evaluation import match_lists, summarize
from earshot.operators.popularity import build_popular_lists
from earshot.operators.ratings import count_listens, select_split
from earshot.plans import warp as queries
from earshot.plans.inputs import (
    build_full_dictionary,
    history_ratings,
    load_train_ratings,
)
from earshot.sources.scratch import materialize
from earshot.sources.store import Store
from earshot.sources.tables import DataFolder
from tests.datasets import SKEWED_USER_ID, make_clustered_ratings
from tests.dense import dense_counts
from tests.helpers import (
    RATINGS_SCHEMA,
    InjectedFailure,
    assert_same_table,
    bag,
    make_df,
    make_long_key_ratings,
    measure_shuffle_writes,
    fail_on_nth_call,
)


def score_matrix(model):
    users = sorted(model.users.collect())
    recordings = sorted(model.recordings.collect())
    dot_products = (
        np.array([row.features for row in users])
        @ np.array([row.features for row in recordings]).T
    )
    return (
        dot_products + [row.bias for row in recordings] + [[row.bias] for row in users]
    )


def test_negative_sampling_excludes_previously_seen_recordings(spark):
    pairs_df = make_df(spark, [(1, "new", 1)], RATINGS_SCHEMA)
    seen_df = make_df(spark, [(1, key, 1) for key in "abc"], RATINGS_SCHEMA)
    state_df = materialize(initial_state(pairs_df.union(seen_df)))
    config = WarpConfig(steps_per_epoch=1)
    assert (
        WarpTrainer(pairs_df, state_df, config).changed_rows(state_df, 1).count() == 3
    )
    assert (
        WarpTrainer(pairs_df, state_df, config, also_heard=seen_df)
        .changed_rows(state_df, 1)
        .isEmpty()
    )


def test_seen_recordings_rank_above_unseen_after_one_epoch(
    spark, realistic_dir, output
):
    rows = queries.warp_fit(spark, realistic_dir, output).collect()
    catalog = [
        row.recording_msid
        for row in build_full_dictionary(spark, realistic_dir).collect()
    ]
    users, keys, counts = dense_counts(
        load_train_ratings(spark, realistic_dir).collect(), catalog
    )
    expected = [
        ("user", str(user), n) for user, n in zip(users, (counts > 0).sum(axis=1))
    ]
    expected += [
        ("recording", key, n) for key, n in zip(keys, (counts > 0).sum(axis=0))
    ]
    assert bag(row[:3] for row in rows) == bag(expected)
    assert np.isfinite([[*row.features, row.bias] for row in rows]).sum() == 11 * len(
        rows
    )

    scores = score_matrix(FactorModel.load(spark, output))
    auc_per_positive = [
        (row[seen_mask, None] > row[~seen_mask]).mean(axis=1)
        for row, seen_mask in zip(scores, counts > 0)
    ]
    assert np.concatenate(auc_per_positive).mean() > 0.75


def test_published_lists_match_model_top_k_and_beat_random_baseline(
    spark, realistic_dir, output
):
    recommendations = sorted(
        queries.warp_recommend(spark, realistic_dir, output).collect()
    )
    scores = score_matrix(FactorModel.load(spark, Store(spark, output).path("model")))
    np.testing.assert_allclose(
        [row.score for row in recommendations],
        -np.sort(-scores)[:, :100].ravel(),
        atol=1e-12,
    )
    val_pairs = {
        row[:2]
        for row in select_split(history_ratings(spark, realistic_dir), "val").collect()
    }
    assert (
        sum((row.user_id, row.recording_msid) in val_pairs for row in recommendations)
        > 5 * len(val_pairs) * 100 / scores.shape[1]
    )


def test_train_precision_with_catalog_smaller_than_k(spark, tiny_dir):
    assert list(queries.warp_train_precision(spark, tiny_dir).first()) == pytest.approx(
        [3, 6, 6, 0.02, 0.02]
    )


def test_train_precision_beats_random_baseline_with_many_blocks(strained, sample_dir):
    metrics = queries.warp_train_precision(strained, sample_dir).first()
    assert metrics.precision_at_100 >= 1.5 * metrics.chance_precision


def test_epoch_trains_each_pair_once_and_distributes_skewed_user_across_blocks(
    strained, awkward_dir, monkeypatch
):
    ratings_df = materialize(count_listens(DataFolder(strained, awkward_dir).history()))
    pairs_by_step = []
    original_apply_to_blocks = warp.apply_to_blocks

    def apply_to_blocks_spy(pairs_df, *args):
        pairs_by_step.append(
            pairs_df.filter("trains")
            .select(col("user").cast("long"), "recording", "block")
            .collect()
        )
        return original_apply_to_blocks(pairs_df, *args)

    monkeypatch.setattr(warp, "apply_to_blocks", apply_to_blocks_spy)
    fit_warp(ratings_df)
    assert bag(row[:2] for step_pairs in pairs_by_step for row in step_pairs) == bag(
        ratings_df.drop("listen_count")
    )
    assert all(
        len({row.block for row in step_pairs if row.user == SKEWED_USER_ID}) > 2
        for step_pairs in pairs_by_step
    )


def test_resumed_epoch_selection_matches_uninterrupted_run(
    spark, sample_dir, tmp_path, output, monkeypatch
):
    ratings_df = history_ratings(spark, sample_dir)
    config = WarpConfig(steps_per_epoch=1)
    train_df = select_split(ratings_df, "train")
    val_df = select_split(ratings_df, "val")
    expected_df = select_epoch(
        train_df.repartition(5), val_df, str(tmp_path / "unbroken"), config, epochs=2
    )
    monkeypatch.setattr(
        WarpTrainer, "run_epoch", fail_on_nth_call(WarpTrainer.run_epoch, 2)
    )
    with pytest.raises(InjectedFailure):
        select_epoch(train_df, val_df, output, config, epochs=2)

    assert Store(spark, output).commits() == ["epoch-1"]
    assert_same_table(
        select_epoch(train_df, val_df, output, config, epochs=2).toArrow(),
        expected_df.toArrow(),
    )
    states = [
        Store(spark, root).read("state").toArrow()
        for root in (output, str(tmp_path / "unbroken"))
    ]
    assert_same_table(*states)


def test_recommendations_are_prefiltered_before_validation_join(
    spark, output, monkeypatch
):
    session = spark.newSession()
    join_input_counts = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    train_df, val_df = (
        make_df(session, rows, RATINGS_SCHEMA) for rows in make_clustered_ratings()
    )

    def match_lists_spy(lists_df, relevant_df):
        join_input_counts.append(lists_df.count())
        return match_lists(lists_df, relevant_df)

    monkeypatch.setattr(experiments, "match_lists", match_lists_spy)
    metrics = select_epoch(
        train_df, val_df, output, WarpConfig(steps_per_epoch=1), epochs=1
    ).first()
    assert (metrics.n_users, metrics.precision_at_100) == (200, pytest.approx(0.05))
    assert 1000 <= join_input_counts[0] < 2000


def test_training_step_shuffles_state_only_once(spark):
    ratings_df = materialize(make_long_key_ratings(spark))
    state_df = materialize(initial_state(ratings_df))
    trainer = WarpTrainer(ratings_df, state_df)
    # Each state row holds a 32-character key and 22 floats. The headroom covers pairs, weight copies and gradient sums.
    assert (
        0
        < measure_shuffle_writes(spark, lambda: trainer.run_epoch(state_df, 1))["bytes"]
        < 4 * 1.6 * 120 * state_df.count()
    )


def test_materializing_state_between_steps_preserves_results(spark, monkeypatch):
    ratings_df = materialize(make_long_key_ratings(spark))
    state_df = materialize(initial_state(ratings_df))
    trainer = WarpTrainer(ratings_df, state_df, WarpConfig(steps_per_epoch=2))
    expected_df = trainer.run_epoch(state_df, 1)
    monkeypatch.setattr(warp, "STEPS_PER_JOB", 1)
    assert_same_table(trainer.run_epoch(state_df, 1).toArrow(), expected_df.toArrow())


def test_fit_counts_pairs_without_shuffling_trained_vectors(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ratings_df = materialize(make_long_key_ratings(session))
    config = WarpConfig(steps_per_epoch=1)
    results = []
    catalog_df = make_df(session, [("unheard",), ("unheard",)], "recording_msid string")

    def fit_then_join_counts():
        state_df = materialize(initial_state(ratings_df, catalog_df, config))
        trained_df = WarpTrainer(ratings_df, state_df, config).run_epoch(state_df, 1)
        results.append(
            sorted(warp.to_model(trained_df, ratings_df, config).entities().collect())
        )

    baseline_shuffle = measure_shuffle_writes(session, fit_then_join_counts)
    fit_shuffle = measure_shuffle_writes(
        session,
        lambda: results.append(
            sorted(fit_warp(ratings_df, catalog_df, config).entities().collect())
        ),
    )
    assert results[0] == results[1]
    assert 0 < fit_shuffle["rows"] < baseline_shuffle["rows"] - 2 * 10_000


def test_block_gradient_aggregation_memory_is_bounded_relative_to_weights():
    rng = np.random.default_rng(0)
    keys = np.arange(100_000)
    weights = rng.random((len(keys), 11), np.float32)
    is_user = keys < 10_000
    all_true = keys >= 0
    weight_copies = {
        "side": np.where(is_user, "user", "recording"),
        "key": keys,
        "weights": from_matrix(weights),
    }
    weight_copies = pa.table(
        weight_copies
        | {"ticket": keys, "onward": keys % 8, "in_pool": ~is_user, "is_lent": all_true}
    )
    pairs = pa.table(
        {"user": keys % 10_000, "recording": keys, "trains": all_true}
    ).filter(~is_user)
    input_messages = pa.concat_tables(
        [
            pack_messages(pairs, np.zeros(len(pairs))),
            pack_messages(weight_copies, np.zeros(len(weight_copies)), LOANS),
        ]
    )
    step = TrainingStep(
        WarpConfig(),
        pa.int64(),
        90_000,
        8,
        8,
        epoch=1,
        number=0,
        leg=0,
        only_moved=False,
    )

    tracemalloc.start()
    try:
        output_messages = step.train(input_messages, input_messages[:0])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sorted(unpack_messages(output_messages, SUMS)["ticket"].to_pylist())[:10_000]
        == keys[is_user].tolist()
    )
    assert peak_bytes < 8 * weights.nbytes

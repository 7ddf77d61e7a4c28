"""Tests for the damped-popularity baseline."""

import pytest

from earshot.jobs.popularity import select_beta, sweep_betas
from earshot.operators.popularity import (
    PAGE_SIZE,
    build_popular_lists,
    recommend_popular_unseen,
)
from earshot.plans.inputs import (
    load_all_ratings,
    write_prepared_splits,
    load_train_ratings,
)
from earshot.plans.popularity import purchase_log_baseline
from tests.helpers import RATINGS_SCHEMA, make_df


def group_keys_by(lists_df, group_col):
    keys_by_group = {}
    for row in sorted(lists_df.collect(), key=lambda row: row.list_pos):
        keys_by_group.setdefault(row[group_col], []).append(row.recording_msid)
    return keys_by_group


def test_damping_changes_ranking_and_ties_break_by_key(spark, tiny_dir):
    lists_df = build_popular_lists(load_train_ratings(spark, tiny_dir), [2, 3, 4])
    assert group_keys_by(lists_df, "beta") == {
        2: list("abc"),
        3: list("abc"),
        4: list("bac"),
    }


def test_beta_sweep_metrics_on_tiny_dataset(spark, tiny_dir):
    sweep_rows = sweep_betas(
        spark, write_prepared_splits(spark, tiny_dir), [2, 4]
    ).collect()
    val_metrics = {
        row.beta: list(row[2:]) for row in sweep_rows if row.split_name == "val"
    }
    assert len(sweep_rows) == 6
    assert val_metrics[2] == pytest.approx([4, 0.520833, 0.576643], abs=1e-6)
    assert val_metrics[4] == pytest.approx([4, 0.395833, 0.484376], abs=1e-6)


def test_select_beta_picks_smallest_on_tie_and_writes_its_list(spark, tiny_dir, output):
    assert (
        select_beta(load_all_ratings(spark, tiny_dir), output, [4, 3, 2]).first().beta
        == 2
    )
    assert group_keys_by(
        spark.read.parquet(f"{output}/popular_list.parquet"), "beta"
    ) == {2: list("abc")}


def test_unseen_recommendations_exclude_user_history_across_pages(any_session):
    keys = [f"r{i:04d}" for i in range(2 * PAGE_SIZE + 50)]
    unseen_keys = [keys[0], keys[PAGE_SIZE - 1], keys[PAGE_SIZE], keys[-1]]
    rows = [(1, key, 100 * (len(keys) - rank) ** 2) for rank, key in enumerate(keys)]
    rows += [(3 if key in unseen_keys else 2, key, 1) for key in keys]
    users_df = make_df(any_session, [(1,), (2,), (3,), (4,)], "user_id long")
    lists_df = recommend_popular_unseen(
        make_df(any_session, rows, RATINGS_SCHEMA), users_df, k=5
    )
    assert group_keys_by(lists_df, "user_id") == {
        2: unseen_keys,
        3: keys[1:6],
        4: keys[:5],
    }


def test_purchase_log_baseline_matches_known_metrics(spark, sample_dir):
    assert list(purchase_log_baseline(spark, sample_dir).first()) == pytest.approx(
        [150, 0.047036659, 0.057170987]
    )

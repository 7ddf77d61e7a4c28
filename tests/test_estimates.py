"""Tests that estimates stay within their stated error bounds of the exact results."""

from datetime import datetime

import numpy as np
import pytest

from earshot.operators import bootstrap, sketches
from earshot.operators.bootstrap import bootstrap_mean
from earshot.plans import estimates
from earshot.plans.popularity_sql import POPULARITY_SCORES
from earshot.plans.ratings_sql import INTERACTION_COUNTS
from earshot.plans.submissions import list_metric_intervals
from earshot.plans.submissions_sql import LIST_RANKING_METRICS
from tests.helpers import bag, make_df, fetch_sql_rows

EXACT_PROFILE = """
SELECT period_name, count(*), count(DISTINCT user_id), count(DISTINCT recording_msid),
    count(DISTINCT (user_id, recording_msid))
FROM (SELECT *, unnest([coalesce(strftime(ts, '%Y-%m'), 'unknown'), 'all']) AS period_name FROM interactions_train)
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY period_name
"""

USER_TIMES = """
SELECT user_id, list(ts ORDER BY ts)
FROM interactions_train
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 2
"""

MEASURES = {
    "user_listens": f"SELECT sum(listen_count) FROM ({INTERACTION_COUNTS}) GROUP BY user_id",
    "recording_listeners": f"SELECT count(*) FROM ({INTERACTION_COUNTS}) GROUP BY recording_msid",
    "pair_listens": f"SELECT listen_count FROM ({INTERACTION_COUNTS})",
}


def is_within_rank_tolerance(value, sorted_values, target_rank, tolerance):
    return any(
        candidate == value and abs(rank - target_rank) <= tolerance
        for rank, candidate in enumerate(sorted_values, 1)
    )


def test_listener_estimates_are_within_tolerance(case):
    exact = {row[0]: row for row in fetch_sql_rows(case[1], POPULARITY_SCORES)}
    rows = estimates.approx_recording_popularity(*case).collect()
    assert bag(row[:2] for row in rows) == bag(row[:2] for row in exact.values())
    for key, listens, listeners, score in rows:
        assert 1 <= listeners <= listens
        assert listeners == pytest.approx(exact[key][2], rel=0.05, abs=1)
        assert score == listens / (listeners + 1024)


def test_monthly_profile_is_within_tolerance(case):
    rows = sorted(estimates.approx_log_profile(*case).collect())
    exact = sorted(fetch_sql_rows(case[1], EXACT_PROFILE))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    for row, expected in zip(rows, exact):
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    listens = spark.range(200_000).selectExpr(
        "id DIV 3 AS user_id",
        "string(id DIV 50) AS recording_msid",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
    )
    baseline = sketches.estimate_profile(listens.coalesce(1)).drop("n_listens")
    shuffled = sketches.estimate_profile(listens.union(listens).repartition(7)).drop(
        "n_listens"
    )
    assert bag(baseline) == bag(shuffled)
    n_pairs = len({(row_id // 3, row_id // 50) for row_id in range(200_000)})
    assert baseline.first()[1:] == pytest.approx((66_667, 4000, n_pairs), rel=0.03)


def test_activity_quantiles_are_within_rank_tolerance(case):
    values = {
        name: sorted(value for (value,) in fetch_sql_rows(case[1], statement))
        for name, statement in MEASURES.items()
    }
    rows = estimates.approx_activity_quantiles(*case).collect()
    expected = [
        (name, pct)
        for name in values
        if values[name]
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert bag(row[:2] for row in rows) == bag(expected)
    for name, pct, n_values, estimate in rows:
        assert n_values == len(values[name])
        assert is_within_rank_tolerance(
            estimate, values[name], pct * n_values / 100, 1 + n_values / 1000
        )


def test_time_split_cutoff_is_within_rank_tolerance(case):
    timestamps = dict(fetch_sql_rows(case[1], USER_TIMES))
    rows = estimates.approx_time_split(*case).collect()
    assert sorted(row.user_id for row in rows) == sorted(timestamps)
    for user, n_listens, cutoff, n_train, n_val in rows:
        assert n_listens == n_train + n_val == len(timestamps[user])
        assert n_train == sum(ts <= cutoff for ts in timestamps[user])
        assert is_within_rank_tolerance(
            cutoff, timestamps[user], 7 * n_listens // 10, 1 + n_listens / 100
        )


def test_time_split_cutoff_preserves_extreme_timestamps(strained):
    timestamps = [
        datetime(year, 1, 2, microsecond=micros)
        for year in (1, 2300, 9999)
        for micros in (1, 31)
    ]
    listens = make_df(
        strained, [(user, "a", ts) for user, ts in enumerate(timestamps)] * 3
    )
    assert bag(sketches.estimate_time_split(listens)) == bag(
        (user, 3, ts, 3, 0) for user, ts in enumerate(timestamps)
    )


@pytest.mark.parametrize("block_rows", [60, bootstrap.MAX_BLOCK_ROWS])
def test_bootstrap_bounds_match_direct_resampling_and_are_deterministic(
    spark, strained, block_rows, monkeypatch
):
    monkeypatch.setattr(bootstrap, "MAX_BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(9)
    groups = {
        f"of-{size}": rng.exponential(size=size) ** 2 for size in (1, 2, 4, 9, 400)
    }
    rows = [
        (name, user, value)
        for name, values in groups.items()
        for user, value in enumerate(values)
    ]
    df, rerun_df = (
        make_df(session, rows, "name string, user_id long, value double")
        for session in (spark, strained)
    )
    intervals = sorted(bootstrap_mean(df, "name", "value").collect())

    assert len(intervals) == len(groups)
    for name, n_users, mean, low, high in intervals:
        means = rng.choice(groups[name], (40_000, len(groups[name]))).mean(axis=1)
        limits = np.quantile(means, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (n_users, mean) == pytest.approx(
            (len(groups[name]), groups[name].mean())
        )
        assert limits[0] <= low <= limits[1] and limits[2] <= high <= limits[3]
    rerun_intervals = sorted(
        bootstrap_mean(rerun_df.repartition(3), "name", "value").collect()
    )
    assert [row[3:] for row in rerun_intervals] == [row[3:] for row in intervals]


def test_confidence_intervals_contain_exact_map_per_recommender(case):
    rows = sorted(list_metric_intervals(*case).collect())
    exact = sorted(fetch_sql_rows(case[1], LIST_RANKING_METRICS))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert [row.mean_ap for row in rows] == pytest.approx([row[2] for row in exact])
    assert all(row.ci_low <= row.mean_ap <= row.ci_high for row in rows)

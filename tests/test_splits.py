"""Tests for the chronological train/validation split and the prepared splits directory."""

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from earshot.operators.splits import (
    split_by_time,
    split_in_order,
    summarize_user_splits,
)
from earshot.sources.schemas import SchemaError
from tests.datasets import EDGE_CASE_KEYS, TINY_HISTORY, TINY_TEST, day
from tests.helpers import bag, make_df

LISTENS_STRATEGY = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, *EDGE_CASE_KEYS]),
    st.sampled_from([None, day(1), day(2), day(3)]),
)


def listen_order(row):
    user, key, ts = row[:3]
    return [(value is not None, value) for value in (user, ts, key)]


def compute_reference_split(rows):
    for _, group in groupby(sorted(rows, key=listen_order), key=lambda row: row[0]):
        listens = list(group)
        n_train = 7 * len(listens) // 10
        for split_name, split_rows, agg_fn in (
            ("train", listens[:n_train], max),
            ("val", listens[n_train:], min),
        ):
            time_split = agg_fn((ts for *_, ts in split_rows if ts), default=None)
            yield from ((*row, split_name, time_split) for row in split_rows)


def test_split_boundaries_on_tiny_history(spark):
    expected = [
        (1, 7, 3, day(7), day(8)),
        (2, 3, 2, day(1), day(2)),
        (3, 2, 1, day(2), day(2)),
        (4, 0, 1, None, day(5)),
    ]
    assert bag(
        summarize_user_splits(split_by_time(make_df(spark, TINY_HISTORY)))
    ) == bag(expected)


@pytest.mark.parametrize(
    ("share", "n_train"), [(0.7, 63), (1 / 3, 30), ("0", 0), (1, 90)]
)
def test_train_share_is_applied_exactly(spark, share, n_train):
    history_df = make_df(spark, [(1, "a", day(1))] * 90)
    assert (
        summarize_user_splits(split_by_time(history_df, share)).first().n_train
        == n_train
    )


def test_rejects_train_share_above_one(spark):
    with pytest.raises(ValueError, match="train_share"):
        split_by_time(make_df(spark, TINY_HISTORY), 70)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(LISTENS_STRATEGY, st.integers(1, 40)), min_size=6, max_size=20)
)
def test_both_split_implementations_match_reference(strained, listen_counts):
    rows = [listen for listen, n_copies in listen_counts for _ in range(n_copies)]
    history_df = make_df(strained, rows)
    assert (
        bag(split_by_time(history_df))
        == bag(split_in_order(history_df))
        == bag(compute_reference_split(rows))
    )


@pytest.mark.parametrize("split", [split_by_time, split_in_order])
def test_duplicate_listens_are_distributed_across_partitions(strained, split):
    duplicates_df = strained.range(4000, numPartitions=16).selectExpr(
        "id DIV 9999 AS user_id",
        "string(id DIV 9999) AS recording_msid",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
    )
    assignments = (
        split(duplicates_df).select(spark_partition_id(), "split_name").collect()
    )
    assert max(bag(row[:1] for row in assignments).values()) <= 1500
    assert bag(row[1:] for row in assignments) == {("train",): 2800, ("val",): 1200}

"""Tests for dictionary encoding, ratings, the interaction matrix and the underlying skew-aware operators."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from earshot.operators.dictionary import encode_recordings, build_recording_dictionary
from earshot.operators.ordering import top_k_by_play_count, add_row_numbers
from earshot.operators.ratings import select_split, split_ratings
from earshot.operators.skew import (
    find_skewed_keys,
    join_skew_aware,
    repeat_rows,
    split_by_bloom_filter,
    filter_new_rows,
)
from earshot.plans.ratings import interaction_matrix, pair_universe
from tests.datasets import EDGE_CASE_KEYS, TINY_HISTORY
from tests.helpers import RATINGS_SCHEMA, bag, make_df

TINY_TRAIN = [
    (1, "a", 4),
    (1, "b", 2),
    (1, "c", 1),
    (2, "b", 3),
    (3, "b", 1),
    (3, "c", 1),
]


def max_partition_rows(df):
    return max(bag(df.select(spark_partition_id())).values())


def make_skewed_facts(spark):
    key_expr = "CASE WHEN id < 2000 THEN 1 WHEN id < 2500 THEN id END AS key"
    return spark.range(3000, numPartitions=6).selectExpr(key_expr, "id")


def test_train_ratings_on_tiny_history(spark):
    assert bag(
        select_split(split_ratings(make_df(spark, TINY_HISTORY)), "train")
    ) == bag(TINY_TRAIN)


def test_top_k_by_play_count_keeps_ties(spark):
    top_df = top_k_by_play_count(make_df(spark, TINY_TRAIN, RATINGS_SCHEMA), k=1)
    assert bag(top_df) == bag(
        [(1, "a", 4, 1), (2, "b", 3, 1), (3, "b", 1, 1), (3, "c", 1, 1)]
    )


def test_dictionary_uses_utf8_order_and_excludes_nulls(any_session):
    log_df = make_df(
        any_session,
        [(1, key, None) for key in [*EDGE_CASE_KEYS, *EDGE_CASE_KEYS, None]],
    )
    expected = zip(sorted(EDGE_CASE_KEYS, key=str.encode), range(len(EDGE_CASE_KEYS)))
    assert bag(build_recording_dictionary(log_df)) == bag(expected)


def test_unknown_and_null_keys_encode_as_null(spark):
    dictionary_df = make_df(
        spark, [("a", 0)], "recording_msid string, recording_intid long"
    )
    encoded_df = encode_recordings(
        make_df(spark, [(1, "a", None), (1, "A", None), (1, None, None)]), dictionary_df
    )
    assert dict(encoded_df.select("recording_msid", "recording_intid").collect()) == {
        "a": 0,
        "A": None,
        None: None,
    }


def test_interaction_matrix_width_equals_dictionary_size(spark, tiny_dir, output):
    expected = [
        (user - 1, "abc".index(key), user, count, 3, 6)
        for user, key, count in TINY_TRAIN
    ]
    assert bag(interaction_matrix(spark, tiny_dir, output)) == bag(expected)
    assert bag(spark.read.parquet(f"{output}/user_map.parquet")) == bag(
        [(1, 0), (2, 1), (3, 2)]
    )
    assert pair_universe(spark, tiny_dir).count() == 13


def test_row_numbers_are_contiguous_across_partitions(strained):
    numbered_df = add_row_numbers(
        strained.range(5000), [desc("id")], "place", start=2**40
    )
    assert bag(numbered_df) == bag(
        (value, 2**40 + 4999 - value) for value in range(5000)
    )
    assert max_partition_rows(numbered_df) < 2500


def test_skewed_keys_include_null(strained):
    assert find_skewed_keys(make_skewed_facts(strained), "key") == {1: 2000, None: 500}


def test_skewed_key_count_is_bounded_when_many_exceed_threshold(strained):
    facts_df = strained.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 20000) AS key"
    )
    assert find_skewed_keys(facts_df, "key") == {-1: 1_000_000}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained, how):
    facts_df = make_skewed_facts(strained)
    lookup_df = make_df(
        strained, [(1, "hit"), (2001, "rare")], "key long, label string"
    )
    assert bag(join_skew_aware(facts_df, lookup_df, "key", how)) == bag(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_skewed_keys_across_partitions(strained):
    lookup_df = make_df(strained, [(1, "hit")], "key long, label string")
    assert (
        max_partition_rows(
            join_skew_aware(make_skewed_facts(strained), lookup_df, "key", "left")
        )
        < 1200
    )


def test_repeat_rows_distributes_large_counts_across_partitions(strained):
    repeated_df = repeat_rows(
        make_df(
            strained, [("many", 3001), ("one", 1), ("none", 0)], "name string, n long"
        ),
        "n",
    )
    assert bag(repeated_df) == {("many",): 3001, ("one",): 1}
    assert max_partition_rows(repeated_df) < 1500


def test_filter_new_rows_uses_null_safe_equality(any_session):
    existing_df = make_df(any_session, [(1, None, None)] * 2)
    incoming_df = make_df(any_session, [(1, None, None), (None, None, None)])
    assert bag(filter_new_rows(incoming_df, existing_df, existing_df.columns)) == bag(
        [(None, None, None)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(strained):
    pairs = [(None, "a"), (3, None), *((i, f"r{i}") for i in range(2000))]
    keys = pairs[:200]
    df = make_df(strained, pairs, "user_id long, recording_msid string")
    candidates, non_matches = map(
        bag,
        split_by_bloom_filter(
            df,
            make_df(strained, keys, "user_id int, recording_msid string"),
            df.columns,
        ),
    )
    assert candidates + non_matches == bag(pairs)
    assert candidates >= bag(keys) and candidates.total() < 260

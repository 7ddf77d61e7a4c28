"""Tests for histogram sort splitters and byte-balanced sharding."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from earshot.llm.sharding import shard_by_bytes, write_shards
from earshot.llm.splitters import SplitTarget, find_splitters, make_sort_key
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    prose,
    add_conflicting_columns,
)


def bytes_per_shard(rows):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 1
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_zero_tolerance_splitters_are_closest_to_targets(spark):
    id_col = col("id")
    keyed = (
        spark.range(20_000)
        .select(make_sort_key(id_col % 3, id_col), 1 + id_col % 7)
        .toDF("key", "weight")
    )
    rows = sorted(keyed.collect())
    targets = [0, 17, 26_000.5, 26_662, 79_997]
    cumulative_weights = list(accumulate((row.weight for row in rows), initial=0))
    for target, splitter in zip(
        targets,
        find_splitters(keyed, [SplitTarget(weight) for weight in targets]),
        strict=True,
    ):
        assert abs(splitter.weight - target) == min(
            abs(weight - target) for weight in cumulative_weights
        )
        assert (splitter.rows, splitter.weight) == (
            sum(row.key < splitter.key for row in rows),
            cumulative_weights[splitter.rows],
        )


def test_shard_sizes_are_within_tolerance_regardless_of_partitioning(spark, cramped):
    texts = [prose(seed, 5 + seed % 40) for seed in range(4000)]
    rows = shard_by_bytes(
        make_corpus_df(spark, texts), 5, tolerance=0.002, group_tolerance=0
    ).collect()
    sizes = bytes_per_shard(rows)
    assert [sizes[shard] for shard in range(5)] == pytest.approx(
        [sizes.total() / 5] * 5, rel=0.004
    )
    assert bag(
        shard_by_bytes(make_corpus_df(spark, texts).repartition(7), 5, 0.002, 0)
    ) == bag(rows)


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark):
    texts = [prose(0, 20)] * 3000 + [prose(1 + seed % 2000, 20) for seed in range(6000)]
    rows = shard_by_bytes(make_corpus_df(spark, texts), 8).collect()
    sizes = bytes_per_shard(rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 8] * 8, rel=0.05)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop(texts[0]) >= 3
    assert set(shards_per_text.values()) == {1}


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (3, "one"),
        (3, "one"),
    ]
    rows = shard_by_bytes(
        add_conflicting_columns(make_df(spark, documents, TEXTS_SCHEMA)), 16
    ).collect()
    assert bag(row[:2] for row in rows) == bag(documents)
    assert set(bytes_per_shard(rows)) <= set(range(16))
    assert_conflicting_columns_preserved(rows[0], "size")


def test_shuffles_once_and_partitions_output_by_shard(spark, output):
    sharded = shard_by_bytes(
        spark.range(300).selectExpr("id AS doc_id", "repeat('x', id) AS text"), 3
    )
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    write_shards(sharded, output)
    assert bag(spark.read.parquet(f"{output}/shard=1")) == bag(
        sharded.filter("shard = 1").drop("shard")
    )

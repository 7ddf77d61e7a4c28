"""Tests that streaming results match batch results across restarts, replays and out-of-order data."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.models.warp import ENTITY_KEY_COLUMNS
from earshot.plans import streams
from earshot.plans.registry import get_query_sql
from earshot.sources import schemas
from earshot.sources import store as store_module
from earshot.sources.store import Store
from earshot.streaming import recommenders
from earshot.streaming.feed import STATE_SETTINGS, read_feed
from earshot.streaming.listens import start_counting, start_encoding
from earshot.streaming.recommenders import start_precision_tracking
from tests.datasets import (
    TINY_HISTORY,
    build_arrow_table,
    make_edge_case_tables,
    day,
    write_data_folder,
)
from tests.helpers import assert_same_table, bag, make_df, run_sql

EXACT_STREAMS = [
    streams.stream_dedup_listens,
    streams.stream_encode_listens,
    streams.stream_listen_counts,
    streams.stream_daily_audit,
    streams.stream_popularity_list,
    streams.stream_daily_popularity,
    streams.stream_list_precision,
]


def write_feed_file(data_dir, name, rows):
    """Atomically add a Parquet file to the feed directory."""
    pq.write_table(build_arrow_table(rows, schemas.FEED), Path(data_dir, name))
    shutil.move(
        Path(data_dir, name),
        Path(data_dir, "interactions_feed.parquet", f"{name}.parquet"),
    )


def uncommit_last_batch(output):
    """Delete the last checkpoint commit to simulate a crash right after the sink wrote that batch."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", EXACT_STREAMS, ids=lambda query: query.__name__)
def test_stream_matches_batch_after_restarts_replays_and_out_of_order_data(
    spark, tmp_path, output, query, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables.pop("interactions_feed"), key=lambda row: row[3], reverse=True
    )
    data_dir = write_data_folder(
        tmp_path / "data", interactions_feed=newest_first[:200], **tables
    )

    query(spark, data_dir, output)
    write_feed_file(data_dir, "second", newest_first[200:400])
    assert_same_table(
        query(spark, data_dir, output).toArrow(),
        run_sql(data_dir, get_query_sql(query)),
    )
    uncommit_last_batch(output)
    write_feed_file(data_dir, "third", newest_first[400:])
    assert_same_table(
        query(spark, data_dir, output).toArrow(),
        run_sql(data_dir, get_query_sql(query)),
    )


def corrupt_files(directory, pattern):
    """Corrupt the files matching the glob pattern so that any attempt to read them fails."""
    paths = list(Path(directory).glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"not Parquet")


def test_daily_popularity_reads_only_affected_date_partitions(spark, tmp_path, output):
    query = streams.stream_daily_popularity
    initial_rows = [(1, "a", day(1), day(2)), (1, "b", day(2), day(2))]
    data_dir = write_data_folder(tmp_path / "data", interactions_feed=initial_rows)
    query(spark, data_dir, output)
    corrupt_files(output, "*/plays.slices/slice=2024-01-01/*.parquet")
    write_feed_file(data_dir, "later", [(2, "c", day(2), day(3))])
    assert_same_table(
        query(spark, data_dir, output).toArrow(),
        run_sql(data_dir, get_query_sql(query)),
    )
    assert [Path(path).name for path in Store(spark, output).superseded()] == [
        "slice=2024-01-02"
    ]


def test_only_first_batch_reads_candidate_lists(spark, tmp_path, output):
    query = streams.stream_list_precision
    candidate_lists = [(1, "model", 1, ["a", "b"]), (2, "model", 2, ["b"])]
    data_dir = write_data_folder(
        tmp_path / "data",
        interactions_feed=[(1, "a", None, day(1))],
        candidate_lists=candidate_lists,
    )
    query(spark, data_dir, output)
    corrupt_files(output, "*/entries.whole/*.parquet")
    write_feed_file(data_dir, "later", [(1, "a", None, day(2)), (2, "b", None, day(2))])
    assert query(spark, data_dir, output).collect() == [("model", 2, 2, 0.01)]


def test_precision_tracking_does_not_store_state_per_list_entry(
    spark, tmp_path, output
):
    candidate_lists = [
        (user, "model", user, [f"r{rank}" for rank in range(100)])
        for user in range(200)
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        interactions_feed=[(1, "r5", None, day(1)), (2, "x", None, day(1))],
    )
    feed_df = read_feed(spark, f"{data_dir}/interactions_feed.parquet")
    streaming_query = start_precision_tracking(
        feed_df, make_df(spark, candidate_lists, schemas.CANDIDATE_LISTS), output
    )
    streaming_query.awaitTermination()
    assert Store(spark, output).read("precision").collect() == [("model", 2, 1, 0.005)]
    assert (
        0
        < sum(
            state.numRowsUpdated
            for progress in streaming_query.recentProgress
            for state in progress.stateOperators
        )
        < 200
    )


def test_rejects_missing_or_malformed_feed(spark, tiny_dir):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, f"{tiny_dir}/elsewhere")
    with pytest.raises(schemas.SchemaError, match="missing received_at"):
        read_feed(spark, f"{tiny_dir}/interactions_train.parquet")


def test_running_stream_reports_each_unknown_recording_once(spark, tmp_path, output):
    data_dir = write_data_folder(
        tmp_path / "data",
        interactions_feed=[(1, "new", None, day(1)), (1, None, None, day(1))],
    )
    feed_df = read_feed(
        spark, f"{data_dir}/interactions_feed.parquet", files_per_batch=1
    )
    streaming_query = start_encoding(
        feed_df,
        make_df(spark, [("old", 0)], schemas.DICTIONARY),
        output,
        every="200 milliseconds",
    )
    try:
        streaming_query.processAllAvailable()
        write_feed_file(
            data_dir,
            "later",
            [(2, key, None, day(2)) for key in ("new", "newer", "old")],
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert bag(Store(spark, output).read("unknown_recordings")) == bag(
        [("new",), ("newer",)]
    )
    assert Store(spark, output).read("listens").count() == 5


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, sample_dir, output
):
    streaming_query = start_counting(
        read_feed(spark, f"{sample_dir}/interactions_feed.parquet"), output
    )
    streaming_query.awaitTermination()
    assert (
        "rocksdbGetCount"
        in streaming_query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_warp_update_adds_new_entities_and_applies_batches_exactly_once(
    spark, tmp_path, output
):
    initial_rows = [(8, "a", None, day(1))]
    data_dir = write_data_folder(
        tmp_path / "data",
        interactions_train=TINY_HISTORY,
        interactions_feed=initial_rows,
    )
    before = {
        tuple(row[:2]): row
        for row in streams.stream_warp_update(spark, data_dir, output).collect()
    }

    uncommit_last_batch(output)
    write_feed_file(
        data_dir, "later", [(user, "z", None, day(2)) for user in (2, 3, 9, None)]
    )
    after = {
        tuple(row[:2]): row
        for row in streams.stream_warp_update(spark, data_dir, output).collect()
    }

    assert Store(spark, output).commits() == ["history", "batch-0", "batch-1"]
    assert (
        Store(spark, output).read("state", ENTITY_KEY_COLUMNS).count()
        == len(after)
        == len(before) + 2
    )
    assert {entity for entity, row in after.items() if row.is_new} == {
        ("user", "8"),
        ("user", "9"),
        ("recording", "z"),
    }
    seen_pairs = {
        row[:2]
        for row in [*TINY_HISTORY, *initial_rows, (2, "z"), (3, "z"), (9, "z")]
        if None not in row[:2]
    }
    assert bag(Store(spark, output).read("heard")) == bag(seen_pairs)
    assert after["recording", "z"].bias > 0
    assert after["user", "2"] != before["user", "2"]
    assert all(
        after["user", inactive_user] == before["user", inactive_user]
        for inactive_user in ("1", "4", "8")
    )


def test_warp_update_does_not_materialize_historical_pairs(
    spark, tmp_path, output, monkeypatch
):
    feed_rows = [(1, "a", None, day(1)), (1, "z", None, day(1))]
    materialized_pairs = set()
    original_materialize = recommenders.materialize
    data_dir = write_data_folder(
        tmp_path / "data", interactions_train=TINY_HISTORY, interactions_feed=feed_rows
    )

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "recording_msid" in materialized_df.columns:
            materialized_pairs.update(bag(materialized_df))
        return materialized_df

    monkeypatch.setattr(recommenders, "materialize", materialize_spy)
    streams.stream_warp_update(spark, data_dir, output)
    assert materialized_pairs == {(1, "a"), (1, "z")}
    seen_pairs = {row[:2] for row in [*TINY_HISTORY, *feed_rows] if None not in row[:2]}
    assert bag(Store(spark, output).read("heard")) == bag(seen_pairs)

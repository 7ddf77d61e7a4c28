"""Tests for schema validation, scratch tables and the table store."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from earshot.sources import schemas
from earshot.sources import store as store_module
from earshot.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
    write_table,
)
from earshot.sources.store import Store
from tests.datasets import day
from tests.helpers import InjectedFailure, bag, make_df

NOTES_SCHEMA = "key long, note string"


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_enforce_schema_reports_all_errors(spark):
    invalid_df = make_df(spark, [], "user_id string, ts timestamp_ntz")
    with pytest.raises(
        schemas.SchemaError,
        match="plays: user_id is string, not bigint; recording_msid is missing",
    ):
        schemas.enforce_schema(invalid_df, schemas.LOG, "plays")


def test_enforce_schema_widens_types_and_accepts_timestamp_alias(spark):
    log_df = spark.sql(
        "SELECT 'web' AS client, 1 AS user_id, 'a' AS recording_msid, TIMESTAMP '2024-01-04' AS timestamp"
    )
    conformed_df = schemas.enforce_schema(log_df, schemas.LOG, "log")
    assert conformed_df.dtypes == [
        ("user_id", "bigint"),
        ("recording_msid", "string"),
        ("ts", "timestamp_ntz"),
    ]
    assert bag(conformed_df) == bag([(1, "a", day(4))])


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert tmp_path in get_table_dir(materialize(session.range(3))).parents


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cleanup_deletes_only_scratch_tables(spark, output):
    permanent_df = write_table(spark.range(3), output)
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        release(permanent_df)
    assert not scoped_dir.exists()
    assert permanent_df.count() == unscoped_df.count() == 3
    release(unscoped_df)
    assert not get_table_dir(unscoped_df).exists()


def test_multi_table_commit_is_atomic(spark, output):
    store = Store(spark, output)
    with store.commit("first") as commit:
        commit.replace("left", make_df(spark, [(1, "old")], NOTES_SCHEMA))
    with pytest.raises(InjectedFailure), store.commit("second") as commit:
        commit.replace("left", make_df(spark, [(1, "new")], NOTES_SCHEMA))
        commit.append("right", make_df(spark, [(2, "new")], NOTES_SCHEMA))
        raise InjectedFailure
    assert store.commits() == ["first"]
    assert bag(store.read("left")) == bag([(1, "old")])
    assert store.read_or_empty("right", NOTES_SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("right")


def test_compaction_preserves_upserted_and_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store, upserted, appended = Store(spark, str(tmp_path / "odd [name] *")), [], []
    for batch_id, rows in enumerate(
        [
            [(1, "a"), (1, "b"), (None, "c"), (2, "d")],
            [(1, "e")],
            [(None, "f")],
            [(3, "g")],
        ]
    ):
        with store.commit(f"change-{batch_id}") as commit:
            commit.upsert("keyed", make_df(spark, rows, NOTES_SCHEMA), ["key"])
            commit.append("growing", make_df(spark, rows, NOTES_SCHEMA), compact=True)
        upserted = [
            row for row in upserted if row[0] not in {key for key, _ in rows}
        ] + rows
        appended += rows
        assert bag(store.read("keyed", ["key"])) == bag(upserted)
        assert bag(store.read("growing")) == bag(appended)
        assert len(store.parts("keyed")) == len(store.parts("growing")) <= 2

    assert len(store.superseded()) == 6
    for part in store.superseded():
        shutil.rmtree(part)
    assert (bag(store.read("keyed", ["key"])), bag(store.read("growing"))) == (
        bag(upserted),
        bag(appended),
    )


def test_commit_rejects_path_traversal_in_name(spark, output):
    with pytest.raises(ValueError, match="commit name"), Store(spark, output).commit(
        "../elsewhere"
    ):
        pass

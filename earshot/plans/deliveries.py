"""Queries that initialize a table from the history and then update it incrementally with each feed delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from earshot.jobs.deliveries import (
    MaintainedTable,
    StoredDictionary,
    StoredHistory,
    StoredRatings,
    StoredSplits,
)
from earshot.operators.splits import summarize_user_splits
from earshot.sources.scratch import new_scratch_path
from earshot.sources.store import Store
from earshot.sources.tables import DataFolder


def history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge delivered listens into the stored history, inserting only those not already present."""
    data = DataFolder(spark, data_dir)
    return _apply_deliveries(StoredHistory, data.history(), data.feed(), output).read()


def listen_counts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each delivery's counts into the stored listen counts."""
    data = DataFolder(spark, data_dir)
    return _apply_deliveries(StoredRatings, data.history(), data.feed(), output).read()


def dictionary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign IDs to new recordings in the feed, preserving existing IDs so that stored models stay valid."""
    data = DataFolder(spark, data_dir)
    return _apply_deliveries(
        StoredDictionary,
        data.history().union(data.test()),
        data.feed(),
        output,
        n_deliveries=1,
    ).read()


def splits_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored split with new and late-arriving listens, and report each user's split boundary."""
    data = DataFolder(spark, data_dir)
    splits = _apply_deliveries(StoredSplits, data.history(), data.feed(), output)
    n_added = count("received_at").alias("n_added")
    return splits.store.summarize(
        splits.table,
        splits.key,
        lambda listens: summarize_user_splits(listens, n_added),
    )


def _apply_deliveries(
    table_cls: type[MaintainedTable],
    history: DataFrame,
    feed: DataFrame,
    output: str | None,
    n_deliveries: int = 2,
) -> MaintainedTable:
    spark = history.sparkSession
    table = table_cls(Store(spark, output or new_scratch_path(spark, table_cls.table)))
    table.start(history)
    table.catch_up(feed, n_deliveries)
    return table

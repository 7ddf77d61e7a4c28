"""Streaming queries that process all available feed data and return their output table.

Rerunning a query with the same ``output`` processes only files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.columns import PAIR_KEY_COLUMNS
from earshot.jobs.deliveries import StoredDictionary
from earshot.models.warp import ENTITY_KEY_COLUMNS, to_model
from earshot.operators.ratings import filter_identified_listens
from earshot.sources import schemas
from earshot.sources.scratch import new_scratch_path
from earshot.sources.store import Store
from earshot.sources.tables import FEED, DataFolder
from earshot.streaming import audit, charts, listens, recommenders
from earshot.streaming.feed import read_feed


def stream_dedup_listens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed, writing each listen exactly once even if clients resend it."""
    _, feed, store = _open(spark, data_dir, output)
    listens.start_deduplication(feed, store.root).awaitTermination()
    return spark.read.schema(schemas.LOG).parquet(store.root)


def stream_encode_listens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add integer recording IDs to incoming listens, and collect recordings missing from the dictionary."""
    data, feed, store = _open(spark, data_dir, output)
    dictionary = StoredDictionary(store)
    dictionary.start(data.history().union(data.test()))
    listens.start_encoding(feed, dictionary.read(), store.root).awaitTermination()
    return store.read_or_empty("listens", listens.ENCODED_SCHEMA)


def stream_listen_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running listen counts per user and recording."""
    _, feed, store = _open(spark, data_dir, output)
    listens.start_counting(feed, store.root).awaitTermination()
    return store.read_or_empty("ratings", listens.RATINGS_SCHEMA, PAIR_KEY_COLUMNS)


def stream_daily_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incomplete, duplicate, late and future-dated rows per arrival date."""
    _, feed, store = _open(spark, data_dir, output)
    audit.start_daily_audit(feed, store.root).awaitTermination()
    return store.read_or_empty("audit", audit.AUDIT_SCHEMA)


def stream_popularity_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top 100 recordings by cumulative popularity, initialized from the history."""
    data, feed, store = _open(spark, data_dir, output)
    charts.start_cumulative_popularity(
        feed, data.history(), store.root
    ).awaitTermination()
    return store.read_or_empty("list", charts.LIST_SCHEMA)


def stream_daily_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top 100 recordings by popularity per listen date, accepting listens up to a week late."""
    _, feed, store = _open(spark, data_dir, output)
    charts.start_daily_popularity(feed, store.root).awaitTermination()
    return store.read_or_empty("lists", charts.DAILY_LISTS_SCHEMA, ["listen_day"])


def stream_list_precision(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each recommender's precision@100 as users play recordings from their lists."""
    data, feed, store = _open(spark, data_dir, output)
    recommenders.start_precision_tracking(
        feed, data.candidate_lists(), store.root
    ).awaitTermination()
    return store.read_or_empty("precision", recommenders.PRECISION_SCHEMA)


def stream_warp_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train WARP on the history, then update it from the feed. ``is_new`` marks vectors added by the feed."""
    data, feed, store = _open(spark, data_dir, output)
    history = data.history()
    recommenders.start_warp_training(feed, history, store.root).awaitTermination()
    # n_pairs is only compared with zero, so there is no need to aggregate listens into pairs first.
    vectors = to_model(
        store.read("state", ENTITY_KEY_COLUMNS), filter_identified_listens(history)
    ).entities()
    return vectors.select(
        "side", "entity_key", (col("n_pairs") == 0).alias("is_new"), "features", "bias"
    )


def _open(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFolder, DataFrame, Store]:
    data = DataFolder(spark, data_dir)
    return (
        data,
        read_feed(spark, data.path(FEED)),
        Store(spark, output or new_scratch_path(spark, "stream")),
    )

"""Streaming queries that incrementally maintain damped-popularity lists.

The state store holds the distinct user-recording pairs and each recording's totals. A micro-batch
therefore processes only its own rows plus one top-k over the totals, and never rescans earlier listens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from earshot.columns import LIST_LENGTH, PAIR_KEY_COLUMNS
from earshot.operators.ordering import top_k_by_score
from earshot.operators.popularity import (
    DEFAULT_BETA,
    build_lists_from_plays,
    with_score,
)
from earshot.operators.ratings import count_listens, filter_identified_listens
from earshot.sources import files
from earshot.sources.store import Commit, Store
from earshot.streaming.feed import deduplicate_stream, start_store_writer

MAX_DELAY_HOURS = 168

LIST_SCHEMA = (
    "list_pos int, recording_msid string, listens long, listeners long, score double"
)
DAILY_LISTS_SCHEMA = f"listen_day date, {LIST_SCHEMA}"


def start_cumulative_popularity(
    feed: DataFrame,
    history: DataFrame,
    output: str,
    every: str | None = None,
    beta: int = DEFAULT_BETA,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain ``list`` with the top ``k`` recordings across the history and the feed.

    The history is aggregated into ratings once, and the first micro-batch reads them as a second source.
    """
    spark = feed.sparkSession
    ratings = count_listens(history)
    store = Store(spark, output)
    if not store.has("history"):
        with store.commit("history") as history_commit:
            history_commit.replace("history_ratings", ratings)
    history_stream = spark.readStream.schema(ratings.schema).parquet(
        files.escape_glob(store.path("history_ratings"))
    )

    def update_popularity(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert("plays", updates_df, ["recording_msid"])
        commit.replace(
            "list",
            build_lists_from_plays(
                commit.read("plays", ["recording_msid"]), [beta], k
            ).drop("beta"),
        )

    incoming_df = filter_identified_listens(feed).select(
        *PAIR_KEY_COLUMNS, lit(1).alias("listen_count")
    )
    return start_store_writer(
        _aggregate_plays(history_stream.union(incoming_df), ["recording_msid"]),
        output,
        update_popularity,
        every,
    )


def start_daily_popularity(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    beta: int = DEFAULT_BETA,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain ``lists``, keyed by ``listen_day``, from the listens that arrive at most a week late.

    Lateness compares each row's event time with its arrival time, so results do not depend on processing order.
    A micro-batch reads and rewrites only the affected daily partitions.
    """
    late_cutoff = col("received_at") - make_dt_interval(hours=lit(MAX_DELAY_HOURS))
    on_time_df = filter_identified_listens(feed).filter(
        col("ts").between(late_cutoff, col("received_at"))
    )
    incoming_df = on_time_df.select(
        col("ts").cast("date").alias("listen_day"),
        *PAIR_KEY_COLUMNS,
        lit(1).alias("listen_count"),
    )
    key = ["listen_day", "recording_msid"]

    def update_popularity(updates_df: DataFrame, commit: Commit) -> None:
        # Safe to collect: there is at most one value per calendar day.
        days = [
            row.listen_day
            for row in updates_df.select(col("listen_day").cast("string"))
            .distinct()
            .collect()
        ]
        existing_df = commit.store.read_slices("plays", days, updates_df.schema)
        plays_df = commit.replace_slices(
            "plays",
            existing_df.join(updates_df, key, "left_anti").union(updates_df),
            "listen_day",
        )
        commit.upsert(
            "lists",
            top_k_by_score(with_score(plays_df, beta), k, by=["listen_day"]),
            ["listen_day"],
        )

    return start_store_writer(
        _aggregate_plays(incoming_df, key), output, update_popularity, every
    )


def _aggregate_plays(ratings: DataFrame, key: list[str]) -> DataFrame:
    """Count ``listens`` and exact distinct ``listeners`` per key in a stream that may repeat user-recording pairs."""
    listens_df = ratings.select(
        *key, col("listen_count").alias("listens"), lit(0).alias("listeners")
    )
    listeners_df = deduplicate_stream(ratings.select(*key, "user_id")).select(
        *key, lit(0), lit(1)
    )
    agg_exprs = F.sum("listens").alias("listens"), F.sum("listeners").alias("listeners")
    return listens_df.union(listeners_df).groupBy(*key).agg(*agg_exprs)

"""Streaming jobs for recommenders: live precision tracking and incremental WARP training."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from earshot.columns import LIST_LENGTH, PAIR_KEY_COLUMNS
from earshot.functions.hashing import hash_bucket
from earshot.models.settings import WarpConfig
from earshot.models.warp import (
    DEFAULT_SETTING,
    ENTITY_KEY_COLUMNS,
    WarpTrainer,
    initial_state,
)
from earshot.operators.ratings import get_distinct_pairs, filter_identified_listens
from earshot.operators.skew import filter_new_rows
from earshot.operators.submissions import LIST_KEY_COLUMNS, get_top_k_arrays
from earshot.sources import files
from earshot.sources.scratch import materialize, scratch_scope
from earshot.sources.store import Commit, Store
from earshot.streaming.feed import deduplicate_stream, start_store_writer

COUNTS_SCHEMA = "model_name string, n_users long, n_hits long"
PRECISION_SCHEMA = f"{COUNTS_SCHEMA}, precision_at_100 double"

# Average number of recommendation lists per hash bucket (one row of streaming state).
LISTS_PER_SHELF = 64


def start_precision_tracking(
    feed: DataFrame, submissions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``precision`` table: the fraction of each model's top 100 recommendations that users played.

    Users are counted from their first listen, and each recording counts as at most one hit per list. The lists
    are snapshotted on the first run and loaded into state by the first batch, as a second source, so later
    batches do not reread them. State has one row per hash bucket of users (``shelf``), not per list entry.
    """
    spark = feed.sparkSession
    store = Store(feed.sparkSession, output)
    top_k_lists = get_top_k_arrays(submissions).dropna(subset=LIST_KEY_COLUMNS)
    entries = top_k_lists.select(
        "user_id", to_json(struct(*LIST_KEY_COLUMNS, "picks")).alias("entries")
    )
    if not store.has("lists"):
        with store.commit("lists") as bootstrap:
            snapshot = bootstrap.replace("entries", entries)
            bootstrap.replace(
                "shelves",
                snapshot.agg(
                    (floor(count("*") / LISTS_PER_SHELF) + 1).alias("n_shelves")
                ),
            )
    bucket = hash_bucket(
        store.read("shelves").first().n_shelves, col("user_id").cast("long")
    )
    list_stream = spark.readStream.schema(entries.schema).parquet(
        files.escape_glob(store.path("entries"))
    )
    # An event with a null recording marks the user as active.
    recording_or_null = explode(array("recording_msid", lit(None))).alias(
        "recording_msid"
    )
    events = deduplicate_stream(
        filter_identified_listens(feed).select("user_id", recording_or_null)
    )
    buckets = (
        list_stream.unionByName(events, allowMissingColumns=True)
        .withColumn("shelf", bucket)
        .groupBy("shelf")
    )
    hits = buckets.applyInPandasWithState(
        _count_hits, COUNTS_SCHEMA, "lists array<string>", "update", "NoTimeout"
    )

    def update_precision(batch: DataFrame, commit: Commit) -> None:
        counts = store.read_or_empty("precision", batch.schema).union(batch)
        totals = counts.groupBy("model_name").agg(
            F.sum("n_users").alias("n_users"), F.sum("n_hits").alias("n_hits")
        )
        precision = col("n_hits") / (LIST_LENGTH * col("n_users"))
        commit.replace("precision", totals.withColumn("precision_at_100", precision))

    return start_store_writer(hits, output, update_precision, every)


def _count_hits(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Save incoming lists to state, and count new users and hits per model in a bucket's deduplicated events."""
    rows = pd.concat(batches)
    is_list = rows["entries"].notna().to_numpy()
    if is_list.any():
        state.update((rows["entries"].to_numpy()[is_list].tolist(),))
    new_pairs = set(
        zip(*(rows[name].to_numpy()[~is_list].tolist() for name in PAIR_KEY_COLUMNS))
    )
    active_users = {user for user, _ in new_pairs}
    n_users = Counter()
    n_hits = Counter()
    for entry in map(json.loads, state.get[0] if state.exists and new_pairs else ()):
        if (user := entry["user_id"]) in active_users:
            n_users[entry["model_name"]] += (user, None) in new_pairs
            n_hits[entry["model_name"]] += sum(
                (user, recording) in new_pairs for recording in entry["picks"]
            )
    if n_users:
        yield pd.DataFrame(
            {
                "model_name": [*n_users],
                "n_users": [*n_users.values()],
                "n_hits": [*n_hits.values()],
            }
        )


def start_warp_training(
    feed: DataFrame,
    history: DataFrame,
    output: str,
    every: str | None = None,
    setting: WarpConfig = DEFAULT_SETTING,
) -> StreamingQuery:
    """Incrementally train the WARP ``state`` on each batch's pairs, adding new users and recordings.

    The first run trains one epoch on the history. Each batch excludes its users' earlier listens
    (the ``heard`` table) from negative sampling, and upserts only new or updated vectors.
    """
    spark = feed.sparkSession
    store = Store(spark, output)
    single_step_config = replace(setting, steps_per_epoch=1)
    if not store.has("history"):
        with scratch_scope(spark), store.commit("history") as bootstrap:
            history_pairs = bootstrap.replace(
                "heard", get_distinct_pairs(filter_identified_listens(history))
            )
            start_state = materialize(initial_state(history_pairs, setting=setting))
            bootstrap.replace(
                "state",
                WarpTrainer(history_pairs, start_state, setting).run_epoch(
                    start_state, epoch=1
                ),
            )

    def train_batch(batch: DataFrame, commit: Commit) -> None:
        pairs = materialize(get_distinct_pairs(batch))
        users = materialize(pairs.select("user_id").distinct())
        known_pairs = store.read("heard")
        commit.append(
            "heard", filter_new_rows(pairs, known_pairs, PAIR_KEY_COLUMNS), compact=True
        )
        # Not materialized, so the trainer can filter to the few pairs it needs before the shuffle.
        prior_pairs = known_pairs.join(users, "user_id", "left_semi")

        user_keys = users.select(col("user_id").cast("string").alias("key"))
        model = store.read("state", ENTITY_KEY_COLUMNS)
        user_rows = model.where("side = 'user'").join(user_keys, "key", "left_semi")
        stored_rows = materialize(
            model.where("side = 'recording'").unionByName(user_rows)
        )
        new_rows = materialize(
            filter_new_rows(
                initial_state(pairs, setting=setting), stored_rows, ENTITY_KEY_COLUMNS
            )
        )
        state = stored_rows.unionByName(new_rows)
        trainer = WarpTrainer(pairs, state, single_step_config, also_heard=prior_pairs)
        updates = materialize(
            trainer.changed_rows(state, epoch=len(store.commits()) + 1)
        )
        commit.upsert(
            "state",
            updates.union(new_rows.join(updates, ENTITY_KEY_COLUMNS, "left_anti")),
            ENTITY_KEY_COLUMNS,
        )

    return start_store_writer(
        filter_identified_listens(feed).select(*PAIR_KEY_COLUMNS),
        output,
        train_batch,
        every,
    )

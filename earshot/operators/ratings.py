"""Implicit ratings: how often each user played each recording.

Jobs aggregate listens into ratings as early as possible. Partial aggregation happens map-side,
so replays and duplicate listens add no cost downstream.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from earshot.columns import PAIR_KEY_COLUMNS
from earshot.operators.dictionary import (
    encode_recordings,
    build_recording_dictionary,
    build_user_dictionary,
)
from earshot.operators.skew import join_skew_aware
from earshot.operators.splits import in_split, split_by_time_and_skew
from earshot.session import run_concurrently


def filter_identified_listens(log: DataFrame) -> DataFrame:
    """Keep listens with a non-null ``user_id`` and ``recording_msid``."""
    return log.filter(isnotnull("user_id") & isnotnull("recording_msid"))


def count_listens(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count identified listens per user and recording as ``listen_count``, without scaling or capping."""
    return (
        filter_identified_listens(log)
        .groupBy(*by, *PAIR_KEY_COLUMNS)
        .agg(count("*").alias("listen_count"))
    )


def count_listens_with_timestamps(log: DataFrame) -> DataFrame:
    """Count like ``count_listens`` and add each pair's ``first_ts`` and ``last_ts``. Supports streaming input."""
    aggregates = (
        count("*").alias("listen_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return filter_identified_listens(log).groupBy(*PAIR_KEY_COLUMNS).agg(*aggregates)


def split_ratings(history: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """Split a history by time and count the listens in 'train', 'val' and, if given, 'test'."""
    parts = [
        count_listens(part, ["split_name"]) for part in split_by_time_and_skew(history)
    ]
    if test is not None:
        parts.append(count_listens(test).withColumn("split_name", lit("test")))
    return reduce(DataFrame.unionByName, parts)


def encode_ratings(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``recording_msid`` with ``recording_intid``, dropping recordings missing from the dictionary."""
    columns = [
        "recording_intid" if name == "recording_msid" else name
        for name in ratings.columns
    ]
    return (
        encode_recordings(ratings, dictionary)
        .filter(isnotnull("recording_intid"))
        .select(*columns)
    )


def select_split(ratings: DataFrame, split_name: str) -> DataFrame:
    """Select the rows of one split and drop the ``split_name`` column."""
    return ratings.filter(in_split(split_name)).drop("split_name")


def held_out(ratings: DataFrame) -> DataFrame:
    """Select the rows of the val and test splits."""
    return ratings.filter(in_split("val", "test"))


def get_distinct_pairs(*logs: DataFrame) -> DataFrame:
    """Return the distinct (user, recording) pairs across all logs, including pairs with nulls."""
    return reduce(
        DataFrame.union, [log.select(*PAIR_KEY_COLUMNS) for log in logs]
    ).distinct()


@dataclass(frozen=True)
class InteractionMatrix:
    """A sparse user-by-recording matrix: its non-zero cells and the index mappings for both axes."""

    cells: DataFrame
    users: DataFrame
    recordings: DataFrame

    def with_shape(self) -> DataFrame:
        """Return the cells with the matrix dimensions added as ``n_users`` and ``n_recordings``."""
        shape = {"n_users": self.users.count(), "n_recordings": self.recordings.count()}
        cells = self.cells.select(
            "user_idx", "recording_intid", "user_id", "listen_count"
        )
        return cells.withColumns(
            {name: lit(size).cast("long") for name, size in shape.items()}
        )


def build_matrix(
    ratings: DataFrame, dictionary: DataFrame | None = None
) -> InteractionMatrix:
    """Build the interaction matrix by indexing ratings with ``user_idx`` and ``recording_intid``.

    The matrix has one column per entry in ``dictionary``, which is built from the rated recordings if omitted.
    """
    users, recordings = run_concurrently(
        ratings.sparkSession,
        [
            lambda: build_user_dictionary(ratings),
            lambda: (
                build_recording_dictionary(ratings)
                if dictionary is None
                else dictionary
            ),
        ],
    )
    cells = join_skew_aware(
        encode_ratings(ratings, recordings), users, "user_id", skew_of=ratings
    )
    return InteractionMatrix(cells, users, recordings)

"""Sorting, row numbering and top-k selection without moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from earshot.columns import LIST_LENGTH, item_column
from earshot.functions.vectors import constant_array
from earshot.operators.skew import join_skew_aware
from earshot.sources.scratch import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
ROW_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    compression: str | None = None,
) -> DataFrame:
    """Add a column of consecutive row numbers, ordered by ``order_by`` and beginning at ``start``.

    Each range partition numbers its own rows, and per-partition row counts give the offsets. The sorted
    rows are materialized first, because range boundaries are sampled and differ between evaluations.
    """
    # Using the input partition ID as the last sort key lets a range boundary split a long run of equal rows.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()),
        compression=compression,
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    local_index = col(output_col).bitwiseAND(2**ROW_BITS - 1)
    return indexed_df.withColumn(
        output_col, constant_array(offsets, "long")[partition_id] + local_index
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``list_pos``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, as long as ``k``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("list_pos", position).filter(col("list_pos") <= k)


def top_k_by_score(
    scored: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Keep each group's top ``k`` recordings by ``score``, breaking ties by ascending recording key."""
    return top_k_per_group(scored, by, [desc("score"), item_column(scored)], k)


def top_k_by_play_count(
    ratings: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each user's ``k`` most played recordings, including ties at the cutoff.

    ``recording_rank`` matches SQL's ``RANK``. It is computed from a histogram of the user's listen counts,
    which has fewer than sqrt(2n) rows for n listens, so a user's ratings are never sorted.
    """
    keys = ["user_id", *by, "listen_count"]
    rank_window = Window.partitionBy("user_id", *by).orderBy(desc("listen_count"))
    ranks = (
        ratings.groupBy(*keys)
        .count()
        .withColumn(
            "recording_rank", F.sum("count").over(rank_window) - col("count") + 1
        )
        .filter(col("recording_rank") <= k)
        .select(*keys, col("recording_rank").cast("int"))
    )
    return join_skew_aware(ratings, ranks, keys).select(
        *ratings.columns, "recording_rank"
    )

"""Null and duplicate checks on a listening log. All comparisons are null-safe (null equals null)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from earshot.columns import LISTEN_KEY_COLUMNS
from earshot.operators.skew import repeat_rows
from earshot.sources.scratch import materialize


def is_incomplete() -> Column:
    """Check whether a listen has a null user, recording or timestamp."""
    return isnull("user_id") | isnull("recording_msid") | isnull("ts")


def count_nulls(listens: DataFrame) -> DataFrame:
    """Return one row with the total row count, the incomplete row count and the null count of each key column."""
    return listens.agg(
        count("*").alias("n_rows"),
        count_if(is_incomplete()).alias("null_rows"),
        count_if(isnull("user_id")).alias("null_users"),
        count_if(isnull("recording_msid")).alias("null_recordings"),
        count_if(isnull("ts")).alias("null_times"),
    )


def count_occurrences(listens: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct listen as ``n_copies``."""
    return listens.groupBy(*LISTEN_KEY_COLUMNS).agg(count("*").alias("n_copies"))


def find_duplicate_groups(listens: DataFrame) -> DataFrame:
    """Return duplicated listens with ``n_copies`` and ``surplus``, the number of copies beyond the first."""
    return (
        count_occurrences(listens)
        .filter(col("n_copies") > 1)
        .withColumn("surplus", col("n_copies") - 1)
    )


def duplicate_total(listens: DataFrame) -> DataFrame:
    """Sum the extra copies as ``total_duplicates``, which is null if there are no duplicates."""
    return find_duplicate_groups(listens).agg(
        F.sum("surplus").alias("total_duplicates")
    )


def drop_duplicates(listens: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns."""
    return listens.distinct()


def validate_listens(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listens into accepted and rejected rows, each labeled with a ``verdict``.

    One copy of every complete listen is accepted. Together the two outputs contain exactly the input rows.
    """
    occurrences = materialize(count_occurrences(listens))
    accepted = occurrences.filter(~is_incomplete()).select(
        *LISTEN_KEY_COLUMNS, lit("accepted").alias("verdict")
    )
    reason = (
        when(isnull("user_id"), "null_user")
        .when(isnull("recording_msid"), "null_recording")
        .when(isnull("ts"), "null_time")
        .otherwise("duplicate")
    )
    n_rejected = col("n_copies") - when(is_incomplete(), 0).otherwise(1)
    rejected = occurrences.select(
        *LISTEN_KEY_COLUMNS, reason.alias("verdict"), n_rejected.alias("n_rejected")
    )
    return accepted, repeat_rows(rejected, "n_rejected")

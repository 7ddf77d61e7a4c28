"""The chronological split of each user's history into train and val."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, when

from earshot.operators.ordering import add_row_numbers
from earshot.operators.skew import find_skewed_keys, isin_null_safe, join_null_safe

TRAIN_FRACTION = "0.7"
LISTEN_ORDER = ["ts", "recording_msid"]


def split_by_time(
    history: DataFrame, train_share: str | float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split_name`` and ``time_split`` to every row of a history.

    Of a user's n rows, ordered by timestamp and recording with nulls first, the first
    floor(train_share * n) are 'train' and the rest 'val'. Rows with a null user are treated as one user.
    ``time_split`` is the user's last train timestamp on train rows and first val timestamp on val rows.

    Most users need one shuffle and one window. Skewed users are sorted across many tasks instead.
    """
    return reduce(DataFrame.union, split_by_time_and_skew(history, train_share))


def split_by_time_and_skew(
    history: DataFrame, train_share: str | float = TRAIN_FRACTION
) -> list[DataFrame]:
    """Split like ``split_by_time``, but return separate DataFrames for non-skewed users and any skewed users.

    The first DataFrame is partitioned by user, so aggregating it per user needs no further shuffle.
    """
    train_fraction = _parse_train_fraction(train_share)
    non_skewed, skewed = _separate_skewed_users(history)
    parts = [_split_with_window(non_skewed, train_fraction, ["user_id"])]
    return (
        parts
        if skewed is None
        else [*parts, _split_skewed_users(skewed, train_fraction).drop("_row")]
    )


def split_in_order(
    history: DataFrame, train_share: str | float = TRAIN_FRACTION
) -> DataFrame:
    """Split like ``split_by_time``, with the rows of each split sorted by user and timestamp.

    The window and the sort share one range shuffle. Rows of skewed users are labeled beforehand, and
    each forms its own window partition, so a skewed user can span multiple shuffle partitions.
    """
    train_fraction = _parse_train_fraction(train_share)
    non_skewed, skewed = _separate_skewed_users(history)
    if skewed is None:
        labeled = _split_with_window(
            non_skewed.repartitionByRange("user_id"), train_fraction, ["user_id"]
        )
    else:
        temp_names = {"split_name": "_name", "time_split": "_time"}
        partition_cols = ["user_id", "_row"]
        labeled_skewed = _split_skewed_users(skewed, train_fraction).withColumnsRenamed(
            temp_names
        )
        combined = non_skewed.unionByName(
            labeled_skewed, allowMissingColumns=True
        ).repartitionByRange(*partition_cols)
        labels = [
            coalesce(temp_name, name).alias(name)
            for name, temp_name in temp_names.items()
        ]
        labeled = _split_with_window(combined, train_fraction, partition_cols).select(
            *history.columns, *labels
        )
    return labeled.sortWithinPartitions("split_name", "user_id", *LISTEN_ORDER)


def in_split(*split_names: str) -> Column:
    """Return a predicate that is true for rows in any of the given splits."""
    return col("split_name").isin(*split_names)


def summarize_user_splits(listens: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each user's ``extra_aggregates``, followed by their train and val row counts and boundary timestamps."""
    return listens.groupBy("user_id").agg(
        *extra_aggregates,
        count_if(in_split("train")).alias("n_train"),
        count_if(in_split("val")).alias("n_val"),
        _max_train_ts().alias("train_until"),
        _min_val_ts().alias("val_from"),
    )


def _parse_train_fraction(train_share: str | float) -> Fraction:
    train_fraction = Fraction(str(train_share)).limit_denominator(10**6)
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, got {train_share}")
    return train_fraction


def _separate_skewed_users(history: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    skewed_users = find_skewed_keys(history, "user_id")
    if not skewed_users:
        return history, None
    is_skewed = isin_null_safe("user_id", skewed_users)
    return history.filter(~is_skewed), history.filter(is_skewed)


def _split_with_window(
    history: DataFrame, train_fraction: Fraction, partition_cols: list[str]
) -> DataFrame:
    user_window = Window.partitionBy(*partition_cols)
    ordered_window = user_window.orderBy(*LISTEN_ORDER)
    n_rows = count("*").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    labeled = history.withColumn(
        "split_name",
        _assign_split_name(F.row_number().over(ordered_window), n_rows, train_fraction),
    )
    cutoff = when(in_split("train"), _max_train_ts().over(user_window)).otherwise(
        _min_val_ts().over(user_window)
    )
    return labeled.withColumn("time_split", cutoff)


def _split_skewed_users(history: DataFrame, train_fraction: Fraction) -> DataFrame:
    """Split the rows of skewed users. Both broadcasts have one row per skewed user, so their size is bounded."""
    numbered = add_row_numbers(history, ["user_id", *LISTEN_ORDER], "_row")
    row_ranges = numbered.groupBy("user_id").agg(
        F.min("_row").alias("_first"), count("*").alias("_n_rows")
    )
    labeled = join_null_safe(numbered, broadcast(row_ranges), ["user_id"]).withColumn(
        "split_name",
        _assign_split_name(
            col("_row") - col("_first") + 1, col("_n_rows"), train_fraction
        ),
    )
    cutoffs = labeled.groupBy("_first").agg(
        _max_train_ts().alias("_until"), _min_val_ts().alias("_from")
    )
    cutoff = (
        when(in_split("train"), col("_until"))
        .otherwise(col("_from"))
        .alias("time_split")
    )
    return labeled.join(broadcast(cutoffs), "_first", "left").select(
        *history.columns, "split_name", cutoff, "_row"
    )


def _assign_split_name(
    row_number: Column, n_rows: Column, train_fraction: Fraction
) -> Column:
    """Label a row 'train' or 'val' using integer arithmetic: in floating point, 0.7 * 90 is slightly below 63."""
    return when(
        row_number.cast("long") * train_fraction.denominator
        <= n_rows * train_fraction.numerator,
        "train",
    ).otherwise("val")


def _max_train_ts() -> Column:
    return F.max(when(in_split("train"), col("ts")))


def _min_val_ts() -> Column:
    return F.min(when(in_split("val"), col("ts")))

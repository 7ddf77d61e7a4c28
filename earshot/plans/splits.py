"""Queries that split the history by time and report split diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from earshot.jobs.preparation import split_deduplicated
from earshot.operators.diagnostics import (
    classify_cold_start,
    find_leaks,
    profile_splits,
)
from earshot.operators.dictionary import encode_recordings
from earshot.operators.ratings import select_split
from earshot.operators.splits import split_by_time
from earshot.plans.inputs import load_all_ratings, write_prepared_splits
from earshot.sources.prepared import read_splits
from earshot.sources.scratch import new_scratch_path
from earshot.sources.tables import DataFolder


def split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 70% of each user's listens, with the user's last train timestamp."""
    return select_split(split_by_time(DataFolder(spark, data_dir).history()), "train")


def split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30% of each user's listens, with the user's first val timestamp."""
    return select_split(split_by_time(DataFolder(spark, data_dir).history()), "val")


def prepare_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write train, val, test and the dictionary, and return the written listens with integer recording IDs."""
    splits = read_splits(spark, write_prepared_splits(spark, data_dir, output))
    return encode_recordings(splits.listens(), splits.dictionary)


def write_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write train, val, test and the dictionary, and return the row count of each non-empty table."""
    splits = read_splits(spark, write_prepared_splits(spark, data_dir, output))
    split_rows = splits.listens().select(col("split_name").alias("table_name"))
    all_rows = split_rows.union(splits.dictionary.select(lit("recording_map")))
    return all_rows.groupBy("table_name").agg(count("*").alias("n_rows"))


def prepare_splits_deduplicated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated train and val splits, and report each user's row counts and split boundary."""
    return split_deduplicated(
        DataFolder(spark, data_dir).history(),
        output or new_scratch_path(spark, "splits"),
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, sparsity and skew of each split."""
    return profile_splits(load_all_ratings(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out listens that duplicate a train listen or occur at or before the user's last train timestamp."""
    data = DataFolder(spark, data_dir)
    test = data.test().withColumn("split_name", lit("test"))
    return find_leaks(
        split_by_time(data.history()).drop("time_split").unionByName(test)
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of val and test pairs that are cold-start, new or already present in train."""
    return classify_cold_start(load_all_ratings(spark, data_dir))

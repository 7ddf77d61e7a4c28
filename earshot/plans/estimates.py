"""Queries that profile the history cheaply using sketches."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.deliveries import StoredListenerSketches
from earshot.operators import sketches
from earshot.sources.scratch import new_scratch_path
from earshot.sources.store import Store
from earshot.sources.tables import DataFolder


def approx_recording_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a mergeable listener sketch per recording, and estimate damped popularity from it."""
    table = StoredListenerSketches(
        Store(spark, output or new_scratch_path(spark, "listener-sketches"))
    )
    table.start(DataFolder(spark, data_dir).history())
    return sketches.estimate_popularity(table.read())


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, recordings and pairs per month and overall, to help size an expensive job."""
    return sketches.estimate_profile(DataFolder(spark, data_dir).history())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of user activity, listener counts and replays, to choose damping and confidence values."""
    return sketches.estimate_quantiles(DataFolder(spark, data_dir).history())


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's cutoff time at the 70th percentile without sorting their listens."""
    return sketches.estimate_time_split(DataFolder(spark, data_dir).history())

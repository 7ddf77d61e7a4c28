"""Queries that validate and clean the raw logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.jobs.preparation import audit_duplicates, ingest
from earshot.operators import audit
from earshot.sources.scratch import new_scratch_path
from earshot.sources.tables import HISTORY, SMALL_HISTORY, TEST, DataFolder


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history with the schema validation that every job applies."""
    return DataFolder(spark, data_dir).history()


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null user, recording or timestamp in each input log."""
    data = DataFolder(spark, data_dir)
    reports = [
        audit.count_nulls(data.read(name)).select(lit(name).alias("log_name"), "*")
        for name in (HISTORY, SMALL_HISTORY, TEST)
    ]
    return reduce(DataFrame.union, reports)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listens (excluding first occurrences) in the small history, as a quick check."""
    return audit_duplicates(spark, DataFolder(spark, data_dir).path(SMALL_HISTORY))


def duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated listen in the small history with its number of extra copies."""
    return audit.find_duplicate_groups(
        DataFolder(spark, data_dir).small_history()
    ).drop("n_copies")


def duplicate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listens (excluding first occurrences) in the full history."""
    return audit.duplicate_total(DataFolder(spark, data_dir).history())


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listen that appears more than once in the full history."""
    return audit.find_duplicate_groups(DataFolder(spark, data_dir).history())


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed on all columns, including ``received_at``."""
    return audit.drop_duplicates(DataFolder(spark, data_dir).feed())


def dedup_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the history and write the result."""
    deduplicated = audit.drop_duplicates(DataFolder(spark, data_dir).history())
    return DataFolder(spark, output or new_scratch_path(spark, "deduplicated")).write(
        **{HISTORY: deduplicated}
    )[HISTORY]


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the history and test logs, quarantining incomplete and duplicate rows with a rejection reason."""
    paths = {name: DataFolder(spark, data_dir).path(name) for name in (HISTORY, TEST)}
    return ingest(spark, paths, output or new_scratch_path(spark, "ingested"))

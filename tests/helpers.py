"""Test helpers for building small DataFrames, running DuckDB queries and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from earshot.sources import schemas
from tests.datasets import SCHEMAS, build_arrow_table

RATINGS_SCHEMA = "user_id long, recording_msid string, listen_count long"


class InjectedFailure(Exception):
    """Raised by a test to simulate a failure partway through a job."""


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = schemas.LOG,
) -> DataFrame:
    """Build a DataFrame from tuples, using the listen log schema by default."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(rows, struct), struct)


def make_long_key_ratings(spark: SparkSession) -> DataFrame:
    """Build 20,000 distinct pairs from 199 users and 10,000 recordings with synthetic 32-character keys."""
    columns = (
        "id % 199 AS user_id",
        "md5(string(id % 10000)) AS recording_msid",
        "1L AS listen_count",
    )
    return spark.range(0, 20_000, 1, 2).selectExpr(*columns)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_vectors(factors: DataFrame, key_column: str) -> dict:
    """Collect a small factor table into a dict of NumPy vectors."""
    return {row[key_column]: np.array(row.features) for row in factors.collect()}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement and return its rows as tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        assert _normalize_type(actual[name].type) == _normalize_type(
            expected[name].type
        ), name
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def fail_on_nth_call(func: Callable, n: int) -> Callable:
    """Wrap a function so that its nth call (1-based) raises ``InjectedFailure``."""
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise InjectedFailure
        return func(*args, **kwargs)

    return wrapper


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> Counter:
    """Run an action and return the total shuffle write ``rows`` and ``bytes`` of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, totals = sc.statusTracker(), Counter()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )
    return totals


def get_file_mtimes(root: str) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def _sort_table(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

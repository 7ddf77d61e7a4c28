"""Partition numeric workloads into numbered blocks of bounded size, one Spark task per block."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from earshot.limits import BLOCK_BYTES
from earshot.models.parcels import to_messages

# Minimum number of rows that justifies the overhead of a separate task.
MIN_BLOCK_ROWS = 2500

# Per-row overhead in bytes, excluding the vector: keys, counts and indexes.
KEY_BYTES = 100


def block_capacity(spark: SparkSession, vector_bytes: int, copies: int = 1) -> int:
    """Return the maximum rows per block when each row needs ``copies`` vectors of ``vector_bytes`` bytes."""
    return max(1, BLOCK_BYTES.of(spark) // ((vector_bytes + KEY_BYTES) * copies))


def count_blocks(
    n_rows: int, capacity: int, copies: int = 1, n_cores: float = math.inf
) -> int:
    """Return a block count that respects ``capacity``, raised when extra parallelism is worth the overhead.

    ``copies`` is the number of independent tasks per block. Without ``n_cores`` the result is independent of
    cluster size, so training that samples per block produces the same model on any cluster.
    """
    n_tasks = min(math.sqrt(n_rows / MIN_BLOCK_ROWS), n_cores)
    return max(1, math.ceil(n_rows / capacity), math.ceil(n_tasks / copies))


def apply_to_blocks(
    left: DataFrame,
    right: DataFrame,
    n_tasks: int,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    parcels: DataFrame | None = None,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``block`` and apply ``work`` to each group.

    Blocks are assigned to tasks round-robin. Hash partitioning would put several blocks on one core,
    and adaptive query execution would coalesce blocks that are small but compute-intensive.
    If ``parcels`` is given, the left rows are also serialized into messages and unioned with it.
    """
    if parcels is not None:
        left = to_messages(left).union(parcels)
    return (
        group_by_block(left, n_tasks)
        .cogroup(group_by_block(right, n_tasks))
        .applyInArrow(work, schema)
    )


def group_by_block(df: DataFrame, n_tasks: int | None = None) -> GroupedData:
    """Assign blocks round-robin to ``n_tasks`` partitions and group by block. Omit ``n_tasks`` if pre-partitioned."""
    # Re-alias the columns to avoid ambiguous references when both cogroup inputs derive from the same DataFrame.
    aliased = df.select(*[col(name).alias(name) for name in df.columns])
    return (
        aliased if n_tasks is None else aliased.repartitionById(n_tasks, "block")
    ).groupBy("block")


def sql_type(df: DataFrame, column: str) -> str:
    """Return a column's SQL type for use in a DDL schema string."""
    return df.schema[column].dataType.simpleString()

"""Helpers for creating, sampling and conditionally broadcasting small DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.limits import ConfigLimit

# Maximum number of ids to broadcast. Broadcasting them avoids shuffling the document text.
MAX_BROADCAST_IDS = ConfigLimit("spark.earshot.llm.broadcastIds", 2_000_000)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest hashes. The result does not depend on partitioning."""
    return df.orderBy(xxhash64(lit(seed), *df.columns)).limit(max_rows)


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Count the ids and add a broadcast hint if they are within the limit. Larger inputs use a shuffle join."""
    return (
        broadcast(ids_df)
        if ids_df.count() <= MAX_BROADCAST_IDS.of(ids_df.sparkSession)
        else ids_df
    )

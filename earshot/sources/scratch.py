"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that ends an iteration, is materialized as Parquet. This
truncates its lineage, protects it from executor loss and gives the planner accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files

# Codec for tables that consist mostly of recording keys, which Snappy compresses poorly.
COMPRESSION = "zstd"

# Both track only directories that ``materialize`` created in this process. No other paths are deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Local sessions fall back to a temporary one, deleted at process exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="earshot-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    app_dir = f"earshot-{spark.sparkContext.applicationId}"
    return files.join(get_scratch_root(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def write_table(
    frame: DataFrame,
    path: str,
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write Parquet to a path that must not exist and read it back, using the ``reader`` session if given."""
    writer = frame.write.mode("errorifexists")
    (writer.option("compression", compression) if compression else writer).parquet(path)
    return (
        (reader or frame.sparkSession)
        .read.schema(frame.schema)
        .parquet(files.escape_glob(path))
    )


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame backed by it."""
    path = new_scratch_path(frame.sparkSession, "scratch")
    for current_scope in _open_scopes.get()[-1:]:
        current_scope.append(path)
    materialized_df = write_table(frame, path, reader, compression)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete a scratch table that is no longer needed. No-op unless ``df`` was returned by ``materialize``."""
    if df in _materialized_paths:
        _delete_folder(df.sparkSession, _materialized_paths.pop(df))


def keep(df: DataFrame) -> DataFrame:
    """Extend a materialized table's lifetime by moving it from the current ``scratch_scope`` to the parent scope."""
    *_, parent_scope, current_scope = [], *_open_scopes.get()
    current_scope.remove(_materialized_paths[df])
    parent_scope.append(_materialized_paths[df])
    return df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Consume results inside the block."""
    paths: list[str] = []
    token = _open_scopes.set((*_open_scopes.get(), paths))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for path in paths:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = files.hadoop_path(spark, path)
    fs.delete(jvm_path, True)

"""The streaming feed reader and utilities shared by all streaming jobs.

Client clocks are unreliable and duplicates can arrive months late, so no job uses a watermark: Spark
drops no late data, and state is kept off-heap in RocksDB. Each job stores its checkpoint in its
output directory, so restarting it with the same directory resumes from where it stopped.
"""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.sources import files, schemas
from earshot.sources.scratch import materialize, scratch_scope
from earshot.sources.store import Commit, Store

# State store defaults, applied unless the session overrides them. Tracking row counts costs a lookup on every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate limit on the Parquet input per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 16 * 2**30

_query_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the feed schema.

    Spark would read a missing column as nulls, so existing files are validated first.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no feed at {path}")
    is_file = files.is_file(spark, path)
    if is_file or files.glob_paths(spark, path, "[^_.]*"):
        missing_columns = set(schemas.FEED.names) - set(
            spark.read.parquet(path).columns
        )
        if missing_columns:
            raise schemas.SchemaError(
                f"{path}: missing {', '.join(sorted(missing_columns))}"
            )
    if is_file:
        # Spark can stream a single file only through a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schemas.FEED)
        .options(**rate_limit)
        .parquet(path)
        .select(*schemas.FEED.names)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, treating nulls as equal.

    Spark's streaming deduplication shuffles every row, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as '1 minute', or with ``availableNow`` if it is unset."""
    writer = writer.option("checkpointLocation", files.join(output, "_checkpoint"))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts, so the caller's settings can be restored immediately.
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_store_writer(
    stream: DataFrame,
    output: str,
    update_fn: Callable[[DataFrame, Commit], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that applies ``update_fn`` to each micro-batch in one commit to the store at ``output``.

    Commits are idempotent: a batch that Spark replays after a failure is recomputed to rebuild the
    query's state, but is not committed twice.
    """
    spark = stream.sparkSession
    store = Store(spark, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialized_df = materialize(batch_df, reader=spark)
            if not store.has(f"batch-{batch_id}"):
                with store.commit(f"batch-{batch_id}") as commit:
                    update_fn(materialized_df, commit)

    return start_writer(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(commit_batch),
        output,
        every,
    )

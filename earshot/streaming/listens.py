"""Streaming ingestion queries that deduplicate, encode and count listens."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from earshot.columns import LISTEN_KEY_COLUMNS, PAIR_KEY_COLUMNS
from earshot.operators.dictionary import build_catalog, encode_recordings
from earshot.operators.ratings import count_listens_with_timestamps
from earshot.sources import schemas
from earshot.sources.store import Commit
from earshot.streaming.feed import deduplicate_stream, start_store_writer, start_writer

ENCODED_SCHEMA = StructType([*schemas.FEED, schemas.DICTIONARY["recording_intid"]])
RATINGS_SCHEMA = "user_id long, recording_msid string, listen_count long, first_ts timestamp_ntz, last_ts timestamp_ntz"


def start_deduplication(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed and append each listen exactly once to the Parquet directory ``output``."""
    writer = (
        deduplicate_stream(feed.select(*LISTEN_KEY_COLUMNS))
        .writeStream.format("parquet")
        .option("path", output)
    )
    return start_writer(feed.sparkSession, writer, output, every)


def start_encoding(
    feed: DataFrame, dictionary: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append every row with its dictionary id to ``listens``, and each unknown key once to ``unknown_recordings``."""

    def encode_batch(batch_df: DataFrame, commit: Commit) -> None:
        encoded_df = commit.append("listens", encode_recordings(batch_df, dictionary))
        unknown_df = build_catalog(encoded_df.filter(isnull("recording_intid")))
        existing_df = commit.store.read_or_empty(
            "unknown_recordings", unknown_df.schema
        )
        commit.append(
            "unknown_recordings",
            unknown_df.join(existing_df, "recording_msid", "left_anti"),
            compact=True,
        )

    return start_store_writer(feed, output, encode_batch, every)


def start_counting(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each user-recording pair's listen count and first and last timestamps into ``ratings``."""
    return start_store_writer(
        count_listens_with_timestamps(feed),
        output,
        lambda updates_df, commit: commit.upsert(
            "ratings", updates_df, PAIR_KEY_COLUMNS
        ),
        every,
    )

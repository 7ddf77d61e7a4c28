"""Read web archives (WARC, ISO 28500): split files into records and parse records into columns."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    instr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    startswith,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

# Target size in bytes of each record batch returned to Spark.
BATCH_BYTES = 2**24

BLANK_LINE = "\r\n\r\n"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``offset`` and ``record`` columns.

    Each file is read by a single task and must be under 2 GB. Offsets are in uncompressed bytes. A corrupt file
    yields the records before the corruption, then one row with a null record. An empty file yields no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, offset long, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column using Spark built-in functions, ignoring other columns.

    The result has ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest`` and
    ``is_truncated``. Records containing an HTTP response also have ``status``, ``headers`` (lowercase ``name``
    and ``value``, in original order) and ``payload``. Missing or malformed fields are null, and
    each input row produces exactly one output row.
    """
    record = col("record")
    with_header = records.select(record, _extract_header_block(record).alias("warc"))
    content_length = _extract_header_field("warc", "Content-Length").try_cast("int")
    blocks = with_header.select(
        "warc",
        content_length.alias("length"),
        _extract_body(record, "warc", content_length).alias("block"),
    )
    http_header = when(
        startswith("block", lit(b"HTTP/")), _extract_header_block(col("block"))
    )
    has_length_mismatch = ~octet_length("block").eqNullSafe(col("length"))
    return blocks.withColumn("http", http_header).select(
        _extract_header_field("warc", "WARC-Record-ID").alias("record_id"),
        lower(_extract_header_field("warc", "WARC-Type")).alias("record_type"),
        _extract_header_field("warc", "WARC-Target-URI").alias("url"),
        _extract_header_field("warc", "WARC-Date")
        .try_cast("timestamp")
        .alias("captured_at"),
        _extract_header_field("warc", "WARC-Profile").alias("profile"),
        _extract_header_field("warc", "WARC-Payload-Digest").alias("payload_digest"),
        (
            _extract_header_field("warc", "WARC-Truncated").isNotNull()
            | has_length_mismatch
        ).alias("is_truncated"),
        regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _parse_headers(col("http")).alias("headers"),
        _extract_body(col("block"), "http", col("length")).alias("payload"),
    )


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), BLANK_LINE, 1)


def _extract_body(message: Column, header_col: str, length: Column) -> Column:
    return substring(message, octet_length(header_col) + len(BLANK_LINE) + 1, length)


def _extract_header_field(header_col: str, name: str) -> Column:
    return get(
        regexp_extract_all(
            header_col, lit(rf"\n(?i:{name}):[ \t]*+([^\r\n]*[^\s])"), 1
        ),
        0,
    )


def _parse_headers(header_block: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(name).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    unfolded = regexp_replace(header_block, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]++:[^\r\n]*+)"), 1), parse_line
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in _split_file(content.as_buffer()):
                rows.append({"file": path, "offset": offset, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _split_file(content: pa.Buffer) -> Iterator[tuple[int, bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    offset = 0
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.strip():
                yield offset, _read_record(line, stream)
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, None


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> bytes:
    lines, length = [first_line], -1
    while first_line.startswith(b"WARC/") and lines[-1].strip():
        lines.append(stream.readline())
        name, _, value = lines[-1].partition(b":")
        if name.lower() == b"content-length":
            length = int(value)
    if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
        raise ValueError("not a whole record")
    return b"".join([*lines, block])

"""Serialize rows with the same destination block into compressed messages to reduce shuffle size.

A shuffle pads every row and compresses keys and vectors poorly. A message stores many rows losslessly as
Parquet in its ``parcel`` column. Its ``kind`` lets tables with different schemas share a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "block int, kind string, parcel binary"
ROWS_KIND = "rows"

# Bytes of row data that a task buffers before serializing.
BUFFER_BYTES = 8 * 2**20


def to_messages(df: DataFrame, kind: str = ROWS_KIND) -> DataFrame:
    """Pack rows into messages by ``block``, without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield from pack_messages(
                table.drop_columns("block"), table["block"], kind
            ).to_batches()

    return df.mapInArrow(pack_batches, MESSAGE_SCHEMA)


def pack_messages(
    table: pa.Table, blocks: ArrayLike, kind: str = ROWS_KIND
) -> pa.Table:
    """Build one message per destination block. ``blocks`` holds each row's block ID."""
    order = np.argsort(np.asarray(blocks), kind="stable")
    block_ids, starts = np.unique(np.asarray(blocks)[order], return_index=True)
    payloads = pa.array(
        [compress(table.take(indices)) for indices in np.split(order, starts)[1:]],
        pa.binary(),
    )
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "kind": pa.repeat(kind, len(block_ids)),
            "parcel": payloads,
        }
    )


def unpack_messages(
    messages: pa.Table, kind: str = ROWS_KIND, schema: pa.Schema | None = None
) -> pa.Table:
    """Deserialize messages of one kind in deterministic order. With ``schema``, no matches yields an empty table."""
    payloads = sorted(
        messages["parcel"].filter(pc.equal(messages["kind"], kind)).to_pylist()
    )
    tables = [decompress(payload) for payload in payloads]
    if schema is not None:
        tables = [table.select(schema.names).cast(schema) for table in tables] or [
            schema.empty_table()
        ]
    return pa.concat_tables(tables)


def compress(table: pa.Table) -> bytes:
    """Serialize a table to Parquet bytes. Numbers use byte stream split encoding, as only their high bytes repeat."""
    encodings, sink = {}, pa.BufferOutputStream()
    for field in table.schema:
        is_list = pa.types.is_list(field.type)
        path, value_type = (
            (f"{field.name}.list.element", field.type.value_type)
            if is_list
            else (field.name, field.type)
        )
        if pa.types.is_floating(value_type) or pa.types.is_integer(value_type):
            encodings[path] = "BYTE_STREAM_SPLIT"
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def decompress(payload: bytes) -> pa.Table:
    """Deserialize a table from bytes produced by ``compress``."""
    return pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

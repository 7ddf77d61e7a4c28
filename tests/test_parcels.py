"""Tests for packing rows into per-block messages and unpacking them."""

import numpy as np
import pyarrow as pa
from earshot.models.parcels import unpack_messages, pack_messages


def test_message_round_trip_is_lossless_and_order_independent():
    table = pa.table(
        {
            "key": ["🎵", None, ""],
            "id": [2**40, -1, None],
            "vector": [[0.1, 1e-320], [], None],
        }
    )
    messages = pack_messages(table, np.array([4, 0, 4]))
    assert messages["block"].to_pylist() == [0, 4]
    assert unpack_messages(messages[1:]).to_pylist() == table.take([0, 2]).to_pylist()
    assert unpack_messages(messages[:1]).to_pylist() == table[1:2].to_pylist()
    assert unpack_messages(messages) == unpack_messages(messages.take([1, 0]))
    assert unpack_messages(messages, "other", table.schema) == table[:0]

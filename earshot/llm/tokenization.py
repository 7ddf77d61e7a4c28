"""Encode a corpus as SentencePiece ids and decode it. Both are row-wise transformations with no shuffle."""

import os
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col

from earshot.llm.batches import SLICE_BYTES, slices, make_text_udf
from earshot.llm.expressions import temp_column_name
from earshot.llm.piece_model import read_piece_model
from earshot.llm.transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"


def default_model_path() -> str:
    """Return the default model's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@lru_cache(maxsize=4)
def compile_model(path: str) -> PieceTransducer:
    """Compile a model file. The result is serialized with the tasks, so executors do not need access to the file."""
    return PieceTransducer(read_piece_model(path))


def encode_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores it).

    A text round-trips unless it contains U+2581, which SentencePiece treats as a space, or the model's normalizer
    changes it. Null and empty texts produce no tokens. Rows are encoded independently, so ids,
    duplicate rows and other columns do not affect the result. Empty input produces empty output.
    """
    transducer = compile_model(model_path or default_model_path())

    def encode(texts: pa.Array) -> pa.Array:
        ids = transducer.encode(texts)
        fields = [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(transducer.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "n_tokens", "round_trip"]
        )

    encode_udf = make_text_udf(
        encode, "token_ids array<int>, n_tokens long, round_trip boolean"
    )
    encoded_col = temp_column_name("encoded")
    outputs = {
        name: col(encoded_col)[name] for name in ("token_ids", "n_tokens", "round_trip")
    }
    return (
        documents.withColumn(encoded_col, encode_udf("text"))
        .withColumns(outputs)
        .drop(encoded_col)
    )


def decode_pieces(sequences: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null list gives null and an empty list gives an empty string.

    Control pieces and null ids are skipped. An out-of-vocabulary id fails the job.
    """
    transducer = compile_model(model_path or default_model_path())

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slices(id_lists, pc.list_value_length(id_lists), SLICE_BYTES // 4)
        return pc.if_else(
            id_lists.is_valid(),
            pa.concat_arrays([transducer.decode(chunk) for chunk in chunks]),
            None,
        )

    return sequences.withColumn("text", decode(array_compact("token_ids")))

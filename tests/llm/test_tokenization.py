"""Tests that the transducer produces the same token IDs as the SentencePiece library."""

import random
from dataclasses import replace
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from earshot.llm.piece_model import Piece, PieceKind, PieceModel, read_piece_model
from earshot.llm.queries import piece_encoding
from earshot.llm.tokenization import (
    compile_model,
    decode_pieces,
    default_model_path,
    encode_pieces,
)
from earshot.llm.transducer import PieceTransducer
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    prose,
    read_rows,
    add_conflicting_columns,
)

BYTE_PIECES = tuple(
    Piece(f"<0x{byte:02X}>", kind=PieceKind.BYTE) for byte in range(256)
)
TEXTS_STRATEGY = st.lists(
    st.text() | st.text(" ▁=-*.\r\nabeint", max_size=80), max_size=20
)


@cache
def library(path=None):
    return SentencePieceProcessor(model_file=path or default_model_path())


@settings(max_examples=150, deadline=None)
@given(TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(texts):
    transducer = compile_model(default_model_path())
    expected = [library().encode(text) for text in texts]
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert transducer.decode(ids).to_pylist() == [
        library().decode(token_ids) for token_ids in expected
    ]


def test_whitespace_trimming_matches_sentencepiece(tmp_path):
    # Appending a message to a serialized protobuf overrides its fields; this enables the normalizer's trimming flag.
    path = tmp_path / "trimming.model"
    path.write_bytes(Path(default_model_path()).read_bytes() + b"\x1a\x02\x20\x01")
    texts = ["", "   ", "  two   words ", "tab\t \nend ▁"]
    assert compile_model(str(path)).encode(pa.array(texts)).to_pylist() == library(
        str(path)
    ).encode(texts)


@pytest.mark.parametrize(
    ("rules", "trims"), [("nmt_nfkc", True), ("nmt_nfkc", False), ("nfkc_cf", True)]
)
def test_character_map_normalization_matches_sentencepiece(
    spark, tmp_path, rules, trims
):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": trims,
    }
    normalizer = SentencePieceNormalizer(rule_name=rules, **options)
    path = str(tmp_path / "mapping.model")
    Path(path).write_bytes(
        Path(default_model_path()).read_bytes() + normalizer.serialized_model_proto()
    )
    # Combining marks, Hangul jamo, ligatures, full- and half-width forms, Unicode whitespace and control characters.
    alphabet = (
        "Aae ▁\t\n\x00\x01\xa0\u0301\u0308\u0323\u1100\u1161\u11a8\u3000ﬁ½ＡｶﾞÅß¨ﷺ😀"
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(alphabet, k=index % 12)) for index in range(3000)]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    encoded = encode_pieces(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA), path
    ).orderBy("doc_id")
    assert [row.token_ids for row in encoded.collect()] == library(path).encode(texts)
    assert compile_model(path).encode(pa.array([""])).to_pylist() == [[]]


def test_unigram_encoding_scores_at_least_as_high_as_sentencepiece(tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(default_model_path()).read_bytes() + b"\x12\x02\x18\x01")
    texts = [f"{prose(seed, 12)}龘" for seed in range(100)]
    actual = compile_model(str(path)).encode(pa.array(texts)).to_pylist()
    reference = library(str(path)).encode(texts)
    score = library().get_score
    score_diffs = [
        sum(map(score, actual_ids)) - sum(map(score, reference_ids))
        for actual_ids, reference_ids in zip(actual, reference)
    ]
    # With scores of this magnitude, SentencePiece occasionally selects a slightly suboptimal segmentation.
    assert (
        library().decode(actual) == texts
        and min(score_diffs) == 0
        and score_diffs.count(0) >= 95
    )


def test_unigram_maximizes_score_and_bpe_follows_merge_order():
    scores = {"a": -5, "b": -5, "c": -5, "d": -5, "bc": -1, "ab": -2, "cd": -2}
    model = PieceModel(
        (*BYTE_PIECES, *(Piece(*entry) for entry in scores.items())), adds_prefix=False
    )
    for is_bpe, expected in ((False, ["ab", "cd"]), (True, ["a", "bc", "d"])):
        (ids,) = (
            PieceTransducer(replace(model, is_bpe=is_bpe))
            .encode(pa.array(["abcdé"]))
            .to_pylist()
        )
        assert [model.pieces[token_id].text for token_id in ids] == [
            *expected,
            "<0xC3>",
            "<0xA9>",
        ]


def test_rejects_unsupported_or_corrupt_models(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel((Piece("a"),))
    # Append a deliberately corrupt one-byte character map.
    (tmp_path / "mapping.model").write_bytes(
        Path(default_model_path()).read_bytes() + b"\x1a\x03\x12\x01x"
    )
    with pytest.raises(ValueError, match="character map is damaged"):
        compile_model(str(tmp_path / "mapping.model"))
    (tmp_path / "unescaped.model").write_bytes(
        Path(default_model_path()).read_bytes() + b"\x1a\x02\x28\x00"
    )
    with pytest.raises(ValueError, match="escaped spaces"):
        read_piece_model(str(tmp_path / "unescaped.model"))


def test_edge_case_and_duplicate_rows_round_trip(cramped):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 5000),
        *[(9, " " * 999)] * 2,
        (10, "日本語の文。" * 3000),
    ]
    encoded = encode_pieces(
        add_conflicting_columns(make_df(cramped, rows, TEXTS_SCHEMA))
    )
    decoded = decode_pieces(encoded.withColumnRenamed("text", "original")).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert (row.text, row.round_trip, row.n_tokens) == (
            row.original or "",
            True,
            len(row.token_ids),
        )
        assert row.token_ids == library().encode(row.text)
    assert_conflicting_columns_preserved(decoded[0])


def test_decode_handles_edge_case_token_ids(spark):
    hello_ids = library().encode("hello")
    id_lists = [None, [], [1, *hello_ids, None, 2], [3 + 0xFF], [0]]
    decoded = decode_pieces(make_df(spark, zip(id_lists), "token_ids array<int>"))
    assert [row.text for row in decoded.collect()] == [None, "", "hello", "�", " ⁇ "]
    with pytest.raises(ValueError, match="piece ids"):
        compile_model(default_model_path()).decode(pa.array([[32_000]]))


def test_corpus_encoding_matches_sentencepiece(spark, realistic_dir):
    actual = {
        row.doc_id: row.token_ids
        for row in piece_encoding(spark, realistic_dir).filter("round_trip").collect()
    }
    assert actual == {
        doc["doc_id"]: library().encode(doc["text"])
        for doc in read_rows(realistic_dir, "documents")
    }

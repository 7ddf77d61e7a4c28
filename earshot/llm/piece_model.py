"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple


class PieceKind(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_PREFIX = 3
TRIM_SPACES = 4
ESCAPE_SPACES = 5

# Values of MODEL_TYPE.
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float = 0.0
    kind: PieceKind = PieceKind.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram vocabulary with byte fallback, and its normalizer's treatment of spaces and rewrite rules."""

    pieces: tuple[Piece, ...]
    is_bpe: bool = True
    adds_prefix: bool = True
    trims_spaces: bool = False
    character_map: bytes = b""

    def __post_init__(self) -> None:
        kinds = [piece.kind for piece in self.pieces]
        if kinds.count(PieceKind.BYTE) != 256:
            raise ValueError("models without byte fallback are not supported")
        if PieceKind.USER_DEFINED in kinds or PieceKind.UNUSED in kinds:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )


def read_piece_model(path: str) -> PieceModel:
    """Read a model from a local file. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(
            _parse_protobuf_fields(
                b"".join(
                    value for field_number, value in fields if field_number == spec
                )
            )
        )
        for spec in (TRAINER, NORMALIZER)
    )
    if trainer.get(MODEL_TYPE, UNIGRAM) not in (UNIGRAM, BPE):
        raise ValueError(f"{path}: only unigram and BPE models are supported")
    if trainer.get(SPACE_AS_SUFFIX) or not normalizer.get(ESCAPE_SPACES, True):
        raise ValueError(
            f"{path}: only models with leading, escaped spaces are supported"
        )
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == PIECES
    ]
    return PieceModel(
        tuple(
            Piece(
                entry[TEXT].decode(),
                entry.get(SCORE, 0.0),
                PieceKind(entry.get(KIND, 1)),
            )
            for entry in entries
        ),
        is_bpe=trainer.get(MODEL_TYPE) == BPE,
        adds_prefix=bool(normalizer.get(ADD_PREFIX, True)),
        trims_spaces=bool(normalizer.get(TRIM_SPACES, True)),
        character_map=normalizer.get(CHARACTER_MAP, b""),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield a protobuf message's (field number, value) pairs. Models use only varints, floats and byte strings."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif wire_type == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("the model file is cut short")

"""Serialise byte-level BPE ranks directly to a SentencePiece model protobuf, without training.

SentencePiece merges the adjacent pair whose merged piece has the highest score, taking the leftmost on ties. Mapping
each byte to a character and using the negative rank as the score makes this equivalent to byte-level BPE, with each
piece's id equal to its rank.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Sequence
from pathlib import Path

# Map byte b to the character U+0100 + b so that no piece contains whitespace, a NUL or invalid UTF-8.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = codecs.charmap_build(_BYTE_TO_CHAR)

# Field numbers and enum values from the SentencePiece model schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE = 3
_TRAINER_UNKNOWN_ID = 40
_TYPE_BPE = 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Scores are float32, which represents integers exactly up to this limit.
MAX_RANKS = 2**24


def bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_CHAR)[0]


def chars_to_bytes(chars: str) -> bytes:
    return codecs.charmap_encode(chars, "strict", _CHAR_TO_BYTE)[0]


def read_ranks(path: str | Path) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order. Each line contains a Base64 token and its rank."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(
            f"The ranks in {path} must run from 0 without gaps or repeats."
        )
    return [token for _, token in ranked_tokens]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a BPE model with identity normalisation. The required ``<unk>`` piece comes last and is unused."""
    if len(tokens) > MAX_RANKS or not {bytes([byte]) for byte in range(256)} <= set(
        tokens
    ):
        raise ValueError(
            f"A vocabulary needs all 256 single bytes and at most {MAX_RANKS:,} tokens."
        )
    # Preserve the rank of an empty token with a placeholder that no input text maps to.
    pieces = [
        {
            _PIECE_TEXT: bytes_to_chars(token) or f"<empty {rank}>",
            _PIECE_SCORE: float(-rank),
        }
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: "<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
    trainer = {_TRAINER_MODEL_TYPE: _TYPE_BPE, _TRAINER_UNKNOWN_ID: len(tokens)}
    normalizer = {
        _NORMALIZER_NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_SPACES: 0,
        _ESCAPE_SPACES: 0,
    }
    settings = {_MODEL_TRAINER: trainer, _MODEL_NORMALIZER: normalizer}
    return b"".join(
        _encode_message({_MODEL_PIECE: piece}) for piece in pieces
    ) + _encode_message(settings)


def _encode_message(fields: dict[int, int | float | str | dict]) -> bytes:
    encoded = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            encoded += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = (
                value.encode() if isinstance(value, str) else _encode_message(value)
            )
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(encoded)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

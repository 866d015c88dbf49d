"""Column functions for byte-level BPE encoding and decoding, using a SentencePiece model built from merge ranks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tracegrade.llm.piece_model import (
    read_ranks,
    serialise_model,
    chars_to_bytes,
    bytes_to_chars,
)
from tracegrade.llm.words import Batches, lengths_to_offsets, slice_batches
from tracegrade.runtime.bounds import broadcast_checked

# Pre-tokenize into contractions, words, numbers, symbols and whitespace. Merges never cross these boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache limits: maximum number of entries and maximum length of a cached pre-token.
_REMEMBERED, _REMEMBERED_LENGTH = 400_000, 40
_DECODE_BATCH_ROWS = 256


class ByteBpe:
    """A tokenizer that loads and broadcasts a ``.tiktoken`` ranks file. It has no special tokens.

    All operations are row-wise, so duplicate rows, extra columns and empty DataFrames need no special handling.
    Texts of any length are encoded without truncation.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self._model = broadcast_checked(
            spark, serialise_model(read_ranks(ranks_path)), "the tokenizer"
        )
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array."""
        model, pattern = self._model, self._pattern

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_CachingEncoder(model.value, pattern).encode, batches)

        return encode(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or out-of-vocabulary id."""
        model = self._model

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = _token_bytes(model.value)
            for batch in batches:
                chunks = (
                    batch[start : start + _DECODE_BATCH_ROWS]
                    for start in range(0, len(batch), _DECODE_BATCH_ROWS)
                )
                yield pa.concat_arrays(
                    chain(
                        [vocab[:0]],
                        (_concat_token_bytes(chunk, vocab) for chunk in chunks),
                    )
                )

        return decode(ids)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode each row's ``text``, returning ``doc_id``, the token ``ids`` and the ``decoded`` bytes.

        Both steps run in one worker on 1 MB batches, using far less memory than chaining ``encode`` and ``decode``.
        """
        model, pattern = self._model, self._pattern

        def encode_and_decode(batches: Batches) -> Batches:
            encoder = _CachingEncoder(model.value, pattern)
            vocab = _token_bytes(model.value)
            for batch in slice_batches(batches):
                ids = encoder.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "decoded": _concat_token_bytes(ids, vocab),
                    }
                )

        texts_df = docs_df.select(
            col("doc_id").cast("long"), col("text").cast("string")
        )
        return texts_df.mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded binary"
        )


class _CachingEncoder(dict):
    """An encoder that caches packed token ids by pre-token and calls the model on a cache miss."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(map(self.__getitem__, self._split(text.as_py() or "")))
            for text in texts
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def __missing__(self, pretoken: str) -> bytes:
        chars = bytes_to_chars(pretoken.encode())
        # A pre-token in the vocabulary is a single token, even if no sequence of merges produces it.
        piece_id = self._processor.piece_to_id(chars)
        ids = (
            self._processor.encode(chars)
            if piece_id == self._processor.unk_id()
            else [piece_id]
        )
        packed = np.array(ids, np.int32).tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(pretoken) <= _REMEMBERED_LENGTH:
            self[pretoken] = packed
        return packed


def _token_bytes(model: bytes) -> pa.Array:
    """Build an id-to-bytes lookup array by converting each piece's characters back to bytes."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array(
        [b"" if piece.isascii() else chars_to_bytes(piece) for piece in pieces],
        pa.binary(),
    )


def _concat_token_bytes(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    pieces = pa.ListArray.from_arrays(
        offsets, vocab.take(pc.if_else(in_vocab, ids, None)), mask=id_lists.is_null()
    )
    return pc.binary_join(pieces, b"")

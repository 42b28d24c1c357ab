"""Byte-level BPE using a SentencePiece model built directly from a table of token ranks.

Byte-level BPE repeatedly merges the adjacent pair whose concatenation has the lowest rank, and
SentencePiece the pair with the highest score, both leftmost first. Each byte is therefore mapped to
one character, each token becomes a piece scored by its negated rank, and normalisation is disabled.
No training is involved. Decoding maps the pieces' characters back to bytes.
"""

import base64
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotledger.errors import InputError
from lotledger.llm.arrays import lengths_to_offsets, unpack
from lotledger.llm.columns import text_bytes, with_struct_fields
from lotledger.llm.workers import WordCache, apply_arrow_udf

# Standard byte-level pre-tokenisation: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the 256 characters starting at U+0100, none of which is special to SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN_PIECE = 2
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece model, with ranks as ids, and its pre-tokenisation pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build a model from tokens ranked consecutively from 0, including all single bytes."""
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in tokens] != list(range(len(tokens))):
            raise InputError("the ranks must count from 0 without gaps or ties")
        if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "the vocabulary must hold every single byte and no empty token"
            )
        return cls(_serialise_model(tokens), pattern)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(str.split, Path(path).read_text("ascii").splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)


def encode_texts(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``, without special tokens.

    Null or empty text yields no tokens. Invalid UTF-8 is treated as the replacement character.
    Document ids are not used, so duplicate rows get the same result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(broadcast_vocab.value).encode(texts)

    return docs.withColumn(
        "ids", apply_arrow_udf(docs.sparkSession, encode, "array<int>", text_bytes())
    )


def decode_ids(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may end in a partial character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    spark = encoded.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(broadcast_vocab.value).decode(ids)

    return encoded.withColumn(
        "decoded", apply_arrow_udf(spark, decode, "binary", F.col("ids"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids``, using one Python worker per task, not two."""
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _get_codec(broadcast_vocab.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result_type = "struct<ids: array<int>, decoded: binary>"
    return with_struct_fields(
        docs, apply_arrow_udf(spark, round_trip, result_type, text_bytes())
    )


class _Codec:
    def __init__(self, vocabulary: ByteBpe) -> None:
        self._processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._unknown = self._processor.unk_id()
        self._pattern = regex.compile(vocabulary.pattern)
        self._known = WordCache(self._encode_pre_tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens = map(self._pattern.findall, texts.cast(pa.string()).to_pylist())
        packed = self._known(pa.array(pre_tokens, pa.list_(pa.string())))
        ids = unpack(packed, np.int32)
        offsets = lengths_to_offsets(pc.binary_length(packed)) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0)).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes, with null for the unknown piece."""
        pieces = self._processor.id_to_piece(list(range(self._unknown)))
        return pa.array(
            [
                *(piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces),
                None,
            ]
        )

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> Iterator[bytes]:
        merged_ids = self._processor.encode(
            list(map(_bytes_to_chars, pre_tokens)), num_threads=1
        )
        # A pre-token found in the vocabulary encodes as one token, even if no merges produce it.
        exact_match_ids = pc.index_in(
            pa.array(pre_tokens, pa.binary()), self._tokens
        ).to_pylist()
        for ids, exact_match_id in zip(merged_ids, exact_match_ids):
            yield array(
                "i", ids if exact_match_id is None else [exact_match_id]
            ).tobytes()


@lru_cache(maxsize=1)
def _get_codec(vocabulary: ByteBpe) -> _Codec:
    """Return the codec for a vocabulary, cached on each worker across tasks."""
    return _Codec(vocabulary)


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialise_model(tokens: list[bytes]) -> bytes:
    pieces = [
        _encode_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_field(_PIECE_SCORE, float(-rank))
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. Append it last so that ids stay equal to ranks.
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>")
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normaliser_spec = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(n, 0) for n in disabled_flags
    )
    return (
        b"".join(_encode_field(_PIECES, piece) for piece in pieces)
        + _encode_field(_TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER_SPEC, normaliser_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field. The lowest three bits of its tag hold the wire type."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

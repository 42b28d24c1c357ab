"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from lotledger.errors import InputError
from lotledger.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from lotledger.llm.queries import BYTE_BPE_RANKS, token_round_trip, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    read_stored_rows,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = map(
        str.split, Path(tokenizer_path(BYTE_BPE_RANKS)).read_text().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    # Synthetic random text to exercise the split pattern.
    rng = random.Random(0)
    alphabet = "aeitn'sS  \t\n\r\x00\x1c\x1f\x85\xa0\u2003\u200b1²٣.<>é日本😀\u0301▁"
    random_rows = [(i, "".join(rng.choices(alphabet, k=200))) for i in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        *random_rows,
        (300, "a" * 20_001),
        (301, "<unk> <s>" + " " * 999),
    ]
    vocabulary = ByteBpe.read(tokenizer_path(BYTE_BPE_RANKS))
    reference = build_encoding(ranks)
    encoded_df = encode_texts(
        create_corpus(spark, rows, ["ids", "decoded"]), vocabulary
    )
    actual = decode_ids(encoded_df, vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_token_unreachable_by_merges_matches_whole_pre_token(spark):
    ranks = {**SINGLE_BYTE_RANKS, b"abc": 256, b"zz": 257}
    actual = encode_texts(
        create_corpus(spark, [(1, "abc abc zzz")]), ByteBpe.from_ranks(ranks)
    ).first()
    assert actual.ids == build_encoding(ranks).encode_ordinary(actual.text)
    assert actual.ids == [256, 32, 97, 98, 99, 32, 257, 122]


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 195], [], None, [256], [-1], [104, None], [99_999]]
    encoded_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    actual = decode_ids(encoded_df, ByteBpe.from_ranks(SINGLE_BYTE_RANKS)).collect()
    assert [row.decoded for row in actual] == [
        b"h\xc3",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    vocabulary = ByteBpe.from_ranks(SINGLE_BYTE_RANKS)
    assert (
        decode_ids(
            encode_texts(create_corpus(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize("unusable", [{b"a": 0}, {**SINGLE_BYTE_RANKS, b"ab": 300}])
def test_rejects_invalid_vocabulary(unusable):
    with pytest.raises(InputError):
        ByteBpe.from_ranks(unusable)


def test_token_round_trip_matches_tiktoken_on_stored_documents(spark, data, ranks):
    reference = build_encoding(ranks)
    expected = Counter()
    for doc_id, text in read_stored_rows(data):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert to_multiset(token_round_trip(spark, data)) == expected

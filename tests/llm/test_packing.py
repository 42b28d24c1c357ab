"""Tests for sequence packing, checked against token ids taken directly from the tokenizer."""

import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lotledger.errors import InputError
from lotledger.llm.packing import pack_documents
from lotledger.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    generate_text,
    read_stored_rows,
)


def expected_chunks(rows, tokenizer_name: str, max_length: int) -> list[tuple]:
    """Greedily split each document's token ids into power-of-two chunks of at most max_length."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start, length = 0, max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            packed = struct.pack(f"<{length}I", *ids[start : start + length])
            chunks.append((doc_id, start, length, packed, len(ids)))
            start += length
    return chunks


@pytest.mark.parametrize(
    ("name", "longest"), [(PACKING_TOKENIZER, 2048), ("byte_bpe_50k.json", 64)]
)
def test_packs_each_token_into_exactly_one_sequence(spark, name, longest):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a " * 2047),
        *((10 + i, generate_text(i, 13 * i)) for i in range(30)),
    ]
    docs = create_corpus(spark, rows, ["ids", "length", "sequence_id"])
    packed = (
        pack_documents(docs, tokenizer_path(name), 1, longest)
        .orderBy("sequence_id")
        .collect()
    )
    actual = Counter(
        (r.doc_id, r.start, r.length, bytes(r.ids), r.doc_tokens) for r in packed
    )
    assert actual == Counter(expected_chunks(rows, name, longest))
    assert [(row.sequence_id, row.offset) for row in packed] == [
        (n, 0) for n in range(len(packed))
    ]
    lengths = [row.length for row in packed]
    assert lengths == sorted(lengths, reverse=True)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_corpus(spark, []), tokenizer_path(PACKING_TOKENIZER), 1
        ).collect()
        == []
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(InputError):
        pack_documents(
            create_corpus(spark, []),
            tokenizer_path(PACKING_TOKENIZER),
            1,
            max_length=1000,
        )


def test_packed_pieces_query_matches_reference(spark, small_data):
    expected = Counter(
        (doc_id, start, length, zlib.crc32(ids), n_tokens)
        for doc_id, start, length, ids, n_tokens in expected_chunks(
            read_stored_rows(small_data), PACKING_TOKENIZER, 2048
        )
    )
    assert (
        to_multiset(packed_pieces(spark, small_data).drop("sequence_id", "offset"))
        == expected
    )

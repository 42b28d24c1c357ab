"""Tests for distributed fingerprint counting against known corpus-wide counts."""

from collections import Counter

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import update_hashes
from lotledger.llm.census import Fingerprints, find_shared_fingerprints
from tests.llm.corpora import to_multiset, create_corpus


def test_counts_across_blocks_with_millions_of_fingerprints_in_one_document(spark):
    # Each text lists half-open ranges: "3:5" yields the fingerprints of the integers 3 and 4.
    rows = [
        (1, "0:4300000"),
        (2, "5:7 6:7 4299999:4300002"),
        (3, "6:7"),
        (4, ""),
        (5, "-2:0 -2:0"),
    ]

    def compute_fingerprints(texts):
        ranges = [
            [map(int, word.split(b":")) for word in t.split()]
            for t in texts.to_pylist()
        ]
        numbers = [
            np.concatenate([np.arange(0), *(np.arange(*r) for r in rs)])
            for rs in ranges
        ]
        hashes = update_hashes(
            update_hashes(np.concatenate(numbers).astype(np.uint64), 1), 1
        )
        return Fingerprints(
            hashes, np.array([len(doc_numbers) for doc_numbers in numbers])
        )

    def build_report(doc_index, shared):
        return pa.table(
            {
                "doc_id": doc_index.keys.field("doc_id").take(shared.rows),
                "size": doc_index.n_distinct[shared.rows],
                "place": shared.places - doc_index.offsets[shared.rows],
                "documents": shared.documents,
                "occurrences": shared.occurrences,
                "home": shared.homes,
            }
        )

    schema = "doc_id long, size long, place long, documents long, occurrences long, home long"
    actual = to_multiset(
        find_shared_fingerprints(
            create_corpus(spark, rows),
            compute_fingerprints,
            build_report,
            schema,
            block_bytes=12,
        )
    )
    assert sorted(row[:5] for row in actual.elements()) == [
        (1, 4_300_000, 5, 2, 2),
        (1, 4_300_000, 6, 3, 4),
        (1, 4_300_000, 4_299_999, 2, 2),
        (2, 5, 0, 2, 2),
        (2, 5, 1, 3, 4),
        (2, 5, 2, 3, 4),
        (2, 5, 3, 2, 2),
        (3, 1, 0, 3, 4),
    ]
    assert sorted(Counter(row[5] for row in actual).values()) == [2, 2, 4]

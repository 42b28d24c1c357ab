"""Tests for passage deduplication, checked against a brute-force index of all sliding windows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lotledger.errors import InputError
from lotledger.llm.bwt import NO_SYMBOL, CollectionTransform
from lotledger.llm.passage_dedup import (
    PassageSettings,
    remove_repeated_passages,
    mark_repeated_passages,
)
from lotledger.llm.queries import repeated_passages
from tests.llm.brute_force import expected_passage_removals
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    apply_random_edits,
    generate_text,
    read_stored_rows,
)

PASSAGE = "".join(chr(ord("A") + i % 26) + str(i % 7) for i in range(25))
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"<{PASSAGE}>"),
    (2, f"[{PASSAGE}]"),
    (3, f"({PASSAGE[:49]})"),
    (4, PASSAGE + PASSAGE),
    (5, PASSAGE[:25]),
    (6, PASSAGE[25:]),
    (7, "la " * 500),
    (8, "a" * 700),
    (9, "b" + "a" * 50 + "b" + "a" * 49),
    (10, generate_text(9005, 2_000)),
    (11, f"ä{generate_text(11, 20)}ä"),
    (12, f"Ĥ{generate_text(11, 20)}é"),
    *(
        (100 + i, apply_random_edits(generate_text(100, 150), i, i % 6))
        for i in range(40)
    ),
    *(
        (
            200 + i,
            f"{generate_text(200 + i, 9)} {generate_text(5, 12)} {generate_text(300 + i, 9)}",
        )
        for i in range(40)
    ),
]


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=9).map(str.encode), min_size=1, max_size=8))
def test_bwt_matches_naive_suffix_sort(strings):
    transform = CollectionTransform.of_empty_strings(len(strings))
    for position in reversed(range(9)):
        column = [
            text[position] if position < len(text) else NO_SYMBOL for text in strings
        ]
        transform.prepend(np.array(column, np.uint8))
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    texts = [suffix for suffix, _, _ in suffixes]
    symbols = [strings[n][i - 1] if i else NO_SYMBOL for _, n, i in suffixes]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert (transform.symbols.tolist(), transform.common.tolist()) == (
        symbols,
        lcp_lengths,
    )
    suffix_ranks = transform.suffix_rows(10)
    assert [suffix_ranks[n, i] for _, n, i in suffixes] == list(range(len(suffixes)))


@pytest.mark.parametrize(
    "settings",
    [
        PassageSettings(),
        PassageSettings(
            rounds_per_pass=40, pieces_per_collection=50, crowd=8, block_bytes=5_000
        ),
        PassageSettings(min_bytes=17, rounds_per_pass=500),
    ],
)
def test_marked_passages_match_reference(spark, settings):
    marked = mark_repeated_passages(
        create_corpus(spark, ROWS, ["kept", "removed"]), settings
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in marked
    )
    expected = expected_passage_removals(ROWS, settings.min_bytes)
    assert actual == Counter(
        (doc_id, removed_spans, b"".join(kept_parts))
        for doc_id, removed_spans, kept_parts in expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_removal_yields_valid_utf8_and_preserves_columns(spark):
    docs = create_corpus(spark, ROWS, CONFLICTING_COLUMN_NAMES)
    deduped_df = remove_repeated_passages(docs, PassageSettings(crowd=20))
    expected = Counter(
        (
            doc_id,
            text and "".join(part.decode(errors="ignore") for part in kept_parts),
            "own",
        )
        for (doc_id, text), (_, _, kept_parts) in zip(
            ROWS, expected_passage_removals(ROWS)
        )
    )
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text", "_spans") == expected
    assert expected[12, "", "own"] == expected[2, "[]", "own"] == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short")]])
def test_texts_shorter_than_window_are_unchanged(spark, rows):
    assert to_multiset(remove_repeated_passages(create_corpus(spark, rows))) == Counter(
        rows
    )


def test_rejects_window_larger_than_chunk():
    with pytest.raises(InputError):
        PassageSettings(min_bytes=200)


def test_repeated_passages_query_matches_reference(spark, data):
    rows = read_stored_rows(data)
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            hashlib.sha256(b"".join(kept_parts)).hexdigest(),
        )
        for (_, text), (doc_id, removed_spans, kept_parts) in zip(
            rows, expected_passage_removals(rows)
        )
    )
    assert to_multiset(repeated_passages(spark, data)) == expected

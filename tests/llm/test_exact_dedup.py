"""Tests for exact deduplication, checked against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from lotledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from lotledger.llm.queries import exact_copies, read_corpus_table
from tests.llm.brute_force import doc_id_sort_key, collapse_whitespace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    generate_text,
    read_stored_rows,
)
from tests.support import get_physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a \t\r\n\x0b\x0cb"),
    (3, "a\nb"),
    (4, "a b "),
    (5, "a\u00a0b"),
    (6, "A b"),
    (7, generate_text(7, 100) + "x"),
    (8, generate_text(7, 100) + "y"),
    (9, generate_text(9005, 40_000)),
    (10, "c  d"),
    (10, "c d"),
    *((100 + i, "the same") for i in range(200)),
]


def expected_duplicate_flags(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        groups[hashlib.sha256(collapse_whitespace(text).encode()).hexdigest()].append(
            doc_id
        )
    return Counter(
        (doc_id, ids[0], len(ids), index == 0, digest)
        for digest, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


@pytest.mark.usefixtures("any_size")
def test_adds_duplicate_flags_to_every_row(spark):
    marked_df = mark_exact_duplicates(
        create_corpus(spark, ROWS, [*CONFLICTING_COLUMN_NAMES, "kept", "KEEP_ID"])
    )
    expected = Counter(flags[:4] for flags in expected_duplicate_flags(ROWS).elements())
    assert to_multiset(marked_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_corpus(spark, ROWS, [*CONFLICTING_COLUMN_NAMES, "kept"])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "kept") == Counter(
        (flags[0], "own") for flags in expected_duplicate_flags(ROWS) if flags[3]
    )


@pytest.mark.usefixtures("as_if_large")
def test_dedup_shuffles_text_column_once(spark, small_data):
    plan = get_physical_plan(
        drop_exact_duplicates(read_corpus_table(spark, small_data))
    )
    assert len(re.findall(r"\) Exchange\nInput .* text#", plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_corpus(spark, [])).collect() == []


def test_exact_copies_query_matches_reference(spark, data):
    result_df = exact_copies(spark, data)
    assert to_multiset(result_df) == expected_duplicate_flags(read_stored_rows(data))
    assert "Python" not in get_physical_plan(result_df)

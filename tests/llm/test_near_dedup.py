"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from lotledger.errors import InputError
from lotledger.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from lotledger.llm.queries import similar_documents
from tests.llm.brute_force import expected_similarity_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    apply_random_edits,
    generate_text,
    read_stored_rows,
)

NUMBERS = [str(number) for number in range(400)]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "Two  WORDS"),
    (2, " two\nwords "),
    (3, "É"),
    (4, "é"),
    # Threshold boundary: 17 of 20 shared four-word shingles is exactly 0.85; 16 of 19 is just below.
    (5, " ".join(f"a{n}" for n in range(23))),
    (6, " ".join(f"a{n}" for n in range(20))),
    (7, " ".join(f"b{n}" for n in range(22))),
    (8, " ".join(f"b{n}" for n in range(19))),
    (9, apply_random_edits(generate_text(9005, 40_000), 9, 300)),
    *(
        (100 + i, apply_random_edits(generate_text(100, 120), i, i % 12))
        for i in range(150)
    ),
    # A transitive chain in which only adjacent documents are similar.
    *((500 - i, " ".join(NUMBERS[6 * i : 6 * i + 100])) for i in range(30)),
]


def test_groups_match_reference(spark):
    actual = to_multiset(
        find_near_duplicate_groups(
            create_corpus(spark, ROWS), 4, 0.85, block_bytes=20_000
        )
    )
    assert actual == Counter(expected_similarity_groups(ROWS, 4, "0.85"))
    assert actual[6, 17, 5] == actual[8, 16, 8] == actual[500, 97, 471] == 1


def test_finds_edges_between_non_centre_documents(spark):
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.sample(NUMBERS[:24], rng.randint(5, 12)))) for i in range(400)
    ]
    expected = expected_similarity_groups(rows, 1, "0.62")
    assert 50 < len({component for _, _, component in expected}) < 350
    assert to_multiset(
        find_near_duplicate_groups(create_corpus(spark, rows), 1, 0.62)
    ) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_dedup_keeps_one_document_per_group(spark):
    rows = ROWS[:-30]
    docs = create_corpus(spark, rows, [*CONFLICTING_COLUMN_NAMES, "component_id"])
    deduped_df = drop_near_duplicates(docs)
    groups = expected_similarity_groups(rows, 5, "0.8")
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, root in groups if doc_id == root
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_null_and_blank_texts_are_not_grouped(spark, rows):
    groups_df = find_near_duplicate_groups(create_corpus(spark, rows))
    assert to_multiset(groups_df) == Counter((doc_id, 0, doc_id) for doc_id, _ in rows)


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(InputError):
        find_near_duplicate_groups(create_corpus(spark, []), similarity=0)


def test_similar_documents_query_matches_reference(spark, small_data):
    expected = expected_similarity_groups(read_stored_rows(small_data), 4, "0.85")
    assert to_multiset(similar_documents(spark, small_data)) == Counter(expected)

"""Brute-force reference implementations of the cross-document operators."""

import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import Document


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def collapse_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_passage_removals(
    rows: Sequence[Document], window: int = 50
) -> list[tuple]:
    """Return the id, removed byte ranges and retained segments of each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, float] = {}
    for doc_id, text in sorted(encoded_docs, key=lambda row: doc_id_sort_key(row[0])):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(
                text[start : start + window], doc_id_sort_key(doc_id)
            )
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if min_id_by_window[text[start : start + window]] < doc_id_sort_key(doc_id):
                duplicate_mask[start : start + window] = [True] * window
        removed_ranges = []
        retained_segments = []
        start = 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            if is_duplicate:
                removed_ranges.append((start, end))
            else:
                retained_segments.append(text[start:end])
            start = end
        results.append((doc_id, tuple(removed_ranges), retained_segments))
    return results


def expected_similarity_groups(
    rows: Sequence[Document], words: int, threshold: str
) -> list[tuple]:
    """Return each document's id, its shingle count and the smallest id in its similarity group."""

    def get_shingles(text: str | None) -> set[tuple]:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - words, 0) + bool(tokens))
        return {tuple(tokens[start : start + words]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (a_id, a), (b_id, b) in combinations(candidates, 2):
        overlap = len(a & b)
        if overlap and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap):
            low, high = sorted((group_ids[a_id], group_ids[b_id]))
            if low < high:
                group_ids = {
                    doc_id: low if root == high else root
                    for doc_id, root in group_ids.items()
                }
    return [
        (doc_id, len(shingles), group_ids[doc_id]) for doc_id, shingles in shingle_sets
    ]

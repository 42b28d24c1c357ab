"""Tests for licence scanning (checked against a brute-force search) and SPDX expression evaluation."""

import re
from collections import Counter

import pytest

from lotledger.llm.licence_expressions import evaluate_expression
from lotledger.llm.licences import BASE_PHRASES, scan_licences
from lotledger.llm.queries import licence_findings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    read_stored_rows,
)

# Synthetic licence notices, mapped to their expected labels and score.
NOTICES = {
    "nothing to see, occ by or cc bye": ([], 0.0),
    "CC-BY cc_by\nCC  BY": (["cc-by"], 0.2),
    "écc by, cc\u00a0by": ([], 0.0),
    "Under CC BY-NC 4.0": (["cc-by", "cc-by-nc"], 0.9),
    "GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
    "MIT License. All Rights\tReserved": (["mit", "reserved"], 1.0),
    "ü /* SPDX-License-Identifier: GPL-2.0+ OR MIT */": (["gpl-2.0+", "mit"], 0.1),
    "SPDX-License-Identifier: MIT\nAND the rest": (["mit"], 0.1),
    "SPDX-License-Identifier: (MIT": (["malformed-spdx"], 0.8),
    "an SPDX license identifier names one": ([], 0.0),
}


def expected_base_findings(doc_id, text) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, ",".join(labels)


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("mit", 0.1),
        ("mitre-1.0", 0.8),
        ("mit and gpl-3.0", 0.6),
        ("cc0-1.0 or mit and agpl-3.0", 0.0),
        ("(cc0-1.0 or mit) and agpl-3.0", 0.7),
        ("mit and gpl-2.0 with classpath-exception-2.0", 0.45),
        ("mpl-2.0) or mit", 0.4),
        ("mpl-2.0. or so", 0.4),
        pytest.param("(" * 5_000 + "isc" + ")" * 5_000, 0.1, id="deeply nested"),
    ],
)
def test_expressions_follow_operator_precedence(expression, restriction):
    assert evaluate_expression(expression).restriction == pytest.approx(restriction)


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "or a",
        "a and",
        "(a",
        "(a or b) with c",
        "a with (b)",
        "a with b with c",
    ],
)
def test_malformed_expressions_return_none(expression):
    assert evaluate_expression(expression) is None


def test_scan_returns_expected_matches_labels_and_scores(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(NOTICES)]
    findings = scan_licences(
        create_corpus(spark, rows, [*CONFLICTING_COLUMN_NAMES, "score"])
    ).collect()
    base_findings = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_base,
            r.first_word,
            r.last_word,
            ",".join(r.base_labels),
        )
        for r in findings
    )
    assert base_findings == Counter(expected_base_findings(*row) for row in rows)
    for row in findings:
        assert (row.labels, row.score) == NOTICES.get(row.text, ([], 0.0))
        assert row["_record"] == "own"


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_corpus(spark, [])).collect() == []


def test_licence_findings_query_matches_reference(spark, data):
    actual = to_multiset(licence_findings(spark, data).drop("labels", "score"))
    assert actual == Counter(
        expected_base_findings(*row) for row in read_stored_rows(data)
    )

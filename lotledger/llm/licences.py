"""Detect licence mentions in text, with their positions and a reuse restriction score.

One Aho-Corasick automaton finds all notice phrases and SPDX tags in a single pass over a text's
words, and the expression after each tag is then evaluated. No shuffle is required.
"""

import string
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from lotledger.llm.columns import text_bytes, with_struct_fields
from lotledger.llm.licence_expressions import (
    UNKNOWN_RESTRICTION,
    LicenceTerms,
    evaluate_expression,
    restriction_of,
)
from lotledger.llm.workers import apply_arrow_udf

# Phrases whose match counts and positions are reported, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Names and boilerplate of common licences, mapped to their labels.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "proprietary and confidential": "proprietary",
    "into the public domain": "public-domain",
}
MALFORMED_TAG = LicenceTerms(frozenset({"malformed-spdx"}), UNKNOWN_RESTRICTION)

_SPDX_TAG = "spdx-license-identifier:"
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


def scan_licences(
    docs: DataFrame,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    notice_phrases: Mapping[str, str] = NOTICE_PHRASES,
) -> DataFrame:
    """Scan each text for licences and add the results as columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.

    - ``n_words``: the number of words.
    - ``n_base``, ``first_word``, ``last_word``: the number of base phrase matches, and the
      zero-based word positions at which the first and last start.
    - ``base_labels``: the labels of those phrases, as a sorted array.
    - ``labels``: the same, plus the notice labels and the licences in SPDX expressions.
    - ``score``: the highest restriction score, from 0 to 1. An expression is scored by its most
      permissive option, and a match contained in a longer match is not scored.

    A text with no matches, including a null or empty one, has null positions, no labels and score
    0. Ids are not used, so duplicate rows get the same result.
    """
    scanner = _LicenceScanner(base_phrases, notice_phrases)
    result_type = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    return with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, scanner, result_type, text_bytes())
    )


def _normalise_words(text: bytes) -> tuple[str, int]:
    """Return the space-delimited, space-padded words (one character per byte) and their count."""
    words = text.translate(_WORD_TRANSLATION_TABLE).split()
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


class _LicenceScanner:
    def __init__(
        self, base_phrases: Mapping[str, str], notice_phrases: Mapping[str, str]
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {
            **notice_phrases,
            **base_phrases,
            _SPDX_TAG: None,
        }.items():
            normalised, length = _normalise_words(phrase.encode())
            self._automaton.add_word(
                normalised, (length, label, phrase in base_phrases)
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    def _scan(self, text: bytes) -> dict:
        normalised, n_words = _normalise_words(text)
        tag_positions = []
        notices = []
        base_positions = []
        base_labels = set()
        prev_end = end_word = 0
        for end, (length, label, is_base) in self._automaton.iter(normalised):
            end_word += normalised.count(" ", prev_end, end)
            prev_end, start_word = end, end_word - length
            if label is None:
                tag_positions.append(start_word)
                continue
            notices.append((start_word, end_word, label))
            if is_base:
                base_positions.append(start_word)
                base_labels.add(label)
        spdx_terms = _parse_spdx_tags(text, tag_positions) if tag_positions else []
        labels = {label for _, _, label in notices}.union(
            *(terms.licences for terms in spdx_terms)
        )
        scores = [
            *map(restriction_of, _get_outermost_labels(notices)),
            *(t.restriction for t in spdx_terms),
        ]
        return {
            "n_words": n_words,
            "n_base": len(base_positions),
            "first_word": min(base_positions, default=None),
            "last_word": max(base_positions, default=None),
            "base_labels": sorted(base_labels),
            "labels": sorted(labels),
            "score": max(scores, default=0.0),
        }


def _get_outermost_labels(notices: list[tuple[int, int, str]]) -> Iterable[str]:
    """Yield the labels of notices that are not contained in another notice."""
    max_end = 0
    for _, end, label in sorted(notices, key=lambda notice: (notice[0], -notice[1])):
        if end > max_end:
            max_end = end
            yield label


def _parse_spdx_tags(text: bytes, tag_positions: list[int]) -> list[LicenceTerms]:
    """Parse the SPDX tags at the given word positions, skipping any without exact punctuation."""
    in_word = np.frombuffer(
        b" " + text.translate(_WORD_TRANSLATION_TABLE), np.uint8
    ) != ord(" ")
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    lower_text = text.lower().decode("latin-1")
    return [
        evaluate_expression(lower_text, start + len(_SPDX_TAG)) or MALFORMED_TAG
        for start in word_starts[tag_positions].tolist()
        if lower_text.startswith(_SPDX_TAG, start)
    ]

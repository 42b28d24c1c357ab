"""Tests for quality rules, checking counts against a Python reference and verdicts against labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    apply_quality_rules,
    profile_texts,
)
from lotledger.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    generate_text,
    read_stored_rows,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_sentences(seed: int, n_words: int, stopwords=("el", "el", "do")) -> str:
    """Generate text in a synthetic language where every third word is one of two stopwords."""
    words = generate_text(seed, n_words).split()
    words[::3] = [stopwords[index % 3] for index in range(len(words[::3]))]
    return " ".join(words)


def test_base_counts_match_reference(spark):
    ngram = generate_text(1, 8)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\n\n \n \na\na \na\r\n#*$%&|<>&&"),
        (2, "x " * 8),
        (3, "x " * 9),
        (4, f"{ngram} {generate_text(2, 37)}\n{ngram}"),
        (5, f"{ngram} {generate_text(2, 38)}\n{ngram}"),
        (6, generate_text(6, 19)),
        (7, generate_text(7, 20)),
    ]
    docs = create_corpus(spark, rows, [*CONFLICTING_COLUMN_NAMES, "n_words", "kept"])
    assessed_df = apply_quality_rules(profile_texts(docs, {}), [])
    expected = [expected_base_counts(*row) for row in rows]
    assert to_multiset(assessed_df, *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(*map(F.lit, p)) for p in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_outlier_texts_regardless_of_length(spark):
    # The low-quality texts are synthetic.
    low_quality_texts = [
        generate_sentences(1, 200).upper(),
        generate_sentences(2, 200).replace(" ", " | "),
        generate_text(3, 200),
    ]
    rows = [
        *enumerate(low_quality_texts),
        (3, generate_text(4, 30)),
        *((10 + i, generate_sentences(i, 200)) for i in range(60)),
    ]
    docs = create_corpus(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") < 60, "xx")
    )
    assert {row.doc_id for row in assess_quality(docs).collect() if not row.kept} == {
        0,
        1,
        2,
        3,
    }


def test_stopword_check_applies_from_minimum_word_count(spark):
    # Synthetic examples: a text with consecutively repeated words, and a plain word list.
    low_quality_texts = [
        " ".join(word for word in generate_text(1, 8).split() for _ in range(8)),
        generate_text(2, 79),
    ]
    rows = [
        *enumerate(low_quality_texts),
        *((size, generate_sentences(size, size)) for size in range(19, 99)),
    ]
    assessed_rows = assess_quality(create_corpus(spark, rows, ["lang"])).collect()
    assert {row.doc_id for row in assessed_rows if not row.kept} == {0, 1, 19}
    assert {row.doc_id for row in assessed_rows if row.base_failed} == {19}
    assert {row.doc_id for row in assessed_rows if row.word_distance is None} == {19}


def test_rare_language_is_scored_against_its_own_stopwords(spark, any_size):
    # The languages and low-quality texts are synthetic. "yy" is under 0.1% of the corpus.
    yy_stopwords = ("ug", "ug", "ix")
    zz_stopwords = ("om", "om", "ay")
    rows = [
        *((i, "yy", generate_sentences(i, 200, yy_stopwords)) for i in range(20)),
        (20, "yy", generate_text(20, 200)),
        (21, "yy", generate_sentences(21, 200)),
        (22, "zz", generate_sentences(22, 200, zz_stopwords)),
        (23, "zz", generate_sentences(23, 200, zz_stopwords).upper()),
        (24, None, generate_sentences(24, 200)),
        (25, None, generate_text(25, 200)),
        *((30 + i, "xx", generate_sentences(30 + i, 200)) for i in range(30)),
    ]
    filler_df = spark.range(100, 25_000).select("id", F.lit("xx"), F.lit("el do"))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").union(
        filler_df
    )
    assessed_rows = assess_quality(docs).collect()
    assert Counter((row.doc_id,) for row in assessed_rows) == to_multiset(
        docs, "doc_id"
    )
    rows_by_id = {row.doc_id: row for row in assessed_rows if row.doc_id < 100}
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        20,
        23,
        25,
    }
    assert all(
        rows_by_id[i].reference_lang == "yy" and rows_by_id[i].word_distance < 0.22
        for i in range(20)
    )
    assert rows_by_id[21].reference_lang == "xx"
    assert (
        rows_by_id[22].word_distance is None
        and rows_by_id[22].class_distance is not None
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_corpus(spark, [], ["lang"])).collect() == []


def test_quality_verdicts_query_matches_reference_and_labels(spark, data):
    rows = quality_verdicts(spark, data).collect()
    actual = Counter(tuple(row[name] for name in BASE_COLUMNS) for row in rows)
    assert actual == Counter(
        expected_base_counts(*row) for row in read_stored_rows(data)
    )
    labels = dict(read_stored_rows(data, "labels", ["doc_id", "quality"]))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]

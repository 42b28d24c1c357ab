"""Tests for toxicity scoring on held-out documents. The insults and labels are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from lotledger.llm.queries import toxicity_scores
from lotledger.llm.toxicity import TrainingSample, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    generate_text,
    read_stored_rows,
)

INSULTS = ("grobnik", "Snarf", "blörgish", "blörged")


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 90).split()
    words[5::30] = [f"{INSULTS[(seed + n) % len(INSULTS)]}!" for n in range(3)]
    return " ".join(words)


def create_label_table(spark, labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


TRAINING_ROWS = [
    (i, generate_toxic_text(i) if i < 40 else generate_text(i, 90)) for i in range(200)
]
LABELS = [(i, int(i < 40)) for i in range(200)]


def test_drops_unlabelled_toxic_documents_and_keeps_non_toxic(spark):
    duplicates = [(1000 + i, generate_toxic_text(0)) for i in range(100)]
    non_toxic_rows = [
        *EDGE_CASE_ROWS,
        (300, generate_text(0, 90)),
        *((400 + i, generate_text(400 + i, 500)) for i in range(20)),
    ]
    toxic_rows = [
        (500, generate_toxic_text(500)),
        (None, generate_toxic_text(501).upper()),
        (502, f"{generate_text(502, 300)} {generate_toxic_text(503)}"),
    ]
    edge_case_labels = [(None, 1), (9004, None), (9005, 0), (1, 1), (7777, 1)]
    labels = [*LABELS, *((i, 1) for i, _ in duplicates), *edge_case_labels]
    docs = create_corpus(
        spark,
        TRAINING_ROWS + duplicates + non_toxic_rows + toxic_rows,
        [*CONFLICTING_COLUMN_NAMES, "toxic", "score"],
    )
    filtered_df = drop_toxic(
        docs, create_label_table(spark, labels), sample=TrainingSample(120, 100_000)
    )
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        TRAINING_ROWS[40:] + non_toxic_rows
    )


@pytest.mark.parametrize("labels", [[], [(9004, 0), (9001, 0)]])
def test_scores_are_below_threshold_without_toxic_examples(spark, labels):
    scores = score_toxicity(
        create_corpus(spark, EDGE_CASE_ROWS), create_label_table(spark, labels)
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scores
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_toxicity(
            create_corpus(spark, []), create_label_table(spark, LABELS)
        ).collect()
        == []
    )


def test_toxicity_scores_query_classifies_held_out_documents(spark, data):
    rows = toxicity_scores(spark, data).collect()
    labels = dict(read_stored_rows(data, "labels", ["doc_id", "toxic"]))
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    confusion_matrix = Counter(held_out)
    assert len(rows) == len(read_stored_rows(data))
    assert (
        confusion_matrix[0, 1] == 0 and confusion_matrix[1, 1] > confusion_matrix[1, 0]
    )

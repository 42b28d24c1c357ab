"""Stage-by-stage tests for the corpus pipeline, using synthetic documents and labels."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotledger.llm.queries import PACKING_TOKENIZER
from lotledger.sources.scratch import materialise
from tests.llm.brute_force import (
    expected_passage_removals,
    expected_similarity_groups,
    collapse_whitespace,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import expected_chunks
from tests.llm.test_toxicity import (
    LABELS,
    TRAINING_ROWS,
    create_label_table,
    generate_toxic_text,
)

INJECTED_ROWS = [
    (300, generate_text(300, 400)),
    (301, generate_text(300, 400).replace(" ", "\n ")),
    (302, apply_random_edits(generate_text(300, 400), 0, 3)),
    (303, f"{generate_text(303, 200)}\n{generate_text(300, 60)}"),
    (304, generate_toxic_text(304)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = create_corpus(
        spark,
        TRAINING_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS,
        [*CONFLICTING_COLUMN_NAMES, "kept", "score", "ids"],
    )
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    docs.withColumns(extra_columns).write.parquet(f"{path}/documents.parquet")
    create_label_table(spark, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    inputs = []

    def capture_inputs(stage):
        def run_stage(spark, docs, sf_dir):
            inputs.append((docs.columns, docs.collect()))
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, folder)
    assert all(columns == inputs[0][0] for columns, _ in inputs)
    raw, non_toxic, exact_deduped, near_deduped, passage_deduped = (
        [(r.doc_id, r.text) for r in rows] for _, rows in inputs
    )

    assert Counter(raw) - Counter(non_toxic) == Counter(
        [*TRAINING_ROWS[:40], INJECTED_ROWS[-1]]
    )
    assert sorted(collapse_whitespace(text) for _, text in exact_deduped) == sorted(
        {collapse_whitespace(t) for _, t in non_toxic}
    )
    groups = expected_similarity_groups(exact_deduped, 5, "0.8")
    representatives = [
        row for row, (doc_id, _, root) in zip(exact_deduped, groups) if doc_id == root
    ]
    assert Counter(near_deduped) == Counter(representatives)
    assert Counter(passage_deduped) == Counter(
        (doc_id, text and "".join(part.decode(errors="ignore") for part in kept_parts))
        for (doc_id, text), (_, _, kept_parts) in zip(
            near_deduped, expected_passage_removals(near_deduped)
        )
    )
    remaining_injected = sorted(
        row for row in passage_deduped if row[0] in dict(INJECTED_ROWS)
    )
    assert remaining_injected == [
        INJECTED_ROWS[0],
        (303, f"{generate_text(303, 200)}\n"),
    ]
    assert all(
        row.n_chars == len(row.text) for row in inputs[-1][1] if row.text is not None
    )
    sequences = to_multiset(packed_df, "doc_id", "start", "length", "ids", "doc_tokens")
    assert sequences == Counter(
        expected_chunks(passage_deduped, PACKING_TOKENIZER, 2048)
    )


def test_all_stages_handle_empty_input(spark, folder):
    docs = create_corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder))
    assert docs.collect() == []

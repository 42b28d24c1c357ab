"""Tests for data skew caused by one heavily duplicated row. All texts and labels are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from lotledger.llm.near_dedup import drop_near_duplicates
from lotledger.llm.passage_dedup import remove_repeated_passages
from lotledger.llm.toxicity import TrainingSample, drop_toxic, train_dictionaries
from lotledger.sources.scratch import materialise
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_toxicity import LABELS, TRAINING_ROWS, create_label_table
from tests.support import get_max_partition_size, session_options

N_DUPLICATES = 600
UNIQUE_ROWS = [(i, generate_text(i, 60)) for i in range(1, 21)]


@pytest.fixture
def unmerged_tasks(spark, as_if_large):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def create_multi_file_corpus(spark, rows) -> DataFrame:
    """Create an eight-file corpus with columns that could conflict with a salted join."""
    docs = create_corpus(
        spark, rows, [*CONFLICTING_COLUMN_NAMES, "_salt", "_pieces", "_serial", "row"]
    )
    return materialise(
        docs.withColumn("tags", F.create_map(F.lit("a"), "doc_id")).repartition(8)
    )


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize("row", [(None, None), (0, generate_text(1, 60))])
def test_exact_dedup_keeps_one_duplicate_without_skew(spark, row):
    docs = create_multi_file_corpus(spark, UNIQUE_ROWS + [row] * N_DUPLICATES)
    marked_df = mark_exact_duplicates(docs)
    duplicates_df = marked_df.filter(F.col("doc_id").eqNullSafe(row[0]))
    assert to_multiset(duplicates_df, "kept") == {
        (True,): 1,
        (False,): N_DUPLICATES - 1,
    }
    assert (
        get_max_partition_size(marked_df.filter(~F.col("kept"))) < N_DUPLICATES * 0.75
    )


def test_exact_dedup_preserves_schema(spark):
    docs = create_multi_file_corpus(spark, UNIQUE_ROWS * 2)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(UNIQUE_ROWS)


@pytest.mark.usefixtures("unmerged_tasks")
def test_near_dedup_avoids_skew_on_null_ids(spark):
    expected_rows = UNIQUE_ROWS + [(None, "no id")] * N_DUPLICATES
    docs = create_multi_file_corpus(
        spark,
        expected_rows + [(30, apply_random_edits(generate_text(1, 60), 0, 1))] * 50,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected_rows)
    assert get_max_partition_size(deduped_df) < N_DUPLICATES * 0.75


@pytest.mark.usefixtures("unmerged_tasks")
def test_passage_dedup_removes_same_passage_from_every_duplicate(spark):
    docs = create_multi_file_corpus(
        spark, UNIQUE_ROWS + [(30, f"own:{generate_text(1, 60)}")] * N_DUPLICATES
    )
    deduped_df = remove_repeated_passages(docs)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        UNIQUE_ROWS + [(30, "own:")] * N_DUPLICATES
    )
    assert get_max_partition_size(deduped_df) < N_DUPLICATES * 0.75


@pytest.mark.usefixtures("unmerged_tasks")
def test_toxicity_filter_avoids_skew_on_duplicated_non_toxic_row(spark):
    duplicates = [TRAINING_ROWS[-1]] * N_DUPLICATES
    docs = create_multi_file_corpus(
        spark, TRAINING_ROWS + duplicates + [TRAINING_ROWS[0]] * 50
    )
    filtered_df = drop_toxic(docs, create_label_table(spark, LABELS))
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(
        TRAINING_ROWS[40:] + duplicates
    )
    assert get_max_partition_size(filtered_df) < N_DUPLICATES * 0.75


def test_toxicity_training_sample_ignores_duplicates(spark):
    labels = create_label_table(spark, LABELS)
    sample = TrainingSample(120, 100_000)
    expected = train_dictionaries(create_corpus(spark, TRAINING_ROWS), labels, sample)
    docs_with_duplicates = create_corpus(
        spark, TRAINING_ROWS + TRAINING_ROWS[:10] * 200
    )
    assert train_dictionaries(docs_with_duplicates, labels, sample) == expected

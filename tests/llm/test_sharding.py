"""Tests for shard lookup table balance and stability, and the shard write/read round trip."""

from collections import Counter

import pytest

from lotledger.errors import InputError
from lotledger.llm.queries import N_SHARDS, document_shards
from lotledger.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    create_corpus,
    read_stored_rows,
)
from tests.support import get_physical_plan


def test_slots_are_balanced_regardless_of_shard_order():
    table = ShardTable.fill([30, 10, 20, 10], size=101)
    assert Counter(table.owners) == {10: 34, 20: 34, 30: 33}
    assert table == ShardTable.fill([10, 20, 30], size=101)


def test_adding_shard_moves_few_slots_between_existing_shards():
    before, after = (ShardTable.fill(range(n)).owners for n in (50, 51))
    n_extra_moves = sum(old != new != 50 for old, new in zip(before, after))
    assert n_extra_moves < 0.01 * len(before)


@pytest.mark.parametrize(
    ("n_shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(n_shards, size):
    with pytest.raises(InputError):
        ShardTable.fill(range(n_shards), size)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    docs = spark.range(8_000).selectExpr("id AS doc_id", "'the same' AS text")
    assigned_df = assign_shards(docs, ShardTable.fill(range(8), size=1009))
    assert list(to_multiset(assigned_df, "shard").values()) == pytest.approx(
        [1_000] * 8, rel=0.15
    )
    assert "hashpartitioning" not in get_physical_plan(assigned_df)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    table = ShardTable.fill(range(3), size=101)
    path = str(tmp_path / "shards")
    written_df = write_shards(
        create_corpus(
            spark, EDGE_CASE_ROWS, [*CONFLICTING_COLUMN_NAMES, "_slot", "Shard"]
        ),
        table,
        path,
    )
    rows = written_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        row.shard == table.owners[row.slot] and row["_slot"] == "own" for row in rows
    )
    assert len({row.slot for row in rows if row.doc_id == 9007}) == 1
    first_shard_doc_ids = Counter((row.doc_id,) for row in rows if row.shard == 0)
    assert (
        to_multiset(spark.read.parquet(f"{path}/shard=0"), "doc_id")
        == first_shard_doc_ids
    )


def test_write_shards_does_not_overwrite_existing_table(spark, tmp_path):
    path = str(tmp_path / "documents")
    create_corpus(spark, EDGE_CASE_ROWS).write.parquet(path)
    with pytest.raises(InputError, match="exists already"):
        write_shards(spark.read.parquet(path), ShardTable.fill([0], size=2), path)
    assert to_multiset(spark.read.parquet(path)) == Counter(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    written_df = write_shards(
        create_corpus(spark, []), ShardTable.fill([0], size=2), str(tmp_path / "shards")
    )
    assert written_df.collect() == []


def test_document_shards_query_returns_expected_sizes_and_shards(spark, data):
    rows = document_shards(spark, data).collect()
    owners = ShardTable.fill(range(N_SHARDS)).owners
    sizes = [(doc_id, len(text.encode())) for doc_id, text in read_stored_rows(data)]
    assert sorted((row.doc_id, row.n_bytes) for row in rows) == sorted(sizes)
    assert all(row.shard == owners[row.slot] for row in rows)

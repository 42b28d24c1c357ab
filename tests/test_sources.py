"""Tests for file readers and writers. The edge-case strings are synthetic test data."""

import random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.plans.roll.ingest import Delivery
from lotledger.sources import schemas
from lotledger.sources.batches import BatchTable
from lotledger.sources.delimited import (
    read_back_delimited,
    read_delimited,
    write_delimited,
)
from lotledger.sources.files import Location, TemporaryFolder
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import (
    IterationState,
    materialise,
    scratch_path,
    scratch_scope,
)
from lotledger.sources.tables import read_input_with_schema, store
from lotledger.sources.text_lines import read_text_lines
from tests.support import session_options, collect_sorted_tuples


def test_delimited_text_round_trips_losslessly(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        *'";,\\#\r\n\t\0 aé',
        "\r\n",
        "null",
        "\N{HOUSE BUILDING}",
        "\N{LINE SEPARATOR}",
    ]

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(6)))
        )

    rows = [
        (
            make_random_text(),
            rng.randrange(-(2**63), 2**63),
            rng.random(),
            make_random_text(),
        )
        for _ in range(3000)
    ]
    rows += [(None, None, None, None), ("x" * 2_000_000, 0, 1e-300, "")]
    df = create_result_table(spark, rows, "a string, n long, x double, b string")
    write_delimited(df, str(tmp_path), ";")
    assert collect_sorted_tuples(
        read_back_delimited(spark, str(tmp_path), df.schema, ";")
    ) == collect_sorted_tuples(df)


def test_columns_are_strings_without_schema_inference(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text("year,rate,note\n2020,0.75,a\n2021,4,\n")
    assert [dtype for _, dtype in read_delimited(spark, str(path)).dtypes] == [
        "string"
    ] * 3
    inferred_df = read_delimited(spark, str(path), infer_types=True)
    assert collect_sorted_tuples(inferred_df) == [(2020, 0.75, "a"), (2021, 4.0, None)]


def test_input_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "registry.csv"
    lines = [
        "geo_point_2d;Geom;STD_STREET;CIVIC_NUMBER",
        '1, 2;"{;}";0012;7.0',
        ';;"";PH2',
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    registry_df = read_input_with_schema(
        spark, str(path), schemas.ADDRESS_REGISTRY, ";"
    )
    assert collect_sorted_tuples(registry_df) == [(None, "", None), (7, "0012", "1, 2")]


def test_input_errors_report_missing_files_and_columns(spark, tmp_path):
    path = tmp_path / "stations.csv"
    with pytest.raises(InputError, match="stations.csv does not exist"):
        read_input_with_schema(spark, str(path), schemas.POSITIONS)
    path.write_text("name,lat\n")
    with pytest.raises(InputError, match="lacks the columns: lon"):
        read_input_with_schema(spark, str(path), schemas.POSITIONS)


def test_store_overwrites_all_existing_partitions(spark, tmp_path):
    df = create_result_table(spark, [(2020, 1), (None, 2)], "year int, value int")
    assert collect_sorted_tuples(store(df, str(tmp_path), "year")) == [
        (None, 2),
        (2020, 1),
    ]
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert collect_sorted_tuples(store(df.limit(0), str(tmp_path), "year")) == []


@pytest.mark.parametrize("write", [store, write_delimited])
def test_writers_refuse_to_overwrite_unrelated_files(spark, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for target in (tmp_path, notes_path):
        with pytest.raises(
            InputError, match="not earlier output, as it holds notes.txt"
        ):
            write(spark.range(1), str(target))
    assert notes_path.read_text() == "keep"


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a b+1%.csv": [f"line {i}" if i % 7 else "" for i in range(1, 2000)],
        "c.csv": ["x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = collect_sorted_tuples(read_text_lines(spark, str(tmp_path)))
    assert numbered_lines == [
        (name, i, line)
        for name in lines_by_file
        for i, line in enumerate(lines_by_file[name], 1)
    ]


def test_ledger_records_empty_file_as_rejected(spark, tmp_path):
    (tmp_path / "whole a+b%.csv").write_text(";".join(schemas.TAX_REPORT.names))
    (tmp_path / "lost a+é%.csv").touch()
    ledger_df = Delivery(read_text_lines(spark, str(tmp_path))).ledger()
    assert collect_sorted_tuples(ledger_df, "file_name", "accepted") == [
        ("lost a+é%.csv", False),
        ("whole a+b%.csv", True),
    ]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been stored"):
        table.read()
    table.write(0, spark.range(2))
    table.write(0, spark.range(50))
    with pytest.raises(PySparkException, match="disk full"):
        table.write(1, spark.range(3).filter(F.raise_error("disk full").isNull()))
    spark.range(9).write.mode("append").parquet(str(tmp_path / "batch=1"))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read_latest())
        == [(0,), (1,)]
    )
    table.append(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialise(spark.range(3))
    with scratch_scope():
        scratch_file, *_ = materialise(spark.range(3)).inputFiles()
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert checkpoint_dir.removeprefix("file:") in scratch_file
    assert not Location(spark, scratch_file).exists()
    assert outer_scope_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InputError, match="set spark.checkpoint.dir"):
        scratch_path(mock_spark, "table")


def test_iteration_state_retains_only_latest_table(spark):
    state = IterationState()
    first_df = state.replace(spark.range(3))
    second_df = state.replace(first_df.filter("id > 0"))
    assert not Location(spark, first_df.inputFiles()[0]).exists()
    assert collect_sorted_tuples(second_df) == [(1,), (2,)]


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))

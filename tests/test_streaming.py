"""Test that streaming results match batch results regardless of micro-batching and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lotledger import ForestSettings, StudySettings
from lotledger.catalog import QUERIES
from lotledger.definitions import load_sql_definition
from lotledger.plans.data_folder import load_model_rows
from lotledger.plans.forecast.models import fit_forest
from lotledger.sources.results import create_result_table
from lotledger.sources.tables import table_path
from lotledger.streaming.arrivals import read_export_file_stream, read_update_stream
from lotledger.streaming.corrections import CorrectedForecasts
from lotledger.streaming.deliveries import LandedDeliveries
from lotledger.streaming.sinks import AppendOnlyTable, KeyedTable
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_assessment,
    make_correction,
    create_input_df,
    collect_dicts,
    run_duckdb_query,
    stop_after_marker,
    stop_before_marker,
    collect_sorted_tuples,
)


def write_update_batch(landing_dir: Path, name: str, *rows: dict) -> None:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table("tax_updates", rows), landing_dir / f"{name}.parquet"
    )


@pytest.mark.parametrize(
    ("name", "stop"),
    [
        ("stream_latest_assessment", stop_after_marker),
        ("stream_daily_updates", stop_before_marker),
        ("stream_geocode_updates", stop_before_marker),
        ("stream_price_jump_alerts", stop_after_marker),
    ],
)
def test_stream_is_idempotent_under_redelivery_and_restart(
    spark, messy_data, tmp_path, name, stop
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    shutil.copytree(messy_data, data_dir, ignore=shutil.ignore_patterns("tax_updates*"))
    landing_dir = Path(table_path(data_dir, "tax_updates"))
    unordered_updates = pq.read_table(table_path(messy_data, "tax_updates")).to_pylist()

    write_update_batch(landing_dir, "first", *unordered_updates[:1500])
    with stop("rows/_complete/0"), pytest.raises(StreamingQueryException):
        QUERIES[name](spark, data_dir, output_dir)
    write_update_batch(landing_dir, "second", *unordered_updates[1000:])
    os.utime(landing_dir / "second.parquet", (0, 0))
    result_df = QUERIES[name](spark, data_dir, output_dir)
    assert_same_rows(
        collect_dicts(result_df),
        run_duckdb_query(messy_data, load_sql_definition(name)),
    )


def test_keyed_table_snapshots_preserve_unchanged_keys(spark, tmp_path):
    for i, pid in enumerate("ABAC"):
        write_update_batch(tmp_path / "in", str(i), make_correction(i, pid, i, 10))
    counts_df = (
        read_update_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        .groupBy("pid")
        .count()
    )
    table = KeyedTable(spark, str(tmp_path / "out"), ["pid"], snapshot_every=2)
    table.follow(counts_df, every=None).awaitTermination()
    assert collect_sorted_tuples(table.rows()) == [("A", 2), ("B", 1), ("C", 1)]
    assert not [file for file in table.rows().inputFiles() if "batch=1" in file]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )


def test_append_only_table_compaction_keeps_each_row_once(spark, tmp_path):
    for i in range(3):
        write_update_batch(tmp_path / "in", str(i), make_correction(i, "A", i, 10))
    updates_df = read_update_stream(spark, str(tmp_path / "in"), files_per_batch=1)
    table = AppendOnlyTable(spark, str(tmp_path / "out"), merge_every=2)
    table.follow(
        updates_df, lambda batch_df: batch_df.select("update_id"), every=None
    ).awaitTermination()
    assert collect_sorted_tuples(table.rows()) == [(0,), (1,), (2,)]
    assert not [file for file in table.rows().inputFiles() if "rows/batch=1" in file]


def test_export_files_are_ingested_exactly_once(spark, small_data, tmp_path):
    sql = """SELECT file_name, string_agg(raw_line || chr(10), '' ORDER BY line_no)
             FROM tax_export_lines GROUP BY file_name ORDER BY file_name"""
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for name, text in (row.values() for row in run_duckdb_query(small_data, sql)):
        (landing_dir / name).write_text(text, encoding="utf-8")

    deliveries = LandedDeliveries(spark, str(tmp_path / "out"))
    files_df = read_export_file_stream(spark, str(landing_dir), files_per_batch=3)
    with stop_before_marker("ledger/_complete/1"), pytest.raises(
        StreamingQueryException
    ):
        deliveries.start(files_df).awaitTermination()
    assert (
        deliveries.rows().count() == deliveries.ledger().agg(F.sum("n_rows")).first()[0]
    )
    deliveries.start(files_df).awaitTermination()

    outputs = {
        "tax_export_ingest": deliveries.rows(),
        "stream_export_ingest": deliveries.ledger(),
    }
    for name, df in outputs.items():
        assert_same_rows(
            collect_dicts(df), run_duckdb_query(small_data, load_sql_definition(name))
        )
    assert (
        deliveries.quarantine().count()
        >= deliveries.rows().filter("damaged").count()
        > 0
    )


def test_corrections_are_scored_once_using_corrected_values(
    spark, small_data, tmp_path
):
    settings = StudySettings(forest=ForestSettings(trees=3))
    forest = fit_forest(load_model_rows(spark, small_data), settings)
    prior_assessments = [
        make_assessment("A", year, year * 500) for year in (2020, 2021, 2022)
    ]
    prior_assessments += [make_assessment("A", 2022, 5), make_assessment("B", 2022)]
    roll_df = create_input_df(spark, "tax_report", prior_assessments)
    forecasts = CorrectedForecasts(spark, str(tmp_path / "out"))
    valid_correction = make_correction(1, "A", 0, 1_200_000, property_postal_code="NEW")
    unscorable_corrections = [
        make_correction(2, "B", 0, 1),
        make_correction(3, "A", 0, None),
        make_correction(4, "A", 0, 1, report_year=2022),
        make_correction(5, "A", 0, 1, year_built=None),
    ]
    for name, rows in {
        "first": [valid_correction],
        "second": [valid_correction, *unscorable_corrections],
    }.items():
        write_update_batch(tmp_path / "in", name, *rows)
        forecasts.start(
            read_update_stream(spark, str(tmp_path / "in")), roll_df, forest
        ).awaitTermination()

    features = [(1_010_000, 1_010_500, 1_011_000, 1_200_000, 1990, "NEW")]
    features_df = create_result_table(
        spark, features, "a int, b int, c int, d int, year_built int, fsa string"
    )
    expected = forest.predict(features_df, ["a", "b", "c", "d"], "price").first().price
    assert collect_sorted_tuples(forecasts.rows()) == [(1, "A", 1_200_000, expected)]

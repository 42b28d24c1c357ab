"""Tests for roll ingestion, corrections and publishing. Malformed lines are synthetic test data."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotledger import InputError
from lotledger.plans.roll import queries
from lotledger.plans.roll.area_summary import AreaSummary
from lotledger.plans.roll.change_log import build_change_log
from lotledger.plans.roll.corrections import CorrectedRoll
from lotledger.plans.roll.ingest import (
    Delivery,
    ingest_delivery,
    upsert_year_partitions,
    store_roll,
)
from lotledger.plans.roll.publishing import publish_roll, read_published_roll
from lotledger.sources.tables import read_roll
from tests.support import (
    EXPORT_HEADER,
    BASE_TIMESTAMP,
    SimulatedCrash,
    assert_same_rows,
    make_assessment,
    make_correction,
    make_export_line,
    create_input_df,
    collect_dicts,
    stop_before_marker,
    collect_sorted_tuples,
)


def create_export_lines_df(spark, **lines_by_file):
    rows = (
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    )
    return create_input_df(spark, "tax_export_lines", rows)


def updates(spark, *rows):
    return create_input_df(spark, "tax_updates", rows)


def test_ingest_partitions_by_year_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = make_export_line(pid='"a;b"', tax_levy=" 12.5", report_year=2025)
    bad_number_line = make_export_line(pid="c", year_built="N/A", report_year=2025)
    lines_df = create_export_lines_df(
        spark,
        right=[EXPORT_HEADER, valid_line, "", bad_number_line, "d;e"],
        wrong=["PID", valid_line],
    )
    ingest_delivery(
        create_export_lines_df(
            spark, old=[EXPORT_HEADER, make_export_line(report_year=1)]
        ),
        str(tmp_path),
    )
    ingested_df = ingest_delivery(lines_df, str(tmp_path))

    assert collect_sorted_tuples(
        ingested_df, "line_no", "pid", "tax_levy", "report_year", "damaged"
    ) == [
        (2, "a;b", Decimal("12.50"), 2025, False),
        (4, "c", None, 2025, True),
        (5, "d", None, None, True),
    ]
    assert (tmp_path / "rows" / "report_year=2025").is_dir()
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("right", 4, bad_number_line, ["year_built"]),
        ("right", 5, "d;e", ["too_few_fields"]),
        ("wrong", 1, "PID", ["header"]),
        ("wrong", 2, valid_line, ["header"]),
    ]


def test_upsert_overwrites_only_delivered_year_partitions(spark, tmp_path):
    path = tmp_path / "roll"
    existing_rows = [
        make_assessment("A", 2023),
        make_assessment("A", 2024),
        make_assessment("B", None),
    ]
    store_roll(create_input_df(spark, "tax_report", existing_rows), str(path))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in path.glob("report_year=2023/*")
    }
    lines = [
        make_export_line(pid="C", report_year=year) for year in (2024, 2025, 2025, "")
    ]
    delivery = Delivery(create_export_lines_df(spark, file=[EXPORT_HEADER, *lines]))
    for _ in range(2):
        year_summary_df = upsert_year_partitions(
            delivery, str(path), str(tmp_path / "quarantine")
        )
        assert collect_sorted_tuples(year_summary_df) == [
            (None, 1, 1, 1000, False),
            (2023, 1, 1, 1000, False),
            (2024, 1, 1, None, True),
            (2025, 2, 1, None, True),
        ]
    assert {
        file: file.stat().st_mtime_ns for file in path.glob("report_year=2023/*")
    } == original_mtimes


def test_published_roll_round_trips_with_empty_strings_as_null(
    spark, messy_data, tmp_path
):
    publish_roll(
        create_input_df(spark, "tax_report", [make_assessment("old", 1999)]),
        str(tmp_path),
    )
    published_df = queries.tax_report_export(spark, messy_data, str(tmp_path))
    assert_same_rows(
        collect_dicts(published_df),
        collect_dicts(read_roll(spark, messy_data).replace("", None)),
    )
    partition_df = read_published_roll(spark, str(tmp_path / "year=2021"))
    assert collect_sorted_tuples(partition_df.select("report_year").distinct()) == [
        (2021,)
    ]


def test_read_published_roll_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{EXPORT_HEADER.replace('LOT;PLAN', 'PLAN;LOT')}\n{make_export_line()}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_published_roll(spark, str(tmp_path)).collect()


def test_merge_orders_updates_by_issue_time_not_arrival_time(spark, tmp_path):
    roll_rows = [make_assessment(pid, 2023) for pid in ("A", "A", "B", "C", "C", None)]
    corrected_roll = CorrectedRoll(spark, str(tmp_path))
    corrected_roll.start_from(create_input_df(spark, "tax_report", roll_rows))
    first_batch_df = updates(
        spark,
        make_correction(1, "A", 5, 10),
        make_correction(2, "A", 5, 20),
        make_correction(3, "B", 5, None, change_type="delete"),
        make_correction(4, None, 5, 40),
        make_correction(5, "C", 5, 50, change_type="UPSERT"),
    )
    late_batch_df = updates(
        spark,
        make_correction(6, "A", 1, 60),
        make_correction(7, "B", 1, 70),
        make_correction(8, "D", 1, 80),
    )
    for batch_df in (first_batch_df, late_batch_df, first_batch_df):
        corrected_roll.merge(batch_df)
    assert collect_sorted_tuples(
        corrected_roll.rows(), "pid", "current_land_value", "update_id"
    ) == [
        (None, 1000, None),
        ("A", 20, 2),
        ("C", 1000, None),
        ("C", 1000, None),
        ("D", 80, 8),
    ]
    assert collect_sorted_tuples(corrected_roll.quarantined(), "update_id") == [
        (4,),
        (5,),
    ]


def test_interrupted_merge_preserves_previous_version(spark, tmp_path):
    corrected_roll = CorrectedRoll(spark, str(tmp_path))
    corrected_roll.start_from(
        create_input_df(spark, "tax_report", [make_assessment("A", 2023)])
    )
    with stop_before_marker("versions/_complete/1"), pytest.raises(SimulatedCrash):
        corrected_roll.merge(updates(spark, make_correction(1, "A", 1, 10)))
    assert collect_sorted_tuples(corrected_roll.rows(), "current_land_value") == [
        (1000,)
    ]
    corrected_roll.merge(updates(spark, make_correction(1, "A", 1, 10)))
    assert collect_sorted_tuples(corrected_roll.rows(), "current_land_value") == [(10,)]


def test_summary_handles_crashes_replays_and_late_updates(spark, tmp_path):
    march_timestamp = BASE_TIMESTAMP + timedelta(days=70)
    roll_rows = [
        make_assessment("A", 2023),
        make_assessment("A", 2023, None),
        make_assessment("B", 2023, 7),
    ]
    updates_df = updates(
        spark,
        make_correction(1, "A", 10, 100, property_postal_code="Z0B 1A1"),
        make_correction(2, "B", 20, None, change_type="delete"),
        make_correction(3, "B", 15, 300, received_at=march_timestamp),
        make_correction(4, "C", 71, 400, property_postal_code="Z0B 1A1"),
    )
    summary = AreaSummary(spark, str(tmp_path))
    summary.start_from(create_input_df(spark, "tax_report", roll_rows))
    assert collect_sorted_tuples(summary.rows()) == [(2023, "Z0A", 3, 2, 503.5)]

    with stop_before_marker("summary/_complete/1"), pytest.raises(SimulatedCrash):
        summary.apply_by_month(updates_df.filter(F.col("update_id") == 1))
    for _ in range(2):
        AreaSummary(spark, str(tmp_path)).apply_by_month(updates_df)
        assert collect_sorted_tuples(summary.rows()) == [(2023, "Z0B", 2, 2, 250.0)]
    summary.apply({9: updates_df})
    assert collect_sorted_tuples(summary.rows()) == [(2023, "Z0B", 2, 2, 250.0)]
    with pytest.raises(InputError, match="comes after"):
        summary.apply({5: updates_df})


def test_summary_applies_late_updates_for_already_processed_months(spark, tmp_path):
    roll_df = create_input_df(
        spark, "tax_report", [make_assessment(pid, 2023) for pid in "ABCDE"]
    )
    initial_updates = [make_correction(1, "A", 25, 1), make_correction(2, "B", 55, 20)]
    mid_month_update = make_correction(3, "C", 45, 300)
    same_time_update = make_correction(4, "D", 55, 4000)
    prior_month_delete = make_correction(5, "E", 28, None, change_type="delete")
    all_updates_df = updates(
        spark, *initial_updates, mid_month_update, same_time_update, prior_month_delete
    )
    summary = AreaSummary(spark, str(tmp_path / "summary"))
    summary.start_from(roll_df)
    for batch_df in (updates(spark, *initial_updates), all_updates_df, all_updates_df):
        summary.apply_by_month(batch_df)

    corrected_roll = CorrectedRoll(spark, str(tmp_path / "merged"))
    corrected_roll.start_from(roll_df)
    corrected_roll.merge(all_updates_df)
    n_rows, mean = (
        corrected_roll.rows().agg(F.count("*"), F.avg("current_land_value")).first()
    )
    assert collect_sorted_tuples(summary.rows()) == [
        (2023, "Z0A", n_rows, n_rows, mean)
    ]
    assert len(list(tmp_path.glob("summary/ledger/batch=*"))) == 5


def test_change_log_compares_distinct_value_sets(spark):
    rows = [
        *(make_assessment("gap", year) for year in (2020, 2022)),
        *(make_assessment("dearer", year, year) for year in (2020, 2021, 2021, 2022)),
        *(make_assessment("inner", 2021, folio=folio) for folio in "ABD"),
        *(make_assessment("inner", 2022, 5, folio=folio) for folio in "ACD"),
        make_assessment("inner", 2022, None, folio="A", year_built=None),
    ]
    assert collect_sorted_tuples(
        build_change_log(create_input_df(spark, "tax_report", rows), 2021)
    ) == [
        ("gap", 2021, "dropped", None, 1000, None),
        ("gap", 2022, "returned", None, None, 1000),
        ("inner", 2021, "added", None, None, 1000),
        ("inner", 2022, "changed", "folio,year_built", 1000, 5),
    ]

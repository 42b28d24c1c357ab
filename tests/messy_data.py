"""Copy a data directory, injecting nulls, duplicates and edge cases. All added rows are synthetic."""

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from lotledger.sources import schemas
from lotledger.sources.tables import table_path
from tests.support import (
    EXPORT_HEADER,
    BASE_TIMESTAMP,
    create_arrow_table,
    make_assessment,
    make_correction,
    make_export_line,
)

_NON_NULLABLE_COLUMNS = {
    "address_searches": {"search_id"},
    "tax_export_lines": schemas.TAX_EXPORT_LINES.names,
    "tax_updates": ["update_id", "issued_at", "received_at", "change_type"],
    "gazetteer": schemas.GAZETTEER.names,
    "bus_stops": ["stop_id"],
    "transit_stations": ["station_id"],
}
_TABLES_WITHOUT_DUPLICATES = {
    "address_searches",
    "tax_export_lines",
    "bus_stops",
    "transit_stations",
}


def _make_export_file_rows(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, start=first)
    ]


def _entry(civic_number: int, street: str, geo_point: str) -> dict:
    return {
        "civic_number": civic_number,
        "std_street": street,
        "geo_point_2d": geo_point,
    }


def _make_assessment_with_address(
    pid: str, civic_number: int | None, street: str | None, **overrides: object
) -> dict:
    return make_assessment(
        pid,
        2023,
        5_000_000,
        to_civic_number=civic_number,
        street_name=street,
        **overrides,
    )


_EDGE_CASE_ROWS = {
    "tax_report": [
        {},
        make_assessment("", 2022, 10, folio=""),
        make_assessment(
            "", 2023, 0, folio="", property_postal_code="", zoning_classification=""
        ),
        make_assessment("negative", 2023, -5, legal_type="STRATA", land_coordinate=1),
        make_assessment("balance", 2023, 5, legal_type="STRATA", land_coordinate=1),
        make_assessment("wide", 2023, property_postal_code="\N{HOUSE BUILDING}é1 1A1"),
        make_assessment(
            "broken", 2023, property_postal_code="z0a1a1\n", lot='a;"b"\r\n\\'
        ),
        _make_assessment_with_address("east", 1, "DATE LINE PL"),
        _make_assessment_with_address("west", 2, "DATE LINE PL"),
        _make_assessment_with_address("twin", 3, "DATE LINE PL"),
        _make_assessment_with_address("pole-1", 1, "POLE SQ"),
        _make_assessment_with_address("pole-2", 2, "POLE SQ", property_postal_code=""),
        _make_assessment_with_address("two lines", 1, 'A;\r\n"B"'),
        _make_assessment_with_address("off-globe", 1, "VOID AVE W"),
        _make_assessment_with_address("unnumbered", None, ""),
        _make_assessment_with_address("streetless", 5, None, property_postal_code=""),
    ],
    "address_registry": [
        _entry(1, "DATE LINE PLACE", "10.0, 179.9999"),
        _entry(2, "DATE LINE PLACE", "10.0001, -179.9999"),
        _entry(3, "DATE LINE PLACE", " +10.0001 , -179.9999, 12"),
        _entry(1, "POLE SQUARE", "89.9999, 0"),
        _entry(2, "POLE SQUARE", "89.9998, 170"),
        _entry(1, 'A;\r\n"B"', "47.1, -140.9"),
        _entry(0, "", "1e1, NaN"),
        *(
            _entry(1, "W VOID AV", f"{91 + i % 3}, {200 + i * i % 7}")
            for i in range(12)
        ),
    ],
    "gazetteer": [
        {
            "tier": "postal",
            "lookup_key": "",
            "country_code": "ca",
            "lat": 1.0,
            "lon": 1.0,
        },
        {
            "tier": "address",
            "lookup_key": "1 POLE SQ, Port Averly",
            "country_code": "ca",
            "lat": math.nan,
            "lon": 1.0,
        },
    ],
    "bus_stops": [
        {"stop_id": -1, "lat": 10.001, "lon": -179.999},
        {"stop_id": -2, "lat": 10.001, "lon": -179.999},
        {"stop_id": -3, "lat": 89.99, "lon": -90.0},
        {"stop_id": -4, "lat": math.inf, "lon": 0.0},
    ],
    "transit_stations": [
        {"station_id": -1, "lat": 10.0, "lon": -179.995},
        {"station_id": -2, "lat": math.nan, "lon": 0.0},
        {"station_id": -3, "lat": 95.0, "lon": 200.0},
    ],
    "tax_updates": [
        make_correction(-1, "new", 1, 100),
        make_correction(-2, "new", 1, 200, change_type="delete"),
        make_correction(
            -3, "new", 0, 300, received_at=BASE_TIMESTAMP + timedelta(days=90)
        ),
        make_correction(
            -4, "wide", 2, 1250, received_at=BASE_TIMESTAMP + timedelta(days=9)
        ),
        make_correction(-5, "wide", 3, 1251, property_postal_code=""),
        make_correction(-6, "broken", 4, 1, change_type="delete"),
        make_correction(
            -7, "broken", 3, 5, received_at=BASE_TIMESTAMP + timedelta(days=60)
        ),
    ],
    "tax_export_lines": [
        *_make_export_file_rows(
            "awkward.csv",
            "\N{ZERO WIDTH NO-BREAK SPACE}"
            + EXPORT_HEADER.title().replace("Pid", '"Pid"'),
            make_export_line(
                pid='"a;""b"""', lot='""', year_built=" +007 ", report_year=2024
            ),
            make_export_line(tax_levy="1.234", land_coordinate=2**63, year_built=2**31),
            make_export_line(
                tax_levy="-9999999999.9", to_civic_number=" ", report_year='"2026"'
            ),
            make_export_line(tax_levy="10000000000", year_built="1.0"),
            make_export_line(from_civic_number="\N{DEVANAGARI DIGIT ONE}"),
            make_export_line(pid='a"b'),
            make_export_line(pid=' "a"'),
            make_export_line(pid='"a"b'),
            make_export_line(plan='"' + 'x;""' * 20_000 + '"'),
            make_export_line(),
            make_export_line() + ";",
            " ",
            "",
        ),
        *_make_export_file_rows("header_only.csv", EXPORT_HEADER),
        *_make_export_file_rows("headless.csv", make_export_line(pid="1"), first=2),
        *_make_export_file_rows(
            "bad_quote.csv", '"' + EXPORT_HEADER, make_export_line()
        ),
        *_make_export_file_rows("other.csv", "A;;É", "1;2147483648;", "-2;1.5;", "1;2"),
    ],
    "address_searches": [{"search_id": -1, "search_text": "1 ELM ST " * 500}],
    "cpi_monthly": [
        {"obs_date": "2020-02-30", "total_cpi": "999"},
        {"obs_date": "2020-2-1", "total_cpi": "999"},
        {"obs_date": " 2021-06-15 ", "total_cpi": " 140 ", "core_cpi": "1e2"},
    ],
}


def write_messy_copy(source_dir: str, target_dir: str) -> None:
    """Copy all tables, nulling 1% of values and duplicating 3% of rows where allowed."""
    rng = random.Random(1)
    for name in schemas.TABLES:
        rows = pq.read_table(table_path(source_dir, name)).to_pylist()
        non_nullable = _NON_NULLABLE_COLUMNS.get(name, ())
        for row in rows:
            # Seed from the row contents so that duplicate deliveries of an update stay identical.
            row_rng = random.Random(repr(row))
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_nullable and row_rng.random() < 0.01
                }
            )
        if name not in _TABLES_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, len(rows) * 3 // 100)
        rows += _EDGE_CASE_ROWS[name]
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(name, rows), table_path(target_dir, name))

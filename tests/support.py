"""Test data builders and order-insensitive comparison helpers."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.definitions import load_sql_definition
from lotledger.sources import schemas
from lotledger.sources.files import Location
from lotledger.sources.tables import table_path

Record = Mapping[str, Any]

BASE_TIMESTAMP = datetime(2024, 1, 1)
EXPORT_HEADER = ";".join(schemas.TAX_REPORT.names).upper()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, not restored to prior values."""
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_marker(path_part: str, passes: int = 0) -> Iterator[None]:
    """Allow ``passes`` writes of a matching marker file, then simulate a crash before the next."""
    original_write = Location.write_text
    attempts = count()

    def write_or_crash(location: Location, text: str) -> None:
        if path_part in location.path and next(attempts) >= passes:
            raise SimulatedCrash
        original_write(location, text)

    with patch.object(Location, "write_text", write_or_crash):
        yield


@contextmanager
def stop_after_marker(path_part: str) -> Iterator[None]:
    """Simulate a crash immediately after a matching marker file is written."""
    original_write = Location.write_text

    def write_and_crash(location: Location, text: str) -> None:
        original_write(location, text)
        if path_part in location.path:
            raise SimulatedCrash

    with patch.object(Location, "write_text", write_and_crash):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: Any, **options: Any
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    sizes_df = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    return max(row["count"] for row in sizes_df.collect())


def create_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Record]
) -> DataFrame:
    """Create the Spark DataFrame equivalent of ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def make_assessment(
    pid: str | None, year: int | None, price: int | None = 1000, **values: Any
) -> dict:
    """Build a default assessment record with the full price assigned to land value."""
    return {
        "pid": pid,
        "folio": f"F-{pid}",
        "legal_type": "LAND",
        "zoning_classification": "Housing",
        "to_civic_number": 1,
        "street_name": "ELM ST",
        "property_postal_code": "Z0A 1A1",
        "current_land_value": price,
        "current_improvement_value": 0,
        "previous_improvement_value": 0,
        "year_built": 1990,
        "report_year": year,
        **values,
    }


def make_correction(
    update_id: int, pid: str | None, day_offset: float, price: int | None, **values: Any
) -> dict:
    """Build an upsert of a 2023 assessment, issued and received ``day_offset`` days into 2024."""
    timestamp = BASE_TIMESTAMP + timedelta(days=day_offset)
    return {
        **make_assessment(pid, 2023, price),
        "update_id": update_id,
        "issued_at": timestamp,
        "received_at": timestamp,
        "change_type": "upsert",
        **values,
    }


def make_export_line(**fields: Any) -> str:
    """Build a raw export line from the given fields, unescaped. Omitted fields are empty."""
    return ";".join(str(fields.get(name, "")) for name in schemas.TAX_REPORT.names)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Compute the great-circle distance in km between two (lat, lon) pairs from the chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance over code points."""
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def run_duckdb_query(
    data_dir: str, sql: str, definitions: Iterable[str] = ()
) -> list[dict]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and the named SQL ``definitions``."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        for name in definitions:
            conn.execute(f"CREATE TABLE {name} AS {load_sql_definition(name)}")
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def row_sort_key(row: Record) -> list:
        return _sort_key(
            sorted(row.values(), key=lambda value: isinstance(value, float))
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def _sort_key(values: Iterable[Any]) -> list:
    return [
        (
            value is not None,
            type(value).__name__,
            _round_if_float(value) if value is not None else 0,
        )
        for value in values
    ]


def _round_if_float(value: Any) -> Any:
    return float(f"{value:.9g}") if isinstance(value, float) else value

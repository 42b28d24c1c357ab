"""Test that every query with an SQL definition matches the result of running it in DuckDB."""

from pathlib import Path

import pytest

import lotledger
from lotledger.catalog import QUERIES
from lotledger.definitions import load_sql_definition
from lotledger.plans.data_folder import load_panel
from lotledger.plans.prices.panel import select_panel_overview
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_duckdb_query,
)

QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {p.stem for p in Path(lotledger.__file__).parent.rglob("*.sql")}
)
# These queries use a different code path when their tables are too large to broadcast or skewed.
SIZE_DEPENDENT_QUERIES = [
    "assessment_versions",
    "export_error_report",
    "fsa_price_report",
    "geocode_coverage",
    "nearest_bus_stop",
    "postal_code_repair",
    "repeated_key_audit",
    "segment_price_statistics",
    "tax_updates_merge",
    "unit_rank_in_site",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, messy_data, name):
    result_df = QUERIES[name](spark, messy_data)
    assert_same_rows(
        collect_dicts(result_df),
        run_duckdb_query(messy_data, load_sql_definition(name)),
    )
    plan = get_physical_plan(result_df)
    assert not [
        op for op in ("Cartesian", "NestedLoop", "BatchEvalPython") if op in plan
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_definition_without_broadcasts(spark, messy_data, name):
    result_df = QUERIES[name](spark, messy_data)
    assert_same_rows(
        collect_dicts(result_df),
        run_duckdb_query(messy_data, load_sql_definition(name)),
    )


def test_panel_matches_sql_definition(spark, messy_data):
    result_df = select_panel_overview(load_panel(spark, messy_data))
    assert_same_rows(
        collect_dicts(result_df),
        run_duckdb_query(messy_data, load_sql_definition("price_panel")),
    )


def test_unknown_definition_raises_key_error_with_name():
    with pytest.raises(KeyError, match="no_such_table"):
        load_sql_definition("no_such_table")

"""Tests for inflation rates, the price panel and its reports against hand-computed results."""

import pytest

from lotledger import InputError, StudySettings
from lotledger.plans.data_folder import load_panel
from lotledger.plans.prices import panel, reports
from lotledger.plans.prices.inflation import (
    inflation_rates,
    compute_rates_by_series,
    rates_from_table,
)
from lotledger.sources.results import create_result_table
from tests.support import (
    make_assessment,
    create_input_df,
    get_physical_plan,
    collect_sorted_tuples,
)

RATES = {2020: 3.0, 2021: 10.0, 2022: 15.0, 2023: 20.0}
PRICE_COLUMNS = [f"price_{year}" for year in range(2019, 2024)]


@pytest.fixture
def build(spark):
    def build_panel_from_rows(rows, rates=RATES, **settings):
        roll_df = create_input_df(spark, "tax_report", rows)
        return panel.build_panel(roll_df, rates, StudySettings(**settings))

    return build_panel_from_rows


def create_cpi_df(spark, *observations):
    rows = ({"obs_date": month, "total_cpi": value} for month, value in observations)
    return create_input_df(spark, "cpi_monthly", rows)


def make_assessment_history(pid, years=RATES, **overrides):
    return [
        make_assessment(pid, year, year, previous_land_value=1000, **overrides)
        for year in years
    ]


def test_inflation_is_cumulative_and_skips_unparseable_rows(spark):
    cpi_df = create_cpi_df(
        spark,
        ("2018-01-01", "90"),
        ("2019-01-01", "99"),
        ("2019-02-01", " 101 "),
        ("2019-13-01", "500"),
        ("2020-01-01", "102"),
        ("2020-01-01", "104"),
        ("2021-01-01", "110"),
        ("2022-01-01", "n/a"),
        ("NOTES", None),
    )
    assert inflation_rates(cpi_df) == pytest.approx({2020: 3.0, 2021: 10.0})
    assert list(compute_rates_by_series(cpi_df, ["total_cpi", "core_cpi"])) == [
        "total_cpi"
    ]


@pytest.mark.parametrize("base", [[], [("2019-01-01", "0")]])
def test_inflation_requires_nonzero_base_year_cpi(spark, base):
    with pytest.raises(InputError, match="base year 2019 is missing or zero"):
        inflation_rates(create_cpi_df(spark, ("2020-01-01", "100"), *base))


def test_rates_from_table_parses_strings_and_rejects_conflicts(spark):
    rows = [
        ("2020", "0.75"),
        ("2020", "0.75"),
        ("2021", "x"),
        ("1999", "1"),
        (None, "1"),
    ]
    schema = "year string, Inflation_Rate string"
    assert rates_from_table(create_result_table(spark, rows, schema)) == {2020: 0.75}
    with pytest.raises(InputError, match="several rates"):
        rates_from_table(create_result_table(spark, [*rows, ("2020", "2")], schema))


def test_zoning_class_exclusion_uses_exact_match(build):
    zoning_classes = [
        "Industrial",
        "industrial",
        "Historial Area",
        "Historical Area",
        "Other ",
        None,
    ]
    rows = [
        make_assessment("A", 2023, zoning_classification=zoning)
        for zoning in zoning_classes
    ]
    included_classes = collect_sorted_tuples(build(rows), "zoning_classification")
    assert included_classes == [("Historical Area",), ("Other ",), ("industrial",)]


def test_panel_includes_only_properties_in_anchor_year(build):
    rows = [
        *make_assessment_history("A"),
        *make_assessment_history("B", [2023]),
        *make_assessment_history("C", [2020, 2022]),
        *make_assessment_history(None),
    ]
    assert collect_sorted_tuples(build(rows), "pid", *PRICE_COLUMNS) == [
        (None, None, None, None, None, 2023),
        ("A", 1000, 2020, 2021, 2022, 2023),
        ("B", None, None, None, None, 2023),
    ]


def test_adjusted_prices_omit_years_missing_assessment_or_rate(build):
    rates = {year: rate for year, rate in RATES.items() if year != 2022}
    stacked_df = panel.stack_adjusted_prices(
        build(make_assessment_history("A", [2020, 2022, 2023]), rates)
    )
    assert collect_sorted_tuples(stacked_df, "year", "adjusted_price") == [
        (2019, 1000),
        (2020, 1030),
        (2023, 1200),
    ]
    assert build(make_assessment_history("A"), rates={}).isEmpty()


@pytest.mark.parametrize(
    ("adjustment", "expected"), [("index", 1100), ("deflate", 1500)]
)
def test_index_and_deflate_adjustments(build, adjustment, expected):
    rows = [
        *make_assessment_history("A", [2020, 2023]),
        make_assessment("A", 2021, 1650),
    ]
    assert build(rows, adjustment=adjustment).first().adjusted_2021 == pytest.approx(
        expected
    )


def test_base_and_anchor_years_are_configurable(build):
    row = build(make_assessment_history("A"), base_year=2020, anchor_year=2021).first()
    assert (row.price_2020, row.price_2021) == (1000, 2021)


@pytest.mark.usefixtures("any_size")
def test_duplicate_pids_fan_out_for_any_duplicate_count(build):
    rows = [
        *make_assessment_history("twice") * 2,
        *make_assessment_history("late copies", [2023]) * 60,
        *make_assessment_history("early copies", [2021]) * 70,
        *make_assessment_history("early copies", [2020, 2023]),
    ]
    counts_df = build(rows).groupBy("pid", "price_2021").count()
    assert collect_sorted_tuples(counts_df) == [
        ("early copies", 2021, 70),
        ("late copies", None, 60),
        ("twice", 2021, 16),
    ]


def test_addresses_require_postal_area_and_default_civic_number_to_zero(build):
    rows = [
        make_assessment("A", 2023, to_civic_number=None),
        make_assessment("B", 2023, property_postal_code=None),
    ]
    assert collect_sorted_tuples(
        panel.select_property_addresses(build(rows)), "pid", "civic_number"
    ) == [("A", 0)]


def test_area_report_counts_all_rows_and_averages_non_null_prices(build):
    prices_by_area = {
        "Z0A": [1, 1, 1],
        "Z0B": [10, 20, 30, None],
        "z0b": [None] * 4,
        "Z0C": [20] * 4,
    }
    rows = [
        make_assessment(None, 2023, price, property_postal_code=f"{area} 1A1")
        for area in prices_by_area
        for price in prices_by_area[area]
    ]
    assert collect_sorted_tuples(reports.price_by_postal_area(build(rows))) == [
        ("Z0B", 4, 20.0, "0.0M", 2),
        ("Z0C", 4, 20.0, "0.0M", 3),
        ("z0b", 4, None, None, 1),
    ]


def test_roll_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, small_data
):
    plan = get_physical_plan(panel.stack_adjusted_prices(load_panel(spark, small_data)))
    assert (
        plan.count("In(report_year, [2020,2021,2022,2023])")
        == plan.count("ReadSchema")
        == 1
    )
    assert "narrative" not in plan and "street_name" not in plan

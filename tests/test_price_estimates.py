"""Test price and geo queries with no SQL equivalent against reference results or error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from lotledger.definitions import load_sql_definition
from lotledger.plans.geo import queries as geo
from lotledger.plans.prices import queries as prices
from lotledger.plans.prices.factors import run_factor_tests
from lotledger.plans.prices.history import summarise_improvements
from lotledger.plans.prices.segments import FEATURE_COLUMNS, segment_market
from lotledger.plans.quality.property_counts import (
    estimate_distinct_properties,
    update_sketches,
)
from lotledger.plans.quality.queries import distinct_counts_approx
from lotledger.sources.results import create_result_table
from lotledger.sources.tables import read_roll
from tests.support import (
    assert_same_rows,
    make_assessment,
    edit_distance,
    create_input_df,
    get_physical_plan,
    collect_dicts,
    run_duckdb_query,
    stored_plans,
    collect_sorted_tuples,
)


def query_to_pandas(data_dir, sql, *definition_names):
    return pd.DataFrame(run_duckdb_query(data_dir, sql, definition_names))


def test_approximate_medians_match_a_middle_value(spark, messy_data):
    sql = """SELECT year_built, list(price_2020 ORDER BY price_2020) FILTER (price_2020 NOTNULL)
             FROM price_panel WHERE fsa NOTNULL GROUP BY ALL"""
    groups = dict(
        row.values() for row in run_duckdb_query(messy_data, sql, ["price_panel"])
    )
    for year_built, n_priced, median in prices.median_by_year_built(
        spark, messy_data
    ).collect():
        values = groups.pop(year_built) or []
        assert n_priced == len(values)
        assert median in (
            values[(len(values) - 1) // 2 : len(values) // 2 + 1] or [None]
        )
    assert not groups


def test_approximate_percentiles_have_small_rank_errors(spark, messy_data):
    groups = defaultdict(list)
    sql = "SELECT * FROM priced_roll WHERE price NOTNULL AND report_year NOTNULL ORDER BY price"
    for row in run_duckdb_query(messy_data, sql, ["priced_roll"]):
        groups[row["report_year"], "all", None].append(row["price"])
        if row["fsa"] is not None:
            groups[row["report_year"], "fsa", row["fsa"]].append(row["price"])
    for row in prices.price_quantiles_approx(spark, messy_data).collect():
        values = groups.pop(row[:3])
        assert row.n_rows == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.002
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.002
    assert not groups


def test_full_and_incremental_distinct_counts_are_within_tolerance(
    spark, messy_data, tmp_path
):
    sql = "SELECT fsa, report_year, pid FROM priced_roll"
    pids_pdf = query_to_pandas(messy_data, sql, "priced_roll").dropna()
    estimates = collect_sorted_tuples(distinct_counts_approx(spark, messy_data))
    roll_df = read_roll(spark, messy_data)
    update_sketches(roll_df.where("report_year < 2024"), str(tmp_path))
    incremental_df = estimate_distinct_properties(
        update_sketches(roll_df.where("report_year > 2022"), str(tmp_path))
    )
    for result in (estimates, collect_sorted_tuples(incremental_df)):
        assert len(result) == pids_pdf.groupby(["fsa", "report_year"]).ngroups
        for fsa, year, n_rows, yearly_count, cumulative_count in result:
            area_pdf = pids_pdf[pids_pdf.fsa == fsa]
            assert n_rows == (area_pdf.report_year == year).sum()
            exact_counts = [
                area_pdf.pid[area_pdf.report_year.between(start, year)].nunique()
                for start in (year, 0)
            ]
            assert [yearly_count, cumulative_count] == pytest.approx(
                exact_counts, rel=0.05, abs=2
            )


def test_constant_quality_index_has_zero_mean_residual_per_year(spark, messy_data):
    index_pdf = (
        prices.constant_quality_index(spark, messy_data)
        .toPandas()
        .set_index("report_year")
    )
    prices_pdf = query_to_pandas(messy_data, load_sql_definition("positive_prices"))
    log_deflated_price = np.log(
        prices_pdf.price / prices_pdf.report_year.map(index_pdf.index_value)
    )
    residual = log_deflated_price - log_deflated_price.groupby(
        prices_pdf.pid
    ).transform("mean")
    assert residual.groupby(prices_pdf.report_year).mean().abs().max() < 1e-10
    assert index_pdf.index_value[2020] == 100
    assert index_pdf.n_pids.to_dict() == prices_pdf.report_year.value_counts().to_dict()


def test_market_segments_have_low_within_cluster_variance(spark, small_data):
    segments_pdf = prices.market_segments(spark, small_data).toPandas()
    features = segments_pdf[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("n_usable", [0, 3])
def test_segment_market_handles_identical_or_no_valid_rows(spark, n_usable):
    invalid_rows = [
        make_assessment("A", 2023, 0),
        make_assessment("B", 2023, year_built=0),
        {},
    ]
    roll_df = create_input_df(
        spark, "tax_report", invalid_rows + [make_assessment(None, 2023)] * n_usable
    )
    assert (
        collect_sorted_tuples(segment_market(roll_df), "segment") == [(0,)] * n_usable
    )


def test_hedonic_regression_matches_ols_with_area_dummies(spark, messy_data):
    sql = """SELECT fsa, 2023 - year_built AS age, coalesce(legal_type = 'STRATA', false) AS strata,
                    distance_km, ln(price) AS y
             FROM priced_roll r JOIN nearest_station_km n
                 ON n.civic_number = r.to_civic_number AND n.street_name = r.street_name
             WHERE report_year = 2023 AND price > 0 AND fsa NOTNULL
               AND year_built BETWEEN 1800 AND 2023"""
    training_pdf = query_to_pandas(messy_data, sql, "priced_roll", "nearest_station_km")
    terms = ["age", "distance_km", "strata"]
    design_matrix = np.hstack(
        [training_pdf[terms], pd.get_dummies(training_pdf.fsa)]
    ).astype(float)
    expected = zip(terms, np.linalg.lstsq(design_matrix, training_pdf.y)[0])
    result = collect_sorted_tuples(geo.hedonic_regression(spark, messy_data))
    assert result == [
        (term, pytest.approx(coef), len(training_pdf)) for term, coef in expected
    ]


def test_robust_distance_gradient_minimises_huber_loss(spark, small_data):
    sql = "SELECT * FROM address_prices JOIN nearest_station_km USING (civic_number, street_name)"
    prices_pdf = query_to_pandas(
        small_data, sql, "address_prices", "nearest_station_km"
    )
    fit = geo.robust_distance_gradient(spark, small_data).first()
    clipped_residuals = (
        np.log(prices_pdf.avg_price)
        - fit.intercept
        - fit.slope * prices_pdf.distance_km
    ).clip(-0.5, 0.5)
    assert fit.n_addresses == len(prices_pdf)
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * prices_pdf.distance_km).mean(),
    ] == pytest.approx([0, 0], abs=1e-9)


def test_street_suggestions_match_brute_force_search(spark, messy_data):
    def normalise_street(street):
        return street.strip(" ").encode().upper().decode()

    streets_by_number = defaultdict(set)
    for entry in run_duckdb_query(
        messy_data, load_sql_definition("registry_normalised")
    ):
        streets_by_number[entry["civic_number"]].add(entry["street_name"])
    expected = []
    sql = "SELECT DISTINCT to_civic_number, street_name FROM tax_report"
    for number, street in (row.values() for row in run_duckdb_query(messy_data, sql)):
        if (
            number is not None
            and street is not None
            and street not in streets_by_number[number]
        ):
            candidates = (
                (edit_distance(normalise_street(street), normalise_street(s)), s)
                for s in streets_by_number[number]
            )
            distance, best_match = min(
                (pair for pair in candidates if pair[0] <= 2), default=(None, None)
            )
            expected.append((number, street, best_match, distance))
    assert collect_sorted_tuples(geo.street_fuzzy_match(spark, messy_data)) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [prices.segment_price_statistics, prices.effective_tax_rates]
)
def test_exact_medians_scan_roll_once(spark, small_data, query):
    with stored_plans() as plans:
        plans.append(get_physical_plan(query(spark, small_data)))
    assert "".join(plans).count("tax_report.parquet]") == 1


def test_only_changes_to_recent_years_count_as_rebuilds_or_renovations(spark):
    changes = {
        ("rebuilt", 100): ({}, {"year_built": 2023}),
        ("renovated", 30): (
            {"big_improvement_year": 2000},
            {"big_improvement_year": 2022},
        ),
        ("renovated", 50): ({}, {"big_improvement_year": 2024}),
        ("corrected", 1): (
            {"big_improvement_year": 1965},
            {"big_improvement_year": 1973},
        ),
        ("corrected", 3): ({"year_built": 2023}, {"year_built": 2022}),
        ("none", 5): ({"year_built": 2023}, {"year_built": 2023}),
    }
    rows = []
    for (_, gain), (before, after) in changes.items():
        rows.append(make_assessment(f"P{gain}", 2023, 100, **before))
        rows.append(make_assessment(f"P{gain}", 2024, 100 + gain, **after))
    assert collect_sorted_tuples(
        summarise_improvements(create_input_df(spark, "tax_report", rows))
    ) == [
        (2024, "corrected", 2, 2),
        (2024, "none", 1, 5),
        (2024, "rebuilt", 1, 100),
        (2024, "renovated", 2, 40),
    ]


def test_factor_statistics_match_reference_formulas(spark, messy_data):
    stats_df = prices.price_factor_tests(spark, messy_data).drop(
        "p_value", "significant"
    )
    assert_same_rows(
        collect_dicts(stats_df),
        run_duckdb_query(messy_data, load_sql_definition("price_factor_statistics")),
    )


def test_tiny_p_values_are_accurate_and_single_group_factors_are_skipped(spark):
    rows = [(f"Z{price // 400}A", 1990, price, price) for price in range(1200)]
    schema = "fsa string, year_built int, price_2020 long, price_2023 long"
    panel_df = create_result_table(spark, rows, schema)
    area_result, age_result = sorted(run_factor_tests(panel_df).collect())
    # With two degrees of freedom, the chi-squared tail has a closed form.
    assert area_result.p_value == pytest.approx(
        np.exp(-area_result.h_statistic / 2), rel=1e-9, abs=0
    )
    assert 0 < area_result.p_value < 1e-200 and area_result.significant
    assert tuple(age_result) == ("year_built", 1200, 1, None, None, None, None)
    assert (
        collect_sorted_tuples(run_factor_tests(panel_df.limit(0)), "n_rows", "p_value")
        == [(0, None)] * 2
    )

"""Tests for exact-key and free-text geocoding."""

import shutil
import statistics

import pytest
from pyspark.sql import functions as F

from lotledger import StudySettings
from lotledger.cli import main
from lotledger.definitions import load_sql_definition
from lotledger.plans.geo import queries
from lotledger.plans.geo.free_text import search_addresses
from lotledger.plans.geo.geocoding import Gazetteer, geocode
from lotledger.plans.geo.registry import normalise_registry, suggest_streets
from lotledger.sources import schemas
from lotledger.sources.results import create_result_table
from lotledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    edit_distance,
    great_circle_km,
    get_physical_plan,
    collect_dicts,
    run_duckdb_query,
    stored_plans,
    collect_sorted_tuples,
)


def create_registry_df(spark, *rows):
    return normalise_registry(
        create_result_table(spark, rows, schemas.ADDRESS_REGISTRY.toDDL())
    )


def create_gazetteer(spark, *rows, **settings):
    gazetteer_df = create_result_table(spark, rows, schemas.GAZETTEER.toDDL())
    return Gazetteer.of(gazetteer_df, StudySettings(**settings))


@pytest.mark.usefixtures("any_size")
def test_geocode_uses_first_matching_tier(spark):
    registry_df = create_registry_df(
        spark,
        (1, "W ELM AV", "1, 1"),
        (1, "ELM AVE W", "2, 2"),
        (2, "OAK ST", "unknown"),
    )
    gazetteer = create_gazetteer(
        spark,
        ("address", "2 OAK ST, Elmtown", "xa", 9, 9),
        ("address", "3 OAK ST, Elmtown", "xa", 3, 3),
        ("address", "3 OAK ST, Elmtown", "xa", 3, 3),
        ("address", "4 OAK ST, Elmtown", "ca", 9, 9),
        ("postal", "Z0A 1A1", "xa", 4, 4),
        ("postal", "", "xa", 9, 9),
        ("fsa", "Z0A", "xa", 5, 5),
        city="Elmtown",
        country="xa",
    )
    rows = [
        (1, "ELM AVE W", "Z0A 1A1"),
        *((number, "OAK ST", "Z0A 1A1") for number in (2, 3, 4)),
        (5, None, "Z0A 9Z9"),
        (6, "OAK ST", ""),
    ]
    schema = "civic_number int, street_name string, property_postal_code string"
    geocoded_df = geocode(
        create_result_table(spark, rows, schema), registry_df, gazetteer
    )
    assert collect_sorted_tuples(geocoded_df, "civic_number", "lat", "tier") == [
        (1, 1, "registry"),
        (1, 2, "registry"),
        (2, None, "registry"),
        (3, 3, "address"),
        (4, 4, "postal"),
        (5, 5, "fsa"),
        (6, None, "unresolved"),
    ]


def test_free_text_search(spark):
    registry_df = create_registry_df(
        spark,
        (100, "W MAPLEWOOD AV", "10, 0"),
        (200, "W MAPLEWOOD AV", "20, 0"),
        (100, "E MAPLEWOOD AV", "70, 0"),
        (100, "ELM ST", "30, 0"),
        (100, "WEST BOULEVARD", "31, 0"),
        (5, "NORTH RD", "32, 0"),
        (7, "COURT ST", "33, 0"),
    )
    gazetteer = create_gazetteer(
        spark,
        ("address", "100 MAPLEWOOD AVE W, Port Averly", "ca", 11, 0),
        ("address", "7 BIRCH RD, Port Averly", "ca", 40, 0),
        ("postal", "Z0A 1A1", "ca", 50, 0),
        ("postal", "Z0W 1A1", "ca", 12, 0),
        ("fsa", "Z0A", "ca", 60, 0),
    )
    # The misspellings are synthetic test data.
    expected = {
        "West Maplewood Avenue 100, Port Averly": (10, "house"),
        "125 mapelwood ave. w": (12.5, "interpolated"),
        "900 W Maplewood Av": (20, "nearest_house"),
        "200 Maplewood": (20, "house"),
        "Maplewood Ave W": (15, "street"),
        "7 birch road": (40, "house"),
        "100 ELK ST z0a1a1": (50, "postal"),
        "100 ELM RD Z0A 9Z9": (60, "fsa"),
        "100 West Boulevard": (31, "house"),
        "5 NORTH RD": (32, "house"),
        "7 Court Street": (33, "house"),
        "100 Maplewood Ave Z0W 1A1": (10, "house"),
        "100 Maplewood Ave Z0A": (70, "house"),
        "": (None, "unresolved"),
        None: (None, "unresolved"),
    }
    searches_df = create_result_table(
        spark, [[text] for text in expected] * 2, "search_text string"
    )
    results = search_addresses(searches_df, registry_df, gazetteer).collect()
    assert len(results) == 2 * len(expected)
    assert {row.search_text: (row.lat, row.tier) for row in results} == expected


def test_held_out_addresses_geocode_near_true_coordinates(spark, data):
    registry_df = queries.registry_normalised(spark, data).dropna()
    is_held_out = F.pmod(F.xxhash64("civic_number", "street_name"), 5) == 0
    searches_df = registry_df.filter(is_held_out).select(
        F.lower(F.concat_ws(", ", "std_street", "civic_number")).alias("search_text"),
        F.struct("lat", "lon").alias("truth"),
    )
    results = search_addresses(
        searches_df, registry_df.filter(~is_held_out), create_gazetteer(spark)
    ).collect()
    errors_km = [
        great_circle_km(row.truth, (row.lat, row.lon)) for row in results if row.lat
    ]
    assert len(errors_km) > 0.95 * len(results)
    assert statistics.median(errors_km) < 0.05


def test_free_text_geocoding_resolves_most_unmatched_roll_addresses(spark, messy_data):
    results = queries.geocode_free_text(spark, messy_data).collect()
    assert len({row[:3] for row in results}) == len(results)
    assert all((row.lat is None) == (row.tier == "unresolved") for row in results)
    rows_with_street = [row for row in results if row.street_name]
    assert (
        statistics.mean(row.matched_street is not None for row in rows_with_street)
        > 0.9
    )


@pytest.mark.usefixtures("as_if_large")
def test_geocode_joins_registry_once(spark, small_data):
    registry_df = queries.registry_normalised(spark, small_data)
    schema = "civic_number int, street_name string, property_postal_code string"
    addresses_df = create_result_table(spark, [(1, "ELM ST", "Z0A 1A1")], schema)
    with stored_plans() as plans:
        plans.append(
            get_physical_plan(
                geocode(addresses_df, registry_df, create_gazetteer(spark))
            )
        )
    assert "".join(plans).count("address_registry.parquet]") == 1


def test_geocode_query_supports_city_override(spark, small_data, tmp_path):
    shutil.copytree(
        small_data, tmp_path / "data", ignore=shutil.ignore_patterns("gazetteer*")
    )
    (tmp_path / "data").chmod(0o755)
    new_lookup_key = F.replace("lookup_key", F.lit("Port Averly"), F.lit("Elmtown"))
    gazetteer_df = read_table(spark, small_data, "gazetteer").withColumn(
        "lookup_key", new_lookup_key
    )
    gazetteer_df.write.parquet(str(tmp_path / "data/gazetteer.parquet"))
    cli_args = [
        str(tmp_path / "data"),
        "--city=Elmtown",
        f"--output={tmp_path}/coverage",
    ]
    assert main(["query", "geocode_coverage", *cli_args], spark) == 0
    coverage = collect_dicts(spark.read.parquet(f"{tmp_path}/coverage"))
    assert_same_rows(
        coverage, run_duckdb_query(small_data, load_sql_definition("geocode_coverage"))
    )
    assert "address" in {row["tier"] for row in coverage}


def test_suggest_streets_handles_thousands_of_numbered_streets(spark):
    streets = [(n % 7, f"{n}TH ST") for n in range(1000, 4000)]
    registry_df = create_result_table(
        spark, streets, "civic_number int, street_name string"
    )
    # The misspellings are synthetic test data.
    typos = [
        (6, "1000TH S"),
        (0, "1000TH ST"),
        (3, "1234T SR"),
        (9, "1000TH ST"),
        (1, "ELM ST"),
    ]
    roll_rows = [*((number, street.lower()) for number, street in streets), *typos]
    roll_df = create_result_table(
        spark, roll_rows, "to_civic_number int, street_name string"
    )
    expected = [(number, street.lower(), street, 0) for number, street in streets]
    for number, typo in typos:
        candidates = (
            (edit_distance(typo, street), street)
            for n, street in streets
            if n == number
        )
        distance, best_match = min(
            (pair for pair in candidates if pair[0] <= 2), default=(None, None)
        )
        expected.append((number, typo, best_match, distance))
    assert collect_sorted_tuples(suggest_streets(roll_df, registry_df)) == sorted(
        expected
    )


def test_most_address_searches_match_a_street(spark, small_data):
    results = queries.geocode_searches(spark, small_data).collect()
    searches_df = read_table(spark, small_data, "address_searches")
    assert sorted((row.search_id,) for row in results) == collect_sorted_tuples(
        searches_df, "search_id"
    )
    assert statistics.mean(row.matched_street is not None for row in results) > 0.8

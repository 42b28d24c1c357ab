"""Tests for column expressions against hand-computed values."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from lotledger.functions import address_text, addresses, geometry, text
from lotledger.functions.fields import split_fields
from lotledger.functions.statistics import ForecastErrors, LineFit, correlation_p_value
from lotledger.sources.results import create_result_table
from tests.support import great_circle_km


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        df = create_result_table(
            spark, [[value] for value in cases], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_parse_number_accepts_only_plain_decimals(check):
    invalid_cases = dict.fromkeys(["1e3", "NaN", "1,5", "1\n", "", None])
    check(text.parse_number, {" -1.5 ": -1.5, "+2": 2.0, **invalid_cases})


def test_parse_number_requires_values_to_fit_type_without_rounding(check):
    integer_cases = {"007": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}
    check(lambda value: text.parse_number(value, IntegerType()), integer_cases)
    decimal_cases = {
        "12.5": Decimal("12.50"),
        "12.505": None,
        "10000000000": None,
        "$1": None,
    }
    check(lambda value: text.parse_number(value, DecimalType(12, 2)), decimal_cases)


def test_parse_date_accepts_only_valid_iso_dates(check):
    cases = {
        " 2020-02-29 ": 2020,
        "2019-02-29": None,
        "2019-13-01": None,
        "2019-1-1": None,
    }
    check(lambda value: F.year(text.parse_date(value)), cases)


def test_millions_label_rounds_half_away_from_zero(check):
    cases = {
        2_340_000.0: "2.3M",
        1_250_000.0: "1.3M",
        -150_000.0: "-0.2M",
        4.2e9: "4200.0M",
    }
    check(text.millions_label, {**cases, 0.0: "0.0M", None: None}, "double")


def test_registry_street_names_are_normalised_to_roll_spelling(check):
    cases = {
        "W 8TH AV": "8TH AVE W",
        "E ELM PLACE": "ELM PL E",
        "TOWN SQUARE": "TOWN SQ",
        "MARKETPLACE": "MARKETPL",
        "W  ELM AVE": " ELM AVE W",
    }
    unchanged = ["N OAK ST", "w elm av", "ELM AV ", "ELM AV\n", "WEST ST", None]
    check(
        addresses.roll_spelling, {**cases, **{street: street for street in unchanged}}
    )


def test_postal_codes_are_standardised_or_null_if_invalid(check):
    valid_cases = dict.fromkeys(["z0a4s6", " Z 0A  4S6 ", "Z0A 4S6"], "Z0A 4S6")
    invalid_cases = dict.fromkeys(["Z0A", "Z0A-4S6", "É0A 4S6", "Z0A 4S6\n", "", None])
    check(addresses.standard_postal_code, {**valid_cases, **invalid_cases})


def test_parse_point_parses_coordinates_independently(check):
    cases = {
        "49.25, -123.1": (49.25, -123.1),
        "49.25": (49.25, None),
        "x, 1": (None, 1.0),
    }
    check(
        geometry.parse_point,
        {**cases, "49.25,-123.1": (None, None), None: (None, None)},
    )


def test_split_fields_requires_valid_quoting(check):
    valid_cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;""b""";""': ['a;"b"', ""],
        '"""";x': ['"', "x"],
    }
    check(
        split_fields,
        {**valid_cases, **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a";"'])},
    )


def test_free_text_address_variants_parse_to_same_parts(check):
    variants = [
        "603 CÔTÉ AVE E",
        "603 east cote avenue, Port Averly z0a4s6",
        "Cote Av. E. 603",
        "Unit 12, 603 E COTE AV",
        "12-603 COTE AVE E Z0A",
    ]
    cases = dict.fromkeys(variants, (603, "COTE", "AVE E"))
    cases.update({"0 E 8TH ST": (None, "8TH", "ST E"), "": (None, "", "")})

    def parse_address(value):
        tokens = address_text.tokenise_address(
            address_text.normalise_address_text(value), "Port Averly"
        )
        return F.struct(*address_text.parse_street_parts(tokens))

    check(parse_address, cases)


def test_postal_codes_are_extracted_from_free_text(check):
    cases = {
        "1 ELM ST Z0A4S6": "Z0A 4S6",
        "Z0A  4S6 ELM": "Z0A 4S6",
        "ELM Z0A": "Z0A",
        "ELM": None,
    }
    check(address_text.postal_code_in, cases)


@pytest.mark.parametrize(
    ("a", "b"),
    [((47, -140), (47.1, -140.2)), ((0, 179.9), (0, -179.9)), ((10, 0), (-10, 180))],
)
def test_great_circle_distance(spark, a, b):
    df = create_result_table(
        spark, [(*a, *b)], "lat double, lon double, lat2 double, lon2 double"
    )
    distance = geometry.great_circle_km(
        geometry.point(), geometry.point("lat2", "lon2")
    )
    assert df.select(distance).first()[0] == pytest.approx(great_circle_km(a, b))


def fit(spark, points):
    line = LineFit(F.col("x"), F.col("y"))
    df = create_result_table(spark, points, "x double, y double")
    return tuple(
        df.agg(line.slope, line.intercept, line.correlation, line.p_value).first()
    )


def test_line_fit(spark):
    result = fit(spark, [(1, 2), (2, 4), (3, 5), (4, 9)])
    assert result == pytest.approx((2.2, -0.5, 0.964764, 0.035236), abs=1e-6)


def test_line_fit_is_null_where_undefined(spark):
    assert fit(spark, []) == (None, None, None, None)
    assert fit(spark, [(0.1, y) for y in range(30)]) == (None, None, None, None)
    assert fit(spark, [(x, 0.1) for x in range(30)]) == (
        0.0,
        pytest.approx(0.1),
        None,
        None,
    )
    assert fit(spark, [(0, 0), (1, 2)]) == (2.0, 0.0, 1.0, None)


def integrate_t_tail(r, n):
    """Compute the two-sided p-value by integrating r's density, proportional to (1 - r^2)^((n - 4) / 2)."""
    log_scale = math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2) - math.lgamma(0.5)
    steps = 200_000
    width = min(1 - r, 60 / (n * r)) / steps
    midpoints = (r + (i + 0.5) * width for i in range(steps))
    densities = (
        math.exp(log_scale + (n - 4) / 2 * math.log1p(-x * x)) for x in midpoints
    )
    return 2 * width * sum(densities)


@pytest.mark.parametrize(
    ("r", "n"), [(0.3, 20), (0.0092, 1_000_002), (0.5, 4_500), (1e-4, 10**9)]
)
def test_small_p_values_match_numerical_integration(spark, r, n):
    p_value = spark.range(1).select(correlation_p_value(F.lit(r), F.lit(n))).first()[0]
    assert p_value == pytest.approx(integrate_t_tail(r, n), rel=1e-5, abs=0)


def test_p_value_is_zero_when_negligible(spark):
    assert (
        spark.range(1).select(correlation_p_value(F.lit(0.5), F.lit(4_850))).first()[0]
        == 0
    )


def test_forecast_errors(spark):
    errors = ForecastErrors(F.col("truth"), F.col("guess"))
    df = create_result_table(
        spark, [(1, 2), (3, 0), (None, 50)], "truth long, guess long"
    )
    metrics = df.agg(errors.bias, errors.mae, errors.rmse, errors.r2).first()
    assert tuple(metrics) == pytest.approx((-1, 2, math.sqrt(5), -4))
    assert df.filter("truth = 1").agg(errors.r2).first()[0] is None

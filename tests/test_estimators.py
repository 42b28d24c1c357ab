"""Tests for regression, density estimation and text similarity against reference computations."""

import math
import random

import numpy as np
import pytest

from lotledger.operators.density import estimate_kernel_densities
from lotledger.operators.regression import (
    HuberLine,
    fit_huber_line,
    fit_period_effects,
    fit_within_group_slopes,
)
from lotledger.operators.similarity import find_similar_texts
from lotledger.sources.results import create_result_table
from tests.support import edit_distance, collect_sorted_tuples


def one_hot_encode(labels):
    return (np.array(labels)[:, None] == np.unique(labels)).astype(float)


def test_within_group_slopes_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 9, 200)
    a = rng.normal(size=200)
    b = rng.normal(size=200) * 1e4
    y = groups + 2 * a + rng.normal(size=200)
    df = create_result_table(
        spark, zip(groups, a, b, y), "g long, a double, b double, y double"
    )
    expected = np.linalg.lstsq(np.column_stack([a, b, one_hot_encode(groups)]), y)[0][
        :2
    ]
    assert fit_within_group_slopes(df, "g", ["a", "b"], "y") == (
        200,
        pytest.approx(expected),
    )


@pytest.mark.parametrize("b", ["g * 0.1", "a * 0.3 + g"])
def test_slopes_are_none_for_collinear_or_empty_input(spark, b):
    df = spark.range(90).selectExpr(
        "id % 3 AS g", "sin(id) AS a", f"{b} AS b", "cos(id) AS y"
    )
    assert fit_within_group_slopes(df, "g", ["a", "b"], "y") == (90, None)
    assert fit_within_group_slopes(df.limit(0), "g", ["a", "b"], "y") == (0, None)


def test_period_effects_match_dummy_variable_regression(spark):
    rng = random.Random(2)
    connected_rows = [
        (unit, year, unit + year / 10 + rng.random())
        for unit in range(40)
        for year in rng.sample(range(5), rng.randint(1, 5))
    ]
    disconnected_rows = [(98, 8, 1.0), (98, 9, 2.0), (99, 7, 1.0)]
    df = create_result_table(
        spark, connected_rows + disconnected_rows, "unit int, year int, value double"
    )
    units, years, values = zip(*connected_rows)
    design = np.column_stack([one_hot_encode(years)[:, 1:], one_hot_encode(units)])
    expected = [0.0, *np.linalg.lstsq(design, values)[0][:4]]

    effects = fit_period_effects(df, "unit", "year", "value", base=0)
    assert [effects[year][1] for year in range(5)] == pytest.approx(expected)
    assert [effects[year][0] for year in range(5)] == [
        years.count(year) for year in range(5)
    ]
    assert [effects[year] for year in (7, 8, 9)] == [(1, None)] * 3
    assert fit_period_effects(df, "unit", "year", "value", base=7)[7] == (1, 0.0)
    assert {
        e for _, e in fit_period_effects(df, "unit", "year", "value", base=6).values()
    } == {None}


@pytest.mark.parametrize(("n", "noise"), [(300, 0.3), (40, 30.0)])
def test_huber_line_minimises_loss(spark, n, noise):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 5, n)
    y = 14 - 0.2 * x + noise * rng.standard_cauchy(n)
    line = fit_huber_line(
        create_result_table(spark, zip(x, y), "x double, y double"), "x", "y", 0.5
    )
    residuals = y - line.intercept - line.slope * x
    clipped_residuals = np.clip(residuals, -0.5, 0.5)
    assert [clipped_residuals.mean(), (clipped_residuals * x).mean()] == pytest.approx(
        [0, 0], abs=1e-9
    )
    loss = np.where(
        abs(residuals) <= 0.5, residuals**2 / 2, 0.5 * abs(residuals) - 0.125
    )
    assert line.mean_loss == pytest.approx(loss.mean())


def test_huber_line_requires_two_distinct_x_values(spark):
    df = create_result_table(spark, [(1, 1), (1, 2)], "x double, y double")
    assert fit_huber_line(df, "x", "y", 0.5) == HuberLine(2)


def test_densities_match_exact_gaussian_kde(spark):
    values = np.array(
        [*np.random.default_rng(4).normal(100, 15, 200), *[100.0] * 30, -40.0]
    )
    df = create_result_table(
        spark, [(value, 0.1) for value in values], "a double, b double"
    )
    grid = range(0, 1001, 10)
    curves = collect_sorted_tuples(
        estimate_kernel_densities(df, {"varied": "a", "constant": "b"}, grid, 0.5)
    )
    bandwidth = 0.5 * values.std(ddof=1) * len(values) ** -0.2
    assert [x for x, _, _ in curves] == list(grid)
    for x, varied, constant in curves:
        expected = (
            np.exp(-0.5 * ((x - values) / bandwidth) ** 2).mean()
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        assert varied == pytest.approx(
            expected if expected >= 1e-300 else 0, rel=1e-9, abs=0
        )
        assert constant is None


def test_finds_all_similar_texts_regardless_of_length(spark):
    # Generate random strings and corrupt them to get pairs with small edit distances.
    rng = random.Random(5)
    alphabet = "AB é\N{HOUSE BUILDING}"

    def corrupt(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 9, 14, *range(45, 53), 90]
    reference_texts = {
        "".join(rng.choices(alphabet, k=n)) for n in lengths for _ in range(2)
    }
    query_texts = {corrupt(text) for text in sorted(reference_texts) for _ in range(6)}
    result_df = find_similar_texts(
        create_result_table(
            spark, [[text] for text in [*query_texts, None]], "written string"
        ),
        create_result_table(
            spark, [[text] for text in reference_texts], "listed string"
        ),
        max_edits=2,
    )
    candidates = (
        (a, b)
        for a in query_texts
        for b in reference_texts
        if abs(len(a) - len(b)) <= 2
    )
    pairs = ((a, b, edit_distance(a, b)) for a, b in candidates)
    assert collect_sorted_tuples(result_df) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )

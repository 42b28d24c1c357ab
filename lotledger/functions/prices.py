"""Column expressions for assessment roll prices and inflation adjustment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def current_price() -> Column:
    """Sum the row's current-year land and improvement values; null if either is missing."""
    return F.col("current_land_value") + F.col("current_improvement_value")


def previous_price() -> Column:
    """Sum the row's previous-year land and improvement values; null if either is missing."""
    return F.col("previous_land_value") + F.col("previous_improvement_value")


def max_price_in_year(price: Column, year: int) -> Column:
    """Return an aggregate for a group's maximum price in the given report year."""
    return F.max(F.when(F.col("report_year") == year, price))


def is_studied_zoning(excluded: Sequence[str]) -> Column:
    """Check that the zoning classification is non-null and not excluded. Never returns null."""
    zoning = F.col("zoning_classification")
    return zoning.isNotNull() & ~zoning.isin(list(excluded))


def percent_change(value: Column, base: Column) -> Column:
    """Compute the percentage change from ``base`` to ``value``; null if the base is zero."""
    return F.try_divide(value - base, base) * 100


def inflate(price: Column, rate: Column) -> Column:
    """Adjust a base-year price for ``rate`` percent inflation."""
    return price * (1 + rate / 100)


def deflate(price: Column, rate: Column) -> Column:
    """Convert a nominal price to base-year dollars, given ``rate`` percent inflation."""
    return price / (1 + rate / 100)

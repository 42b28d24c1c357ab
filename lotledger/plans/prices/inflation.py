"""Cumulative inflation from a monthly consumer price index (CPI).

The CPI table has the month in its first column and one series in each of the others, all as
strings. Prices are adjusted with the first series unless another is configured.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.functions.text import parse_date, parse_number
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table
from lotledger.sources.tables import require_columns

# Percentage inflation since the base year, for each later study year that has data.
# There are only a few rates, so they are inlined as literals to avoid a join.
Rates = Mapping[int, float]


def compute_rates_by_series(
    cpi: DataFrame, series: Sequence[str], settings: StudySettings = DEFAULTS
) -> dict[str, Rates]:
    """Compute each year's cumulative inflation since the base year for each CPI series.

    A year's CPI level is the mean of the rows whose date and value parse, so notes and blanks are
    ignored and a partial year uses its available months. A series is omitted if its base-year
    level is missing or zero.
    """
    year = F.year(parse_date(F.col(cpi.columns[0]).cast("string"))).alias("year")
    means = (
        F.avg(parse_number(F.col(name).cast("string"))).alias(name) for name in series
    )
    yearly = cpi.groupBy(year).agg(*means)
    rows = yearly.filter(
        F.col("year").between(settings.base_year, settings.anchor_year)
    ).collect()

    rates = {}
    for name in series:
        levels = {row.year: row[name] for row in rows if row[name] is not None}
        base_level = levels.pop(settings.base_year, None)
        if base_level:
            rates[name] = {
                report_year: (level - base_level) / base_level * 100
                for report_year, level in levels.items()
            }
    return rates


def inflation_rates(cpi: DataFrame, settings: StudySettings = DEFAULTS) -> Rates:
    """Compute rates for the configured series. Raise if its base-year level is missing or zero."""
    if len(cpi.columns) < 2:
        raise InputError(
            "the price index needs a column of dates and a column of values"
        )
    series = settings.cpi_series or cpi.columns[1]
    require_columns(cpi, [series], "the price index")
    rates_by_series = compute_rates_by_series(cpi, [series], settings)
    if series not in rates_by_series:
        raise InputError(
            f"the level of {series} in the base year {settings.base_year} is missing or zero"
        )
    return rates_by_series[series]


def rates_to_table(spark: SparkSession, rates: Rates) -> DataFrame:
    """The few rates as ``(year, inflation_rate)``, in one partition so that they make one file."""
    table = create_result_table(
        spark, sorted(rates.items()), "year int, inflation_rate double"
    )
    return table.coalesce(1)


def rates_from_table(table: DataFrame, settings: StudySettings = DEFAULTS) -> Rates:
    """The report years' rates in a ``(year, inflation_rate)`` table, whose values may be text."""
    require_columns(table, ["year", "inflation_rate"], "the table of inflation rates")
    rate = F.col("inflation_rate").try_cast("double")
    rate_ranges = (
        table.groupBy(F.col("year").try_cast("int").alias("year"))
        .agg(F.min(rate).alias("lowest"), F.max(rate).alias("highest"))
        .filter(F.col("year").isin(*settings.report_years))
        .dropna()
        .collect()
    )
    conflicting_years = sorted(
        row.year for row in rate_ranges if row.lowest != row.highest
    )
    if conflicting_years:
        raise InputError(
            f"the table of inflation rates has several rates for {conflicting_years}"
        )
    return {row.year: row.lowest for row in rate_ranges}

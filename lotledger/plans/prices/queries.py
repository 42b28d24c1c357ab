"""Price analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.data_folder import load_panel
from lotledger.plans.prices import (
    distribution,
    history,
    indices,
    panel,
    reports,
    segments,
)
from lotledger.plans.prices.factors import run_factor_tests
from lotledger.plans.prices.inflation import compute_rates_by_series
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise, scratch_path
from lotledger.sources.tables import read_roll, read_table, store


def adjusted_prices_long(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return inflation-adjusted base-year prices, one row per property and year."""
    return panel.stack_adjusted_prices(load_panel(spark, data_dir, settings), settings)


def deflated_prices(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each year's price in base-year dollars, with the real gain since the base year."""
    return panel.compute_real_prices(load_panel(spark, data_dir, settings), settings)


def year_built_report(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the mean price by construction year, ordered and labelled for a line chart."""
    return reports.price_by_year_built(load_panel(spark, data_dir, settings), settings)


def fsa_price_report(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the mean price per postal area that meets the minimum row count, cheapest first."""
    return reports.price_by_postal_area(load_panel(spark, data_dir, settings), settings)


def median_by_year_built(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the approximate median price by construction year."""
    return reports.median_price_by_year_built(
        load_panel(spark, data_dir, settings), settings
    )


def price_factor_tests(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Test the significance and effect size of construction year and postal area on price."""
    return run_factor_tests(load_panel(spark, data_dir, settings), settings)


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one price per property and year to ``output`` or scratch space, partitioned by year."""
    prices = history.build_long_prices(read_roll(spark, data_dir))
    return store(prices, output or scratch_path(spark, "price_history"), "year")


def price_pivot(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Pivot prices by year up to the forecast year, one row per active or retired property."""
    years = range(settings.report_years[0], settings.forecast_year + 1)
    return history.pivot_prices(read_roll(spark, data_dir), years)


def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's price change since its previous assessment."""
    return history.compute_price_changes(read_roll(spark, data_dir))


def top_gainers_by_fsa(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the ten properties with the largest price increase in each postal area."""
    return history.find_top_gainers(read_roll(spark, data_dir), settings=settings)


def rezoning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transitions between zoning classes, with the typical price change of each."""
    return history.summarise_zoning_changes(read_roll(spark, data_dir))


def renovation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical price change after a rebuild, a major renovation, or neither."""
    return history.summarise_improvements(read_roll(spark, data_dir))


def fsa_price_index(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute a chained price index for each postal area."""
    return indices.compute_chained_area_index(read_roll(spark, data_dir), settings)


def constant_quality_index(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute a citywide price index with property fixed effects."""
    return indices.compute_fixed_effects_index(read_roll(spark, data_dir), settings)


def segment_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price mean, exact median, spread and range by year, zoning class and legal type."""
    return distribution.compute_segment_statistics(read_roll(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per year, citywide and for each postal area."""
    return distribution.compute_price_percentiles(read_roll(spark, data_dir))


def price_outliers(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Find assessments that are price outliers for their year, postal area and legal type."""
    return distribution.find_price_outliers(
        read_roll(spark, data_dir), settings=settings
    )


def unit_rank_in_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strata unit's price rank within its site and its share of the site's value."""
    return distribution.rank_strata_units(read_roll(spark, data_dir))


def land_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise land and building values by decade of construction."""
    return distribution.compute_land_shares(read_roll(spark, data_dir))


def effective_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax levied per 1,000 dollars of price, by year and zoning class."""
    return distribution.compute_tax_rates(read_roll(spark, data_dir))


def market_segments(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Cluster properties into six segments by price level, land share and age."""
    return segments.segment_market(read_roll(spark, data_dir), settings=settings)

"""Per-property price history, built directly from the roll for all zoning classes.

Unlike the panel, these tables first deduplicate to the highest price per pid and year, so
duplicate rows have no effect and each pid has at most one row per year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import postal_area
from lotledger.functions.prices import (
    current_price,
    max_price_in_year,
    percent_change,
    previous_price,
)
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.ordering import top_n_per_group
from lotledger.plans.prices.panel import price_column
from lotledger.settings import DEFAULTS, EARLIEST_YEAR_BUILT, StudySettings
from lotledger.sources.scratch import materialise


def get_reported_prices(roll: DataFrame) -> DataFrame:
    """Return each pid's yearly price from that year's roll (``current``) and the next (``previous``)."""
    null_price = F.lit(None).cast("bigint")

    def build_price_struct(year: Column, current: Column, previous: Column) -> Column:
        return F.struct(
            year.alias("year"), current.alias("current"), previous.alias("previous")
        )

    price_structs = F.array(
        build_price_struct(F.col("report_year"), current_price(), null_price),
        build_price_struct(F.col("report_year") - 1, null_price, previous_price()),
    )
    return (
        roll.filter(F.col("pid").isNotNull() & F.col("report_year").isNotNull())
        .select("pid", F.inline(price_structs))
        .groupBy("pid", "year")
        .agg(F.max("current").alias("current"), F.max("previous").alias("previous"))
    )


def build_long_prices(roll: DataFrame) -> DataFrame:
    """Return one price per pid and year, backfilling gaps from the next year's previous values."""
    origin = F.when(F.col("current").isNotNull(), "current").otherwise("previous")
    price = F.coalesce("current", "previous")
    prices = get_reported_prices(roll).select(
        "pid", "year", price.alias("price"), origin.alias("origin")
    )
    return prices.filter(F.col("price").isNotNull())


def pivot_prices(roll: DataFrame, report_years: range) -> DataFrame:
    """Pivot to one row per pid in ``report_years``, with prices for those years and the one before."""
    first_year = report_years[0]
    prices = {first_year - 1: max_price_in_year(previous_price(), first_year)}
    prices.update(
        {year: max_price_in_year(current_price(), year) for year in report_years}
    )
    non_null_count = sum(
        F.col(price_column(year)).isNotNull().cast("int") for year in prices
    )
    return (
        roll.filter(F.col("pid").isNotNull() & F.col("report_year").isin(*report_years))
        .groupBy("pid")
        .agg(*(price.alias(price_column(year)) for year, price in prices.items()))
        .withColumn("n_prices", non_null_count)
    )


def positive_prices(roll: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the highest positive ``price`` per pid and report year, plus any ``extra_aggs``."""
    is_valid = (
        F.col("pid").isNotNull()
        & F.col("report_year").isNotNull()
        & (current_price() > 0)
    )
    return (
        roll.filter(is_valid)
        .groupBy("pid", "report_year")
        .agg(F.max(current_price()).alias("price"), *extra_aggs)
    )


def with_prior_assessment(yearly: DataFrame, *columns: str) -> DataFrame:
    """Add lagged ``prior_year`` and ``prior_<column>`` values, dropping each pid's first row."""
    window = Window.partitionBy("pid").orderBy("report_year")
    lag_cols = {f"prior_{name}": F.lag(name).over(window) for name in columns}
    lagged = yearly.withColumns(
        {"prior_year": F.lag("report_year").over(window), **lag_cols}
    )
    return lagged.filter(F.col("prior_year").isNotNull())


def with_prior_year(yearly: DataFrame, *columns: str) -> DataFrame:
    """Apply ``with_prior_assessment`` and keep only pairs of consecutive years."""
    return with_prior_assessment(yearly, *columns).filter(
        F.col("report_year") - 1 == F.col("prior_year")
    )


def compute_price_changes(roll: DataFrame) -> DataFrame:
    """Compute the total and annualised price change since each pid's previous assessment."""
    price = F.col("price")
    prior_price = F.col("prior_price")
    years_apart = F.col("report_year") - F.col("prior_year")
    return with_prior_assessment(positive_prices(roll), "price").withColumns(
        {
            "change_pct": percent_change(price, prior_price),
            "annual_pct": (F.pow(price / prior_price, 1 / years_apart) - 1) * 100,
        }
    )


def find_top_gainers(
    roll: DataFrame, n: int = 10, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each area's top ``n`` properties by percentage gain from first to last report year."""
    start_year = settings.report_years[0]
    end_year = settings.anchor_year
    is_valid = F.col("pid").isNotNull() & (current_price() > 0)
    start_col = price_column(start_year)
    end_col = price_column(end_year)
    gains = (
        roll.filter(is_valid & F.col("report_year").isin(start_year, end_year))
        .groupBy("pid")
        .agg(
            max_price_in_year(current_price(), start_year).alias(start_col),
            max_price_in_year(current_price(), end_year).alias(end_col),
            F.min(F.when(F.col("report_year") == end_year, postal_area())).alias("fsa"),
        )
        .dropna()
        .withColumn("gain_pct", percent_change(F.col(end_col), F.col(start_col)))
    )
    ranked = top_n_per_group(
        gains, ["fsa"], [F.desc("gain_pct"), "pid"], n, "gain_rank"
    )
    return ranked.select("fsa", "gain_rank", "pid", start_col, end_col, "gain_pct")


def summarise_zoning_changes(roll: DataFrame) -> DataFrame:
    """Compute the property count and median price change per year and zoning transition."""
    zoning = F.col("zoning_classification")
    zoning_at_max_price = F.min(F.struct(-current_price(), zoning))[
        "zoning_classification"
    ]
    yearly = positive_prices(
        roll.filter(zoning.isNotNull()), zoning_at_max_price.alias("zoning")
    )
    changes = with_prior_year(yearly, "price", "zoning").select(
        "report_year",
        F.col("prior_zoning").alias("from_zoning"),
        F.col("zoning").alias("to_zoning"),
        percent_change(F.col("price"), F.col("prior_price")).alias("change_pct"),
    )
    return _aggregate_median_change(changes)


def summarise_improvements(roll: DataFrame, max_lag_years: int = 2) -> DataFrame:
    """Compute the yearly median price change of rebuilt, renovated and unchanged properties.

    A property counts as rebuilt or renovated when its year built or major improvement year is
    newly populated or increases, and is at most ``max_lag_years`` before the report year. Any
    other change to these years is treated as a data correction and reported as ``corrected``.
    """
    year_cols = {"rebuilt": "year_built", "renovated": "big_improvement_year"}

    def max_valid_year(name: str) -> Column:
        is_valid = F.col(name).between(EARLIEST_YEAR_BUILT, F.col("report_year"))
        return F.max(F.when(is_valid, F.col(name))).alias(name)

    yearly = positive_prices(roll, *map(max_valid_year, year_cols.values()))

    def is_new_work(name: str) -> Column:
        is_later = F.col(name) > F.coalesce(f"prior_{name}", F.lit(0))
        return is_later & (F.col(name) >= F.col("report_year") - max_lag_years)

    work_labels = (
        F.when(is_new_work(name), label) for label, name in year_cols.items()
    )
    is_unchanged = F.least(
        *(F.col(name).eqNullSafe(F.col(f"prior_{name}")) for name in year_cols.values())
    )
    changes = with_prior_year(yearly, "price", *year_cols.values()).select(
        "report_year",
        F.coalesce(
            *work_labels, F.when(is_unchanged, "none").otherwise("corrected")
        ).alias("work"),
        percent_change(F.col("price"), F.col("prior_price")).alias("change_pct"),
    )
    return _aggregate_median_change(changes)


def _aggregate_median_change(changes: DataFrame) -> DataFrame:
    """Compute the row count and median ``change_pct``, grouped by all other columns."""
    group_cols = [name for name in changes.columns if name != "change_pct"]
    return aggregate_with_median(
        materialise(changes),
        group_cols,
        "change_pct",
        "median_change_pct",
        F.count("*").alias("n_pids"),
    )

"""Chart-ready aggregations of the panel by construction year and by postal area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import millions_label
from lotledger.operators.ordering import number_rows
from lotledger.plans.prices.panel import price_column, filter_with_postal_area
from lotledger.settings import DEFAULTS, StudySettings

# The relative rank error of the approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 5_000


def price_by_year_built(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the first report year's mean price per earlier construction year, oldest first."""
    year = settings.report_years[0]
    avg_prices = (
        filter_with_postal_area(panel)
        .filter(F.col("year_built") < year)
        .groupBy("year_built")
        .agg(F.avg(price_column(year)).alias("avg_price"))
    )
    return _format_for_chart(avg_prices, "year_built")


def price_by_postal_area(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the mean anchor-year price per postal area, cheapest first.

    An area needs at least ``settings.min_group_rows`` rows, including those with a null price.
    """
    avg_prices = (
        filter_with_postal_area(panel)
        .groupBy("fsa")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(price_column(settings.anchor_year)).alias("avg_price"),
        )
        .filter(F.col("n_rows") >= settings.min_group_rows)
    )
    return _format_for_chart(avg_prices, "avg_price", "fsa")


def median_price_by_year_built(
    panel: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the first report year's approximate median price by construction year.

    Unlike the mean, the median is robust to outliers.
    """
    price = price_column(settings.report_years[0])
    return (
        filter_with_postal_area(panel)
        .groupBy("year_built")
        .agg(
            F.count(price).alias("n_priced"),
            F.percentile_approx(price, 0.5, _MEDIAN_ACCURACY).alias("median_price"),
        )
    )


def _format_for_chart(avg_prices: DataFrame, *order_by: str) -> DataFrame:
    labelled = avg_prices.withColumn("label", millions_label(F.col("avg_price")))
    return number_rows(labelled, order_by, "sort_position")

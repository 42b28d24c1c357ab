"""Price distributions by year, area, site and property type.

These functions use the roll directly, without filtering by zoning class or deduplicating rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.addresses import postal_area
from lotledger.functions.prices import current_price
from lotledger.operators.medians import compute_medians
from lotledger.operators.ordering import rank_descending
from lotledger.operators.skew import equi_join, join_lookup
from lotledger.plans.prices.scopes import aggregate_city_and_areas
from lotledger.settings import DEFAULTS, EARLIEST_YEAR_BUILT, StudySettings
from lotledger.sources.scratch import materialise

PERCENTILES = (10, 50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def filter_priced_rows(roll: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``price`` and ``fsa``, and drop rows with a null report year, price or required column."""
    df = roll.withColumns({"price": current_price(), "fsa": postal_area()})
    for name in ("report_year", "price", *required_cols):
        df = df.filter(F.col(name).isNotNull())
    return df


def compute_segment_statistics(roll: DataFrame) -> DataFrame:
    """Roll up price statistics by year (depth 1), zoning class (2) and legal type (3).

    A null category forms its own segment; ``depth`` distinguishes it from a subtotal's null.
    """
    rollup_cols = ["report_year", "zoning_classification", "legal_type"]
    depth = F.col("depth")
    segments = (
        filter_priced_rows(roll)
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(len(rollup_cols)))))
        .select(
            depth,
            *(
                F.when(depth > i, F.col(name)).alias(name)
                for i, name in enumerate(rollup_cols)
            ),
            "price",
        )
    )
    group_cols = ["depth", *rollup_cols]
    weight = F.col("count")
    counts = materialise(segments.groupBy(*group_cols, "price").count())
    medians = materialise(
        compute_medians(counts, group_cols, "price", "median_price", weight="count")
    )
    # The median is within one standard deviation of the mean, so centring on it avoids
    # catastrophic cancellation in the variance.
    deviation = F.col("price") - F.col("median_price")
    first_moment, second_moment = (
        F.sum(weight * deviation**power) / F.sum(weight) for power in (1, 2)
    )
    with_medians = join_lookup(counts, medians, group_cols, null_safe=True)
    statistics = with_medians.groupBy(*group_cols, "median_price").agg(
        F.sum(weight).alias("n_rows"),
        (F.col("median_price") + first_moment).alias("mean_price"),
        F.sqrt(second_moment - first_moment**2).alias("stddev_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    stat_cols = [f"{name}_price" for name in ("mean", "median", "stddev", "min", "max")]
    return statistics.select("depth", *rollup_cols, "n_rows", *stat_cols)


def compute_price_percentiles(roll: DataFrame) -> DataFrame:
    """Compute approximate ``PERCENTILES`` of each year's prices, citywide and per area."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("price", quantiles, _PERCENTILE_ACCURACY)
    return aggregate_city_and_areas(
        filter_priced_rows(roll),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(PERCENTILES)
        ),
        per=["report_year"],
    )


def find_price_outliers(
    roll: DataFrame, threshold: float = 5.0, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return rows more than ``threshold`` median absolute deviations (MAD) from their group median.

    Rows are grouped by year, legal type and area. Groups that are too small or have a MAD of zero
    are skipped.
    """
    group_cols = ["report_year", "legal_type", "fsa"]
    prices = filter_priced_rows(roll, "legal_type", "fsa").select(
        "pid", "folio", *group_cols, "price"
    )
    deviation = F.col("price") - F.col("median_price")

    counts = materialise(prices.groupBy(*group_cols, "price").count())
    medians = materialise(
        compute_medians(counts, group_cols, "price", "median_price", weight="count")
    )
    deviations = join_lookup(counts, medians, group_cols).withColumn(
        "gap", F.abs(deviation)
    )
    mads = compute_medians(
        deviations, [*group_cols, "median_price"], "gap", "mad", weight="count"
    )
    group_sizes = counts.groupBy(*group_cols).agg(F.sum("count").alias("n_rows"))
    eligible_groups = group_sizes.filter(F.col("n_rows") >= settings.min_group_rows)
    group_stats = materialise(
        mads.filter(F.col("mad") > 0).join(eligible_groups, group_cols, "left_semi")
    )

    scored = join_lookup(prices, group_stats, group_cols).withColumn(
        "score", deviation / F.col("mad")
    )
    return scored.filter(F.abs("score") > threshold)


def rank_strata_units(roll: DataFrame) -> DataFrame:
    """Rank strata units by price within each site and year, and add their share of site value."""
    group_cols = ["land_coordinate", "report_year"]
    units = (
        filter_priced_rows(roll, "land_coordinate")
        .filter(F.col("legal_type") == "STRATA")
        .select("pid", "folio", *group_cols, "price")
    )
    return rank_descending(units, group_cols, "price").select(
        *units.columns,
        F.col("group_rows").alias("site_rows"),
        F.col("rank").alias("price_rank"),
        F.try_divide("price", "group_total").alias("value_share"),
    )


def compute_land_shares(roll: DataFrame) -> DataFrame:
    """Compare land and improvement values by year, legal type and decade of construction."""
    year_built = F.col("year_built")
    return (
        filter_priced_rows(roll, "legal_type")
        .filter(year_built.between(EARLIEST_YEAR_BUILT, F.col("report_year")))
        .groupBy(
            "report_year", "legal_type", (year_built - year_built % 10).alias("decade")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("current_land_value").alias("avg_land"),
            F.avg("current_improvement_value").alias("avg_improvement"),
            F.try_divide(F.avg("current_land_value"), F.avg("price")).alias(
                "land_share"
            ),
        )
    )


def compute_tax_rates(roll: DataFrame) -> DataFrame:
    """Compute the tax levy per 1,000 dollars of price, by year and zoning class.

    ``overall_rate`` is based on total levy and total price. When it is below ``median_rate``,
    high-value properties pay a lower rate than typical ones.
    """
    levied = filter_priced_rows(roll, "tax_levy").filter(F.col("price") > 0)
    group_cols = ["report_year", "zoning_classification"]
    rate = (1000 * F.col("tax_levy").cast("double") / F.col("price")).alias("rate")
    rates = materialise(
        levied.groupBy(*group_cols, rate).agg(
            F.count("*").alias("n_rows"),
            F.sum("tax_levy").alias("levy"),
            F.sum(F.col("price").cast("double")).alias("price"),
        )
    )
    totals = rates.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("levy").cast(rates.schema["levy"].dataType).alias("total_levy"),
        (1000 * F.sum("levy").cast("double") / F.sum("price")).alias("overall_rate"),
    )
    medians = compute_medians(rates, group_cols, "rate", "median_rate", weight="n_rows")
    return equi_join(totals, medians, group_cols, null_safe=True)

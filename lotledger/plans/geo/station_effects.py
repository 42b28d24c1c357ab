"""Correlation and regression analyses of price against distance to the nearest station."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.addresses import postal_area
from lotledger.functions.prices import current_price
from lotledger.functions.statistics import LineFit
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.regression import fit_huber_line, fit_within_group_slopes
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.plans.geo.neighbourhoods import address_aggregates
from lotledger.plans.geo.registry import ADDRESS_KEY, key_by_address
from lotledger.plans.prices.panel import adjusted_column
from lotledger.settings import DEFAULTS, EARLIEST_YEAR_BUILT, StudySettings
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise

BAND_LOWER_BOUNDS_METRES = (0, 250, 500, 1000, 2000)


def compute_citywide_correlation(
    distances: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return one row with the correlation of station distance and adjusted price, ignoring nulls."""
    pairs, fit = _prepare_distance_price_fit(distances, settings)
    return pairs.agg(F.count("*").alias("n_pairs"), fit.correlation.alias("distance_r"))


def compute_correlation_by_area(
    distances: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute the distance-price correlation and slope for each postal area with enough pairs."""
    pairs, fit = _prepare_distance_price_fit(distances, settings)
    area_stats = pairs.groupBy("fsa").agg(
        F.count("*").alias("n_pairs"),
        F.avg("distance").alias("mean_distance"),
        fit.slope.alias("slope"),
        fit.correlation.alias("distance_r"),
    )
    return area_stats.filter(F.col("n_pairs") >= settings.min_group_rows)


def aggregate_by_distance_band(
    addresses: DataFrame, lower_bounds: Sequence[int] = BAND_LOWER_BOUNDS_METRES
) -> DataFrame:
    """Aggregate address prices by band of ``distance_km``. The last band has no upper bound."""
    metres = F.col("distance_km") * 1000
    band = F.coalesce(
        *(
            F.when(metres >= bound, bound)
            for bound in sorted(lower_bounds, reverse=True)
        )
    )
    banded = materialise(
        addresses.select(
            band.alias("band_from_m"), "n_rows", "total_price", "avg_price"
        )
    )
    return aggregate_with_median(
        banded.filter(F.col("band_from_m").isNotNull()),
        ["band_from_m"],
        "avg_price",
        "median_address_price",
        *address_aggregates(),
    ).drop("total_price")


def fit_robust_gradient(addresses: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Estimate the change in log price per kilometre with an outlier-robust Huber regression."""
    observations = materialise(
        addresses.select("distance_km", F.log("avg_price").alias("log_price"))
    )
    fit = fit_huber_line(observations.dropna(), "distance_km", "log_price", threshold)
    schema = "n_addresses long, slope double, intercept double, mean_loss double"
    return create_result_table(addresses.sparkSession, [astuple(fit)], schema)


def fit_hedonic_regression(
    roll: DataFrame, addresses: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Regress log price on age, strata ownership and station distance within postal areas."""
    year = settings.anchor_year
    properties = (
        key_by_address(roll)
        .filter((F.col("report_year") == year) & (current_price() > 0))
        .filter(F.col("property_postal_code").isNotNull())
        .filter(F.col("year_built").between(EARLIEST_YEAR_BUILT, year))
        .select(
            *ADDRESS_KEY,
            postal_area().alias("fsa"),
            (year - F.col("year_built")).alias("age"),
            F.col("legal_type").eqNullSafe("STRATA").cast("int").alias("strata"),
            F.log(current_price()).alias("log_price"),
        )
    )
    distances = with_size_stats(addresses.select(*ADDRESS_KEY, "distance_km")).dropna()
    terms = ["age", "strata", "distance_km"]
    n_rows, slopes = fit_within_group_slopes(
        join_lookup(properties, distances, ADDRESS_KEY), "fsa", terms, "log_price"
    )
    rows = [
        (term, slope, n_rows)
        for term, slope in zip(terms, slopes or [None] * len(terms))
    ]
    return create_result_table(
        roll.sparkSession, rows, "term string, coefficient double, n_rows long"
    )


def _prepare_distance_price_fit(
    distances: DataFrame, settings: StudySettings
) -> tuple[DataFrame, LineFit]:
    price_col = adjusted_column(settings.anchor_year)
    return distances.dropna(subset=["distance", price_col]), LineFit(
        F.col("distance"), F.col(price_col)
    )

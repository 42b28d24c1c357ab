"""Spatial price analysis: address totals, nearest neighbours, heat maps and clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geometry import KILOMETRES, is_on_globe, point
from lotledger.functions.prices import current_price
from lotledger.operators.linkage import single_linkage
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.skew import join_lookup, with_size_stats
from lotledger.operators.spatial import with_k_nearest_targets
from lotledger.plans.geo.registry import (
    ADDRESS_KEY,
    deduplicate_address_points,
    key_by_address,
)
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise


def aggregate_prices_by_address(
    roll: DataFrame, entries: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Aggregate the anchor year's positive prices per address with valid registry coordinates.

    Both sides are reduced to one row per address before the join, so large buildings and
    duplicate registry entries cannot skew it.
    """
    totals = (
        key_by_address(roll)
        .filter((F.col("report_year") == settings.anchor_year) & (current_price() > 0))
        .groupBy(*ADDRESS_KEY)
        .agg(F.count("*").alias("n_rows"), F.sum(current_price()).alias("total_price"))
    )
    geocoded = deduplicate_address_points(entries, is_on_globe).join(
        totals, ADDRESS_KEY
    )
    return geocoded.withColumn("avg_price", F.col("total_price") / F.col("n_rows"))


def address_aggregates() -> list[Column]:
    """Return aggregate expressions over address totals. The mean is weighted by unit count."""
    return [
        F.count("*").alias("n_addresses"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("total_price").alias("total_price"),
        (F.sum("total_price") / F.sum("n_rows")).alias("avg_price"),
    ]


def compare_with_neighbours(
    addresses: DataFrame, k: int = 5, radius_km: float = 0.2
) -> DataFrame:
    """Compare each address's price to the mean of its ``k`` nearest neighbours in ``radius_km``."""
    street = F.col("street_name")
    number = F.col("civic_number")
    points = addresses.select(point().alias("place"), *ADDRESS_KEY, "avg_price")
    targets = addresses.select(
        point().alias("target"),
        street.alias("street"),
        number.alias("number"),
        F.col("avg_price").alias("price"),
    )

    def is_different_address(neighbour: Column) -> Column:
        return (neighbour["street"] != street) | (neighbour["number"] != number)

    # Request k + 1 neighbours because the results usually include the address itself.
    with_neighbours = with_k_nearest_targets(
        points, targets, k + 1, radius_km, KILOMETRES
    )
    prices = F.slice(F.filter("nearest", is_different_address), 1, k)["price"]
    total = F.aggregate("prices", F.lit(0.0), lambda acc, price: acc + price)
    return (
        with_neighbours.withColumn("prices", prices)
        .select(
            *ADDRESS_KEY,
            "avg_price",
            F.size("prices").alias("n_neighbours"),
            F.try_divide(total, F.size("prices")).alias("neighbour_price"),
        )
        .withColumn("price_ratio", F.col("avg_price") / F.col("neighbour_price"))
    )


def build_heat_map(
    addresses: DataFrame, cells_per_degree: Sequence[int] = (32, 128, 512)
) -> DataFrame:
    """Compute totals and the median address price per non-empty grid cell at each resolution."""
    resolution = F.col("cells_per_degree")
    cells = addresses.withColumn(
        "cells_per_degree", F.explode(F.lit(list(cells_per_degree)))
    )
    cells = cells.withColumns(
        {
            "cell_y": F.floor(F.col("lat") * resolution).cast("int"),
            "cell_x": F.floor(F.col("lon") * resolution).cast("int"),
        }
    )
    return aggregate_with_median(
        cells,
        ["cells_per_degree", "cell_y", "cell_x"],
        "avg_price",
        "median_address_price",
        *address_aggregates(),
    )


def cluster_expensive_addresses(
    addresses: DataFrame, min_price: float = 3_000_000, max_link_km: float = 0.06
) -> DataFrame:
    """Assign expensive addresses to single-linkage clusters, dropping singletons.

    Each cluster is identified by its first address, ordered by street name and civic number.
    """
    expensive = addresses.filter(F.col("avg_price") >= min_price).select(
        *ADDRESS_KEY, "total_price", point().alias("place")
    )
    members = materialise(single_linkage(expensive, max_link_km, KILOMETRES))
    first_address = F.min(F.struct("street_name", "civic_number"))
    clusters = members.groupBy("cluster").agg(
        first_address["street_name"].alias("anchor_street"),
        first_address["civic_number"].alias("anchor_number"),
        F.count("*").alias("n_addresses"),
        F.sum("total_price").alias("cluster_value"),
    )
    non_singletons = with_size_stats(clusters.filter(F.col("n_addresses") > 1))
    return join_lookup(
        members.select(*ADDRESS_KEY, "cluster"), non_singletons, ["cluster"]
    ).drop("cluster")

"""Distances from properties to stations and bus stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geometry import KILOMETRES, METRICS, is_on_globe, point
from lotledger.operators.spatial import with_nearest_target, join_within_radius
from lotledger.operators.tally import count_within_radius
from lotledger.plans.geo.neighbourhoods import address_aggregates
from lotledger.plans.geo.registry import ADDRESS_KEY
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise


def with_station_distance(
    locations: DataFrame, stations: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Add the nearest station's ``distance`` in the configured unit; null without coordinates."""
    with_nearest = with_nearest_target(
        locations.withColumn("place", point()),
        stations.select(point().alias("target")),
        METRICS[settings.distance_unit],
    )
    return with_nearest.select(*locations.columns, "nearest.distance")


def with_nearest_station(addresses: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the nearest station's id, name and ``distance_km``, breaking ties by smallest id."""
    with_nearest = with_nearest_target(
        addresses.withColumn("place", point()),
        stations.select(point().alias("target"), "station_id", "station_name"),
        KILOMETRES,
    )
    return with_nearest.select(
        *addresses.columns,
        "nearest.station_id",
        "nearest.station_name",
        F.col("nearest.distance").alias("distance_km"),
    )


def aggregate_catchments(
    addresses: DataFrame, stations: DataFrame, radius_km: float = 0.8
) -> DataFrame:
    """Aggregate the addresses within ``radius_km`` of each station. Catchments may overlap."""
    station_points = stations.filter(is_on_globe(point())).select(
        "station_id", point().alias("target")
    )
    address_points = addresses.select(point().alias("place"), "n_rows", "total_price")
    pairs = join_within_radius(
        address_points,
        station_points.select("target").distinct(),
        radius_km,
        KILOMETRES,
    )
    totals = pairs.groupBy("target").agg(*address_aggregates())
    return (
        station_points.join(totals, "target", "left")
        .drop("target")
        .fillna(0, ["n_addresses", "n_rows", "total_price"])
    )


def compute_bus_access(
    addresses: DataFrame,
    stops: DataFrame,
    nearby_km: float = 0.4,
    furthest_km: float = 2.0,
) -> DataFrame:
    """Find each address's nearest stop within ``furthest_km`` and count those within ``nearby_km``.

    Counting the nearby stops also finds the nearest for most addresses, so only the remaining
    addresses are searched at the much larger radius.
    """
    if furthest_km < nearby_km:
        raise ValueError("furthest_km must be at least nearby_km")
    stop_points = stops.filter(is_on_globe(point())).select(
        point().alias("target"), "stop_id"
    )
    address_points = addresses.select(point().alias("place"), *ADDRESS_KEY)
    stop_counts = materialise(
        count_within_radius(
            address_points, stop_points, "stop_id", nearby_km, KILOMETRES
        )
    )
    stop_counts = stop_counts.withColumnRenamed("in_reach", "stops_nearby")
    has_nearby_stop = F.col("stops_nearby") > 0
    unmatched = stop_counts.filter(~has_nearby_stop).drop("nearest")
    fallback = count_within_radius(
        unmatched, stop_points, "stop_id", furthest_km, KILOMETRES
    ).drop("in_reach")
    distance = F.col("nearest.distance").alias("distance_km")
    combined = stop_counts.filter(has_nearby_stop).unionByName(fallback)
    return combined.select(*ADDRESS_KEY, "nearest.stop_id", distance, "stops_nearby")

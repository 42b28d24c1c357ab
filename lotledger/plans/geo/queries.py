"""Geocoding and spatial analysis queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.data_folder import load_gazetteer, load_panel, load_registry
from lotledger.plans.geo import (
    free_text,
    geocoding,
    neighbourhoods,
    registry,
    station_effects,
    transit,
)
from lotledger.plans.prices.panel import adjusted_column, select_property_addresses
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise
from lotledger.sources.tables import read_roll, read_table


def registry_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry entries with parsed coordinates and streets normalised to match the roll."""
    return registry.normalise_registry(read_table(spark, data_dir, "address_registry"))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registry addresses and the assessments they affect."""
    return registry.find_duplicate_addresses(
        load_registry(spark, data_dir), read_roll(spark, data_dir)
    )


def street_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registry street for each address unmatched because of typos, case or spacing."""
    entries = registry_normalised(spark, data_dir)
    return registry.suggest_streets(read_roll(spark, data_dir), entries)


def unmatched_properties(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return panel properties that have no registry match and need fallback geocoding."""
    addresses = materialise(
        select_property_addresses(load_panel(spark, data_dir, settings), settings)
    )
    unmatched = geocoding.find_unmatched_addresses(
        addresses, registry_normalised(spark, data_dir)
    )
    return unmatched.drop(adjusted_column(settings.anchor_year))


def geocode_coverage(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count locations by postal area and geocoding tier."""
    return geocoding.compute_tier_coverage(_load_locations(spark, data_dir, settings))


def fallback_accuracy(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Measure each gazetteer tier's distance error against the registry, for addresses in both."""
    ground_truth = address_prices(spark, data_dir, settings)
    gazetteer = load_gazetteer(spark, data_dir, settings)
    return geocoding.evaluate_tier_accuracy(
        read_roll(spark, data_dir), ground_truth, gazetteer, settings
    )


def geocode_free_text(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Geocode addresses without valid registry coordinates using fuzzy text search."""
    entries = load_registry(spark, data_dir)
    gazetteer = load_gazetteer(spark, data_dir, settings)
    return free_text.geocode_unmatched(read_roll(spark, data_dir), entries, gazetteer)


def geocode_searches(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Resolve each user-entered address search to a street and coordinates."""
    entries = load_registry(spark, data_dir)
    gazetteer = load_gazetteer(spark, data_dir, settings)
    searches = read_table(spark, data_dir, "address_searches")
    return free_text.search_addresses(searches, entries, gazetteer)


def address_prices(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the total price, mean price and coordinates of each street address."""
    entries = registry_normalised(spark, data_dir)
    return neighbourhoods.aggregate_prices_by_address(
        read_roll(spark, data_dir), entries, settings
    )


def neighbour_comparables(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compare each address's price to the mean of its five nearest neighbours."""
    addresses = materialise(address_prices(spark, data_dir, settings))
    return neighbourhoods.compare_with_neighbours(addresses)


def price_grid(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Aggregate prices by map grid cell at three resolutions."""
    return neighbourhoods.build_heat_map(
        materialise(address_prices(spark, data_dir, settings))
    )


def expensive_clusters(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Find spatial clusters of expensive addresses."""
    return neighbourhoods.cluster_expensive_addresses(
        address_prices(spark, data_dir, settings)
    )


def station_distance_degrees(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each geocoded property's adjusted price and station distance in degrees."""
    return _load_station_distances(spark, data_dir, settings).select(
        "pid", "folio", "lat", "lon", adjusted_column(settings.anchor_year), "distance"
    )


def nearest_station_km(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each address's nearest station and the distance to it in kilometres."""
    return _load_addresses_with_station(spark, data_dir, settings).select(
        *registry.ADDRESS_KEY, "station_id", "station_name", "distance_km"
    )


def station_catchments(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the count and value of properties within 800 metres of each station."""
    stations = read_table(spark, data_dir, "transit_stations")
    return transit.aggregate_catchments(
        address_prices(spark, data_dir, settings), stations
    )


def nearest_bus_stop(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return each address's nearest bus stop and the number of stops nearby."""
    addresses = materialise(address_prices(spark, data_dir, settings))
    return transit.compute_bus_access(
        addresses, read_table(spark, data_dir, "bus_stops")
    )


def distance_correlation_by_fsa(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute the correlation between station distance and price within each postal area."""
    distances = _load_station_distances(spark, data_dir, settings)
    return station_effects.compute_correlation_by_area(distances, settings)


def price_by_station_distance(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Aggregate prices by distance band from the nearest station."""
    return station_effects.aggregate_by_distance_band(
        _load_addresses_with_station(spark, data_dir, settings)
    )


def robust_distance_gradient(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Estimate the price change per kilometre from a station using robust regression."""
    return station_effects.fit_robust_gradient(
        _load_addresses_with_station(spark, data_dir, settings)
    )


def hedonic_regression(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Estimate the separate effects of age, strata ownership and station distance on price."""
    addresses = _load_addresses_with_station(spark, data_dir, settings)
    return station_effects.fit_hedonic_regression(
        read_roll(spark, data_dir), addresses, settings
    )


def _load_locations(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    addresses = materialise(
        select_property_addresses(load_panel(spark, data_dir, settings), settings)
    )
    entries = load_registry(spark, data_dir)
    return geocoding.geocode(
        addresses, entries, load_gazetteer(spark, data_dir, settings)
    )


def _load_station_distances(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    stations = read_table(spark, data_dir, "transit_stations")
    return transit.with_station_distance(
        _load_locations(spark, data_dir, settings), stations, settings
    )


def _load_addresses_with_station(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    stations = read_table(spark, data_dir, "transit_stations")
    return transit.with_nearest_station(
        address_prices(spark, data_dir, settings), stations
    )

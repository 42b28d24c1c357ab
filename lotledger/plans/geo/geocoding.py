"""Address geocoding against the registry, with a gazetteer as fallback."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.addresses import build_address_key, postal_area
from lotledger.functions.geometry import great_circle_km, point
from lotledger.functions.text import blank_to_null
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.skew import (
    equi_join,
    is_broadcastable,
    join_lookup,
    left_join_many_to_many,
    with_size_stats,
)
from lotledger.plans.geo.registry import ADDRESS_KEY, key_by_address
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise

# The gazetteer's tiers, from the most to the least precise.
TIERS = ("address", "postal", "fsa")


@dataclass(frozen=True)
class Gazetteer:
    """Cached geocoding service results, with one table of ``lookup_key`` and ``point`` per tier."""

    city: str
    tiers: Mapping[str, DataFrame]

    @classmethod
    def of(cls, geocodes: DataFrame, settings: StudySettings = DEFAULTS) -> "Gazetteer":
        """Build a gazetteer for the study's country, deduplicated to one point per tier and key."""
        country_geocodes = geocodes.filter(F.col("country_code") == settings.country)
        points = country_geocodes.groupBy("tier", "lookup_key").agg(
            F.min(point()).alias("point")
        )
        tiers = {
            tier: with_size_stats(points.filter(F.col("tier") == tier).drop("tier"))
            for tier in TIERS
        }
        return cls(settings.city, tiers)

    def keys(self, postal_code: Column) -> dict[str, Column]:
        """Build each tier's lookup key from the address and postal code. Null keys never match."""
        return {
            "address": build_address_key(
                F.col("civic_number"), F.col("street_name"), self.city
            ),
            "postal": postal_code,
            "fsa": postal_area(postal_code),
        }

    def look_up(self, df: DataFrame, keys: dict[str, Column]) -> DataFrame:
        """Add ``<tier>_point`` for each tier in ``keys``; it is null where there is no match.

        Uses broadcast joins if all tiers are small enough. Otherwise the distinct keys are looked
        up in all tiers at once and joined back. That reads ``df`` three times, so materialise it.
        """
        if all(is_broadcastable(self.tiers[tier]) for tier in keys):
            for tier, key in keys.items():
                points = F.broadcast(
                    self.tiers[tier].withColumnRenamed("point", f"{tier}_point")
                )
                keyed = df.withColumn("lookup_key", key)
                df = equi_join(keyed, points, ["lookup_key"], "left")
            return df.drop("lookup_key")

        def build_tier_key(tier: str) -> Column:
            return F.struct(F.lit(tier).alias("tier"), keys[tier].alias("lookup_key"))

        def aggregate_tier_point(tier: str) -> Column:
            return F.min(F.when(F.col("tier") == tier, F.col("point"))).alias(
                f"{tier}_point"
            )

        df = df.withColumn("asked", F.array(*map(build_tier_key, keys)))
        lookup_keys = materialise(
            df.select("asked").distinct().select("asked", F.inline("asked"))
        )
        tiers = (self.tiers[tier].withColumn("tier", F.lit(tier)) for tier in keys)
        matches = join_lookup(
            lookup_keys, reduce(DataFrame.union, tiers), ["tier", "lookup_key"]
        )
        points = materialise(
            matches.groupBy("asked").agg(*map(aggregate_tier_point, keys))
        )
        return join_lookup(df, points, ["asked"], "left").drop("asked")

    def locate(self, df: DataFrame, keys: dict[str, Column]) -> DataFrame:
        """Add ``lat``, ``lon`` and ``tier`` from the first match, or tier ``unresolved`` if none."""
        points = {tier: F.col(f"{tier}_point") for tier in keys}
        first_match = F.coalesce(*points.values())
        matched_tiers = (
            F.when(column.isNotNull(), tier) for tier, column in points.items()
        )
        return self.look_up(df, keys).select(
            *df.columns,
            first_match["lat"].alias("lat"),
            first_match["lon"].alias("lon"),
            F.coalesce(*matched_tiers, F.lit("unresolved")).alias("tier"),
        )


def match_registry(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join all registry entries, even those without coordinates; misses get a null tier."""
    registry_points = entries.select(
        *ADDRESS_KEY, "lat", "lon", F.lit("registry").alias("tier")
    )
    return left_join_many_to_many(addresses, registry_points, ADDRESS_KEY)


def find_unmatched_addresses(addresses: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the addresses without a registry entry."""
    return join_lookup(
        addresses, entries.select(*ADDRESS_KEY).distinct(), ADDRESS_KEY, "left_anti"
    )


def geocode(
    addresses: DataFrame, entries: DataFrame, gazetteer: Gazetteer | None
) -> DataFrame:
    """Add ``lat``, ``lon`` and the ``tier`` that supplied them.

    Only registry misses fall back to the gazetteer; if it is ``None``, they are ``unresolved``.
    ``addresses`` and ``entries`` may be scanned for hot keys, so materialise them first.
    """
    joined = match_registry(addresses, entries)
    if gazetteer is None:
        return joined.fillna({"tier": "unresolved"})
    joined = materialise(joined)
    is_unmatched = F.col("tier").isNull()
    keys = gazetteer.keys(blank_to_null(F.col("property_postal_code")))
    fallbacks = gazetteer.locate(
        joined.filter(is_unmatched).select(*addresses.columns), keys
    )
    return joined.filter(~is_unmatched).unionByName(fallbacks)


def compute_tier_coverage(locations: DataFrame) -> DataFrame:
    """Count locations by postal area and tier, with each tier's share of the area's rows."""
    counts = locations.groupBy("fsa", "tier").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("pid").alias("n_pids"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias(
            "n_located"
        ),
    )
    area_row_count = F.sum("n_rows").over(Window.partitionBy("fsa"))
    return counts.withColumn("share", F.col("n_rows") / area_row_count)


def evaluate_tier_accuracy(
    roll: DataFrame,
    ground_truth: DataFrame,
    gazetteer: Gazetteer,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Compute each tier's match count and distance error against ``ground_truth``.

    Evaluates the anchor year's distinct addresses that have a postal code and a ground truth point.
    """
    eval_addresses = materialise(
        key_by_address(roll)
        .filter(F.col("report_year") == settings.anchor_year)
        .select(*ADDRESS_KEY, "property_postal_code")
        .dropna()
        .distinct()
        .join(ground_truth.select(*ADDRESS_KEY, point().alias("truth")), ADDRESS_KEY)
    )
    true_point = F.col("truth")
    errors = [
        great_circle_km(F.col(f"{tier}_point"), true_point).alias(tier)
        for tier in TIERS
    ]
    geocoded = gazetteer.look_up(
        eval_addresses, gazetteer.keys(F.col("property_postal_code"))
    )
    metrics = aggregate_with_median(
        materialise(geocoded.select(*errors)).unpivot([], list(TIERS), "tier", "km"),
        ["tier"],
        "km",
        "median_km",
        F.count("*").alias("n_cases"),
        F.count("km").alias("n_hits"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )
    tiers = create_result_table(
        roll.sparkSession, [[tier] for tier in TIERS], "tier string"
    )
    return (
        tiers.join(metrics, "tier", "left")
        .fillna(0, ["n_cases", "n_hits"])
        .select("tier", "n_cases", "n_hits", "mean_km", "median_km", "max_km")
    )

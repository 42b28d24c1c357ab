"""Free-text geocoding for addresses with no exact key match.

The text is parsed into a house number, street name and street kind (type and direction),
regardless of case, accents, abbreviations and word order. Streets are fuzzy matched by edit
distance, and unknown house numbers are interpolated between their known neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.address_text import (
    normalise_address_text,
    postal_code_in,
    parse_street_parts,
    tokenise_address,
)
from lotledger.functions.addresses import postal_area
from lotledger.functions.geometry import great_circle_km, is_on_globe, point
from lotledger.operators.ordering import Running, with_running_aggregates
from lotledger.operators.similarity import find_similar_texts
from lotledger.operators.skew import join_lookup, repartition_for_parallelism
from lotledger.plans.geo.geocoding import Gazetteer
from lotledger.plans.geo.registry import ADDRESS_KEY, deduplicate_address_points
from lotledger.sources.scratch import materialise

MAX_EDIT_DISTANCE = 2
# A name needs more than this many characters per edit; otherwise "ELM" would match "ELK".
CHARACTERS_PER_EDIT = 4

_STREET_KEY = ["name", "kind"]


def geocode_unmatched(
    roll: DataFrame, entries: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Geocode each distinct roll address that has no valid coordinates in the registry."""
    addresses = roll.select(
        F.col("to_civic_number").alias("civic_number"),
        "street_name",
        "property_postal_code",
    ).distinct()
    joined = join_lookup(
        addresses, deduplicate_address_points(entries, is_on_globe), ADDRESS_KEY, "left"
    )
    unmatched = joined.filter(F.col("lat").isNull()).select(
        *addresses.columns, F.concat_ws(" ", *addresses.columns).alias("search_text")
    )
    return search_addresses(materialise(unmatched), entries, gazetteer)


def search_addresses(
    searches: DataFrame, entries: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Geocode ``search_text``, adding ``matched_street``, ``lat``, ``lon`` and ``tier``.

    The tier records the match method. From most to least precise it is ``house``, ``interpolated``,
    ``nearest_house``, ``street``, ``postal``, ``fsa`` or ``unresolved``.
    """
    reference = materialise(_get_reference_points(entries, gazetteer))
    texts = searches.select("search_text").union(reference.select("search_text"))
    parsed = materialise(_parse_search_texts(texts.distinct(), gazetteer.city))
    houses = materialise(
        _deduplicate_house_points(join_lookup(reference, parsed, ["search_text"]))
    )
    parsed_searches = materialise(
        parsed.join(searches.select("search_text").distinct(), "search_text")
    )

    candidates = _geocode_candidates(
        _find_candidate_streets(parsed_searches, houses), houses
    )
    street = F.trim(F.concat_ws(" ", F.array_distinct(F.array(*_STREET_KEY)))).alias(
        "street"
    )
    keys = {"postal": F.col("postal_code"), "fsa": postal_area("postal_code")}
    postal_points = materialise(
        gazetteer.locate(parsed_searches.select("search_text", "postal_code"), keys)
    )
    # Break ties between equally good street matches by distance to the postal code.
    postal_distance = great_circle_km(F.col("point"), point()).alias("detour")
    best_matches = (
        candidates.join(
            postal_points.select("search_text", "lat", "lon"), "search_text"
        )
        .groupBy("search_text")
        .agg(
            F.min(
                F.struct("typos", "gap", postal_distance, street, "tier", "point")
            ).alias("hit")
        )
    )
    geocoded = postal_points.join(best_matches, "search_text", "left").select(
        "search_text",
        F.col("hit.street").alias("matched_street"),
        F.coalesce("hit.point.lat", "lat").alias("lat"),
        F.coalesce("hit.point.lon", "lon").alias("lon"),
        F.coalesce("hit.tier", "tier").alias("tier"),
    )
    return join_lookup(searches, geocoded, ["search_text"], "left").fillna(
        {"tier": "unresolved"}
    )


def _parse_search_texts(texts: DataFrame, city: str) -> DataFrame:
    normalised = F.col("plain")
    return (
        repartition_for_parallelism(texts)
        .withColumn("plain", normalise_address_text(F.col("search_text")))
        .withColumns(
            {
                "words": tokenise_address(normalised, city),
                "postal_code": postal_code_in(normalised),
            }
        )
        .select("search_text", *parse_street_parts(F.col("words")), "postal_code")
    )


def _get_reference_points(entries: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Union the registry and gazetteer points, with each point's street as its ``search_text``."""
    registry_points = entries.select("civic_number", "street_name", point(), F.lit(0))
    number_and_street = F.split("lookup_key", " ", 2)
    gazetteer_points = gazetteer.tiers["address"].select(
        F.get(number_and_street, 0).try_cast("int"),
        F.get(number_and_street, 1),
        "point",
        F.lit(1),
    )
    reference = registry_points.union(gazetteer_points).toDF(
        "house", "street", "point", "preference"
    )
    # Use a placeholder house number so that each street is parsed only once.
    return reference.withColumn("search_text", F.concat(F.lit("0 "), "street")).drop(
        "street"
    )


def _deduplicate_house_points(reference: DataFrame) -> DataFrame:
    """Keep one valid point per street and house number, preferring the registry."""
    house_number = F.col("house")
    return (
        reference.filter(is_on_globe(F.col("point")))
        .groupBy(*_STREET_KEY, F.when(house_number > 0, house_number).alias("number"))
        .agg(F.min(F.struct("preference", "point"))["point"].alias("point"))
    )


def _find_candidate_streets(parsed_searches: DataFrame, houses: DataFrame) -> DataFrame:
    """Fuzzy match searches to known streets, returning one row per search and candidate."""
    streets = houses.select(*_STREET_KEY).distinct()
    searches = parsed_searches.select(
        "search_text",
        "number",
        F.col("name").alias("written"),
        F.col("kind").alias("given"),
    )
    edit_distance = F.col("edit_distance")
    name_matches = find_similar_texts(
        searches.select("written"), streets.select("name"), MAX_EDIT_DISTANCE
    ).filter(
        (edit_distance * CHARACTERS_PER_EDIT < F.length("written"))
        & (
            F.regexp_replace("written", "[^0-9]", "")
            == F.regexp_replace("name", "[^0-9]", "")
        )
    )
    street_matches = materialise(name_matches.join(streets, "name"))
    # A search may omit the street type or direction, but any that it includes must match.
    kind_tokens = F.array_remove(F.split("given", " "), "")
    is_compatible = F.size(F.array_except(kind_tokens, F.split("kind", " "))) == 0
    kind_penalty = (F.col("given") != F.col("kind")).cast("int") / 2
    candidates = join_lookup(searches, street_matches, ["written"]).filter(
        is_compatible
    )
    return materialise(
        candidates.select(
            "search_text",
            *_STREET_KEY,
            "number",
            (edit_distance + kind_penalty).alias("typos"),
        )
    )


def _geocode_candidates(candidates: DataFrame, houses: DataFrame) -> DataFrame:
    """Add each candidate's ``point``, ``tier`` and ``gap`` to the nearest known house number."""
    number = F.col("number")
    lower = F.col("below")
    upper = F.col("above")
    # Known houses sort before searches for the same number, so an exact match is the lower bound.
    combined = (
        houses.withColumn("is_search", F.lit(False))
        .unionByName(
            candidates.withColumn("is_search", F.lit(True)), allowMissingColumns=True
        )
        .filter(number.isNotNull())
    )
    known_house = F.when(~F.col("is_search"), F.struct("number", "point"))
    with_bounds = with_running_aggregates(
        combined,
        _STREET_KEY,
        ["number", "is_search"],
        below=Running("max", known_house, "before"),
        above=Running("min", known_house, "after"),
    ).filter("is_search")

    start, end = lower["point"], upper["point"]
    fraction = F.try_divide(number - lower["number"], upper["number"] - lower["number"])
    interpolated = F.struct(
        *(
            (start[axis] + fraction * (end[axis] - start[axis])).alias(axis)
            for axis in ("lat", "lon")
        )
    )
    tier = F.when(lower["number"] == number, "house").when(
        fraction.isNotNull(), "interpolated"
    )
    house_matches = with_bounds.select(
        *candidates.columns,
        F.coalesce(F.when(fraction.isNotNull(), interpolated), start, end).alias(
            "point"
        ),
        tier.otherwise("nearest_house").alias("tier"),
        F.least(number - lower["number"], upper["number"] - number).alias("gap"),
    )

    centroids = houses.groupBy(*_STREET_KEY).agg(
        F.struct(
            F.avg("point.lat").alias("lat"), F.avg("point.lon").alias("lon")
        ).alias("point"),
        F.lit("street").alias("tier"),
        F.lit(0).alias("gap"),
    )
    return house_matches.unionByName(
        join_lookup(candidates.filter(number.isNull()), centroids, _STREET_KEY)
    )

"""Normalise the city's address registry to the tax roll's format and reconcile the two."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.addresses import roll_spelling
from lotledger.functions.geometry import parse_point, point
from lotledger.functions.text import upper_ascii
from lotledger.operators.diameter import compute_diameters
from lotledger.operators.similarity import find_similar_texts
from lotledger.operators.skew import join_lookup, repartition_for_parallelism
from lotledger.sources.scratch import materialise

ADDRESS_KEY = ["civic_number", "street_name"]


def normalise_registry(registry: DataFrame) -> DataFrame:
    """Drop entries without a street, convert street names to the roll's format and parse points."""
    entries = repartition_for_parallelism(
        registry.filter(F.col("std_street").isNotNull())
    )
    return entries.withColumn("point", parse_point(F.col("geo_point_2d"))).select(
        "civic_number",
        "std_street",
        roll_spelling(F.col("std_street")).alias("street_name"),
        "point.*",
    )


def deduplicate_address_points(
    entries: DataFrame, is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Keep one point per address that passes ``is_valid``: the southernmost, then westernmost."""
    location = point()
    # A filter on is_valid would be pushed down and re-parse the point for each comparison.
    return (
        entries.filter(F.col("civic_number").isNotNull())
        .groupBy(*ADDRESS_KEY)
        .agg(F.min(F.when(is_valid(location), location)).alias("point"))
        .filter(F.col("point").isNotNull())
        .select(*ADDRESS_KEY, "point.*")
    )


def key_by_address(roll: DataFrame) -> DataFrame:
    """Rename the house number to match the registry's join key and drop incomplete addresses."""
    renamed = roll.withColumnRenamed("to_civic_number", "civic_number")
    return renamed.filter(
        F.col("civic_number").isNotNull() & F.col("street_name").isNotNull()
    )


def find_duplicate_addresses(entries: DataFrame, roll: DataFrame) -> DataFrame:
    """Return duplicate registry addresses with their spatial spread and affected roll row count."""
    entry_counts = (
        entries.filter(F.col("civic_number").isNotNull())
        .groupBy(*ADDRESS_KEY)
        .agg(F.count("*").alias("n_entries"))
    )
    duplicates = materialise(entry_counts.filter(F.col("n_entries") > 1))
    diameters = compute_diameters(
        join_lookup(entries, duplicates, ADDRESS_KEY, "left_semi"), ADDRESS_KEY
    )
    affected_rows = join_lookup(
        key_by_address(roll).select(*ADDRESS_KEY), duplicates, ADDRESS_KEY, "left_semi"
    )
    return (
        duplicates.join(diameters, ADDRESS_KEY, "left")
        .join(affected_rows.groupBy(*ADDRESS_KEY).count(), ADDRESS_KEY, "left")
        .select(
            *ADDRESS_KEY,
            "n_entries",
            F.coalesce("n_points", F.lit(0)).alias("n_points"),
            F.col("diameter").alias("spread"),
            F.coalesce("count", F.lit(0)).alias("n_tax_rows"),
        )
    )


def suggest_streets(
    roll: DataFrame, entries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each address not in the registry to the closest street with its house number.

    Case and surrounding spaces are ignored. Candidates are generated from distinct street names
    before joining on house number, which is unselective because most streets share the same ones.
    Each larger edit distance is tried only for addresses that are still unmatched, since numbered
    streets have hundreds of candidates within two edits.
    """
    normalised_street = upper_ascii(F.trim("street_name"))
    registry_addresses = materialise(entries.select(*ADDRESS_KEY).dropna().distinct())
    unmatched = materialise(
        key_by_address(roll)
        .select(*ADDRESS_KEY)
        .distinct()
        # An anti join would be pushed below the distinct, where a large building is a hot key.
        .join(
            registry_addresses.withColumn("is_known", F.lit(True)), ADDRESS_KEY, "left"
        )
        .filter(F.col("is_known").isNull())
        .select(*ADDRESS_KEY, normalised_street.alias("written"))
    )
    candidates = registry_addresses.select(
        "civic_number",
        F.col("street_name").alias("matched_street"),
        normalised_street.alias("listed"),
    )
    # Skip addresses whose house number is not in the registry, since they can never match.
    civic_numbers = materialise(registry_addresses.select("civic_number").distinct())
    pending = join_lookup(unmatched, civic_numbers, ["civic_number"], "left_semi")
    matches = []
    for edit_distance in range(max_edits + 1):
        result = materialise(
            _match_at_edit_distance(pending, candidates, edit_distance)
        )
        is_unmatched = F.col("matched_street").isNull()
        matches.append(
            result.filter(~is_unmatched).withColumn(
                "edit_distance", F.lit(edit_distance)
            )
        )
        pending = result.filter(is_unmatched).drop("matched_street")
    suggestions = reduce(DataFrame.union, matches).drop("written")
    return unmatched.drop("written").join(suggestions, ADDRESS_KEY, "left")


def _match_at_edit_distance(
    addresses: DataFrame, candidates: DataFrame, edit_distance: int
) -> DataFrame:
    """Add a ``matched_street`` with the same house number at exactly ``edit_distance``.

    Ties go to the street name that sorts first.
    """
    if edit_distance:
        similar_pairs = find_similar_texts(
            addresses.select("written"), candidates.select("listed"), edit_distance
        )
        pairs_at_distance = materialise(
            similar_pairs.filter(F.col("edit_distance") == edit_distance)
        )
        variants = join_lookup(addresses, pairs_at_distance, ["written"])
    else:
        variants = addresses.withColumn("listed", F.col("written"))
    matches = variants.join(candidates, ["civic_number", "listed"]).groupBy(
        *ADDRESS_KEY
    )
    return addresses.join(
        matches.agg(F.min("matched_street").alias("matched_street")),
        ADDRESS_KEY,
        "left",
    )

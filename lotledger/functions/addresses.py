"""Column expressions for street names, postal codes and address lookup keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import is_full_match

# Maps the registry's street suffixes to those used in the roll.
ROLL_SUFFIXES = {"PLACE": "PL", "SQUARE": "SQ", "AV": "AVE"}
# Directions that precede the street name in the registry and follow it in the roll.
TRAILING_DIRECTIONS = ("W", "E")

POSTAL_AREA_LENGTH = 3


def postal_area(postal_code: Column | str = "property_postal_code") -> Column:
    """Extract the forward sortation area (FSA) of a postal code, without normalising it."""
    return F.substring(postal_code, 1, POSTAL_AREA_LENGTH)


def is_postal_code(text: Column) -> Column:
    """Check whether the text is a postal code, ignoring case and spacing. Never returns null."""
    return text.isNotNull() & is_full_match(text, " *[A-Za-z] *[0-9]" * 3 + " *")


def standard_postal_code(text: Column) -> Column:
    """Normalise a postal code's case and spacing to ``A1B 2C3``; null if it is invalid."""
    compact = F.upper(F.replace(text, F.lit(" ")))
    return F.when(
        is_postal_code(text), F.overlay(compact, F.lit(" "), POSTAL_AREA_LENGTH + 1, 0)
    )


def roll_spelling(registry_street: Column) -> Column:
    """Convert a registry street name to the roll's format: ``W ELM AV`` becomes ``ELM AVE W``.

    The rules are case-sensitive and ignore word boundaries, so ``OLDPLACE`` becomes ``OLDPL``.
    """
    street = registry_street
    for suffix, replacement in ROLL_SUFFIXES.items():
        street = F.regexp_replace(street, rf"{suffix}\z", replacement)
    return F.regexp_replace(
        street, rf"(?s)\A({'|'.join(TRAILING_DIRECTIONS)}) (.*)", "$2 $1"
    )


def house_number(number: Column | str = "to_civic_number") -> Column:
    """Return the house number used for address lookups, defaulting to 0 when null."""
    return F.coalesce(number, F.lit(0))


def build_address_key(number: Column, street: Column, city: str) -> Column:
    """Build the gazetteer lookup key for a street address; null if the street is null."""
    return F.concat(number.cast("string"), F.lit(" "), street, F.lit(f", {city}"))

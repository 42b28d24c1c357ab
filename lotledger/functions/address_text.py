"""Normalisation and parsing of free-text addresses into components for matching."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street types and directions: each canonical abbreviation maps to its alternative spellings.
STREET_TYPES = {
    "AVE": ("AV", "AVENUE"),
    "BLVD": ("BOULEVARD",),
    "CRES": ("CR", "CRESCENT"),
    "CRT": ("CT", "COURT"),
    "DR": ("DRIVE",),
    "HWY": ("HIGHWAY",),
    "LN": ("LANE",),
    "PL": ("PLACE",),
    "RD": ("ROAD",),
    "SQ": ("SQUARE",),
    "ST": ("STREET",),
    "TERR": ("TERRACE",),
    "WAY": ("WY",),
    "N": ("NORTH",),
    "E": ("EAST",),
    "S": ("SOUTH",),
    "W": ("WEST",),
}

_POSTAL_CODE_PATTERN = r"\b[A-Z][0-9][A-Z](?: *[0-9][A-Z]?[0-9]?)?\b"
_UNIT_PATTERN = r"(?:#|\b(?:APT|SUITE|UNIT)\b) *\w+|\b[0-9]+ *-(?= *[0-9])"
# Maps accented upper-case letters in the Latin Unicode blocks to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.isupper() and not unicodedata.is_normalized("NFD", letter)
}


def normalise_address_text(text: Column) -> Column:
    """Upper-case the text and strip accents, as the other functions in this module expect."""
    upper = F.upper(text)
    unaccented = F.translate(
        upper, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.when(F.octet_length(text) == F.length(text), upper).otherwise(unaccented)


def postal_code_in(text: Column) -> Column:
    """Extract a full postal code or its prefix from the text, with standard spacing."""
    return F.regexp_replace(
        F.regexp_substr(text, F.lit(_POSTAL_CODE_PATTERN)), "^(...) *(?=.)", "$1 "
    )


def tokenise_address(text: Column, city: str) -> Column:
    """Split an address into tokens, excluding the unit number, postal code and city."""
    city_words = re.findall(
        r"\w+", city.upper().translate(str.maketrans(_UNACCENTED_LETTERS))
    )
    street = F.regexp_replace(text, f"{_UNIT_PATTERN}|{_POSTAL_CODE_PATTERN}", " ")
    street = F.regexp_replace(street, r"\b" + r"\W+".join(city_words) + r"\W*\z", "")
    return F.regexp_extract_all(street, F.lit(r"[\p{L}\p{N}]+"), 0)


def parse_street_parts(words: Column) -> list[Column]:
    """Parse ``tokenise_address`` output into house ``number``, street ``name`` and ``kind``.

    The number is the first all-digit token, or null if it is missing or 0. The kind is the
    abbreviated street type followed by the direction. The name is the remaining tokens, sorted so
    that word order does not matter. If no tokens remain, as in West Boulevard, the name falls
    back to the kind.
    """
    entries = (
        f"{form}:{abbr}"
        for abbr, variants in STREET_TYPES.items()
        for form in (abbr, *variants)
    )
    abbreviations = F.str_to_map(F.lit(",".join(entries)))
    number_token = F.get(F.filter(words, lambda word: word.rlike("^[0-9]+$")), 0)
    number_pos = F.coalesce(F.array_position(words, number_token), F.lit(0))
    name_tokens = F.filter(
        words, lambda word, i: (i + 1 != number_pos) & abbreviations[word].isNull()
    )
    abbreviated = F.transform(words, lambda word: abbreviations[word])
    kind = F.array_join(
        F.array_intersect(F.map_values(abbreviations), abbreviated), " "
    )
    name = F.nullif(F.array_join(F.sort_array(name_tokens), " "), F.lit(""))
    return [
        F.nullif(number_token.try_cast("int"), F.lit(0)).alias("number"),
        F.coalesce(name, kind).alias("name"),
        kind.alias("kind"),
    ]

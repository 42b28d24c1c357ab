"""Strict text parsing and formatting. Unparseable values become null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType

# An optional sign and ASCII digits, with or without a decimal point.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def upper_ascii(text: Column) -> Column:
    """Upper-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, data_type: DataType = DoubleType()) -> Column:
    """Parse a plain number, optionally space-padded, that fits ``data_type`` without rounding.

    A direct cast is more lenient: it accepts ``1e3`` and ``NaN``, and loses excess decimal places.
    """
    pattern = DECIMAL_PATTERN
    if isinstance(data_type, IntegralType | DecimalType):
        scale = getattr(data_type, "scale", 0)
        pattern = "[+-]?[0-9]+" + (rf"(\.[0-9]{{1,{scale}}})?" if scale else "")
    return F.when(
        is_full_match(text, f" *{pattern} *"), text.try_cast(data_type.simpleString())
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, optionally space-padded."""
    return F.when(
        is_full_match(text, " *[0-9]{4}-[0-9]{2}-[0-9]{2} *"), text.try_cast("date")
    )


def millions_label(amount: Column) -> Column:
    """Format an amount as a chart label such as ``2.3M``, rounding half away from zero."""
    tenths = F.round(amount / 1e5).cast("decimal(20,0)")
    return F.concat((tenths / 10).cast("decimal(20,1)").cast("string"), F.lit("M"))

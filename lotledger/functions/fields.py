"""Parsing of semicolon-delimited lines into fields.

Spark's CSV reader silently repairs malformed quoting and does not report a line's field count.
Validation needs to check both, so delivered lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import is_full_match

# Possessive quantifiers keep matching time linear and stack depth constant for any line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quote is misplaced or unclosed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        is_full_match(line, f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"),
        F.transform(raw_fields, _unquote),
    )


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools write at the start of a file."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)

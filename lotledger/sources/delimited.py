"""Read and write delimited text with a header and RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.sources.files import Location

# Multiline files cannot be split across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would be dropped from values containing a quote.
    "charToEscapeQuoteEscaping": '"',
}
# Spark reads both unquoted and quoted empty fields as null unless nullValue is overridden.
# The sentinel is a Unicode noncharacter, which does not occur in normal text.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": chr(0xFDD0)}


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    *,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read delimited files, taking the column names from the header.

    All columns are strings unless ``infer_types`` is set, which takes an extra pass over the data.
    An unquoted empty field is null and a quoted one is an empty string. Files with mismatched
    headers are rejected. ``multiline`` allows line breaks inside quotes, but limits parallelism
    to one task per file.
    """
    return spark.read.options(**_CSV_OPTIONS, **_KEEP_EMPTY_STRING_OPTIONS).csv(
        path,
        sep=separator,
        multiLine=multiline,
        inferSchema=infer_types,
        enforceSchema=False,
    )


def write_delimited(
    table: DataFrame, path: str, separator: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write a folder of delimited files, preserving all values and overwriting existing output."""
    Location(table.sparkSession, path).require_replaceable()
    table.write.mode("overwrite").partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, sep=separator)


def read_back_delimited(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read ``write_delimited`` output, failing if a header or value does not match the schema."""
    return spark.read.options(
        **_CSV_OPTIONS,
        **_KEEP_EMPTY_STRING_OPTIONS,
        enforceSchema=False,
        lineSep="\n",
        mode="FAILFAST",
        multiLine=True,
        recursiveFileLookup=True,
    ).csv(path, schema=schema, sep=separator)

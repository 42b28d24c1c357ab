"""Parse raw delivery lines into typed assessment roll records.

A delivery is a table of ``(file_name, line_no, raw_line)``, in which line 1 of each file is its
header. ``sources.text_lines`` reads a folder of text files into that schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotledger.functions.fields import split_fields, strip_byte_order_mark
from lotledger.functions.text import blank_to_null, lower_ascii, parse_number
from lotledger.operators.skew import (
    join_lookup,
    with_size_stats,
    repartition_for_parallelism,
)
from lotledger.sources.schemas import TAX_REPORT

HEADER_LINE = 1
ROW_COLUMNS = ["file_name", "line_no", *TAX_REPORT.names, "damaged"]


def parse_header_names(line: Column) -> Column:
    """Parse a header line into lowercase column names, or null if its quoting is malformed."""
    return split_fields(lower_ascii(strip_byte_order_mark(line)))


def validate_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_name, accepted)``, accepting headers that list the roll's columns in order."""
    matches_schema = parse_header_names(F.col("raw_line")) == F.lit(TAX_REPORT.names)
    is_valid = F.when(F.col("line_no") == HEADER_LINE, matches_schema).eqNullSafe(True)
    return with_size_stats(
        lines_df.groupBy("file_name").agg(F.bool_or(is_valid).alias("accepted"))
    )


def filter_lines_by_file(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep only the lines of the files listed in ``files_df``."""
    return join_lookup(
        lines_df, files_df.select("file_name"), ["file_name"], "left_semi"
    )


def parse_records(lines_df: DataFrame, header_checks_df: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of each accepted file into 29 typed fields.

    ``problems`` lists a line's parse errors: malformed ``quotes``, which null all its fields,
    ``too_few_fields``, ``too_many_fields``, or else the name of each numeric field that failed to
    parse. ``damaged`` flags lines with at least one error.
    """
    records_df = filter_lines_by_file(
        lines_df, header_checks_df.filter("accepted")
    ).filter((F.col("line_no") > HEADER_LINE) & (F.col("raw_line") != ""))
    typed_columns, cast_errors = {}, []
    for position, field in enumerate(TAX_REPORT):
        raw_value = F.get("fields", position)
        if isinstance(field.dataType, NumericType):
            typed_columns[field.name] = parse_number(raw_value, field.dataType)
            cast_errors.append(
                F.when((raw_value != "") & F.col(field.name).isNull(), field.name)
            )
        else:
            typed_columns[field.name] = blank_to_null(raw_value)

    n_fields = F.array_size("fields")
    problems = (
        F.when(n_fields.isNull(), F.lit(["quotes"]))
        .when(n_fields < len(TAX_REPORT), F.lit(["too_few_fields"]))
        .when(n_fields > len(TAX_REPORT), F.lit(["too_many_fields"]))
        .otherwise(F.array_compact(F.array(*cast_errors)))
    )
    return (
        repartition_for_parallelism(records_df)
        .withColumn("fields", split_fields(F.col("raw_line")))
        .withColumns(typed_columns)
        .withColumn("problems", problems)
        .withColumn("damaged", F.size("problems") > 0)
        .drop("fields")
    )

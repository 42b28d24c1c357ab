"""Pre-load diagnostic reports on a delivery, intended for the data supplier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.fields import split_fields
from lotledger.functions.text import is_full_match
from lotledger.operators.skew import repartition_for_parallelism
from lotledger.plans.roll.parsing import (
    HEADER_LINE,
    validate_headers,
    parse_header_names,
    parse_records,
)

# Column types from the narrowest to the widest. Each can hold every value of those before it.
INFERRED_TYPES = ("empty", "int", "bigint", "double", "string")


def summarise_delivery_problems(lines: DataFrame) -> DataFrame:
    """Return the affected line count and first line number for each file and problem.

    A rejected file reports only the ``header`` problem, since its lines cannot be validated.
    """
    header_results = validate_headers(lines)
    record_problems = parse_records(lines, header_results).select(
        "file_name", "line_no", F.explode_outer("problems").alias("problem")
    )
    header_problems = header_results.filter(~F.col("accepted")).select(
        "file_name",
        F.lit(HEADER_LINE).alias("line_no"),
        F.lit("header").alias("problem"),
    )
    return (
        record_problems.filter(F.col("problem").isNotNull())
        .unionByName(header_problems)
        .groupBy("file_name", "problem")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, even if its header is invalid.

    Only lines with the same field count as the header are used. Grouping by field count matches
    values to header names without a join and lets large files be pre-aggregated map-side.
    """
    line, value = F.col("raw_line"), F.col("value")
    is_header = F.col("line_no") == HEADER_LINE
    is_value = (F.col("line_no") > HEADER_LINE) & (value != "")
    max_type_rank = F.max(F.when(is_value, _type_rank(F.trim(value))).otherwise(0))
    cells = (
        repartition_for_parallelism(lines.filter(line != ""))
        .withColumn(
            "fields",
            F.when(is_header, parse_header_names(line)).otherwise(split_fields(line)),
        )
        .withColumn("n_fields", F.array_size("fields"))
        .select("*", F.posexplode_outer("fields").alias("index", "value"))
    )
    column_key = ["file_name", "n_fields", "index"]
    # Including the column name in the first grouping keeps its aggregates numeric, avoiding a sort.
    return (
        cells.groupBy(*column_key, F.when(is_header, value).alias("column_name"))
        .agg(F.count_if(is_value).alias("n_values"), max_type_rank.alias("widest"))
        .groupBy(*column_key)
        .agg(
            *(F.max(name).alias(name) for name in ("column_name", "n_values", "widest"))
        )
        .filter(F.col("column_name").isNotNull())
        .select(
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            "column_name",
            "n_values",
            F.get(F.lit(list(INFERRED_TYPES)), "widest").alias("inferred_type"),
        )
    )


def _type_rank(value: Column) -> Column:
    rank = INFERRED_TYPES.index
    return (
        F.when(~is_full_match(value, r"[+-]?[0-9]+(\.[0-9]+)?"), rank("string"))
        .when(value.contains("."), rank("double"))
        .when(value.try_cast("bigint").between(-(2**31), 2**31 - 1), rank("int"))
        .when(value.try_cast("bigint").isNotNull(), rank("bigint"))
        .otherwise(rank("double"))
    )

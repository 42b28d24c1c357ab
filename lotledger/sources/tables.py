"""Read and write tables with explicit schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lotledger.errors import InputError
from lotledger.sources import schemas
from lotledger.sources.delimited import read_delimited
from lotledger.sources.files import Location

_TEXT_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2", ".txt")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the assessment roll from ``data_dir``."""
    return read_table(spark, data_dir, "tax_report")


def open_input(
    spark: SparkSession, path: str, separator: str = ",", *, multiline: bool = False
) -> DataFrame:
    """Read a file or directory as delimited text if it has a text extension, else as Parquet."""
    if not Location(spark, path).exists():
        raise InputError(f"{path} does not exist")
    if path.rstrip("/").lower().endswith(_TEXT_SUFFIXES):
        return read_delimited(spark, path, separator, multiline=multiline)
    return spark.read.parquet(path)


def read_input_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read an input and cast it to ``schema``, matching columns by case-insensitive name.

    Extra columns are dropped, and values that cannot be cast become null.
    """
    df = open_input(spark, path, separator, multiline=multiline)
    require_columns(df, schema.names, path)
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.select(
        *(
            _cast_to_declared_type(source_fields[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )


def require_columns(table: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise ``InputError`` listing any required columns missing from ``table``."""
    available_columns = {name.lower() for name in table.columns}
    missing = [name for name in names if name.lower() not in available_columns]
    if missing:
        raise InputError(f"{source} lacks the columns: {', '.join(missing)}")


def write_parquet(table: DataFrame, path: str, *partition_by: str) -> None:
    """Write a Parquet table, overwriting any existing one."""
    Location(table.sparkSession, path).require_replaceable()
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )


def store(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table with ``write_parquet`` and read it back."""
    write_parquet(table, path, *partition_by)
    return read_stored(table.sparkSession, path, table.schema)


def overwrite_partitions(table: DataFrame, path: str, partition_by: str) -> None:
    """Add or overwrite the partitions present in ``table``, leaving all others untouched."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        path, partitionBy=partition_by
    )


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet table, restoring partition columns to their schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _cast_to_declared_type(field: StructField, target_type: DataType) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, StringType) and isinstance(target_type, IntegralType):
        # Spreadsheet tools write integers as "12.0" when the column has missing values.
        column = F.regexp_replace(column, r"\.0+\z", "")
    return column if field.dataType == target_type else column.try_cast(target_type)

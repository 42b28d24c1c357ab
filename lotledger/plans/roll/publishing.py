"""Publish the roll as semicolon-delimited text, partitioned by report year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import blank_to_null
from lotledger.operators.skew import repartition_for_parallelism
from lotledger.sources.delimited import read_back_delimited, write_delimited
from lotledger.sources.schemas import EXPORT_SEPARATOR, TAX_REPORT, TEXT


def publish_roll(roll_df: DataFrame, path: str) -> None:
    """Write the roll to ``year=<report year>`` partitions, overwriting existing output.

    Every file has a header and all 29 fields, so it is self-contained. Empty strings are written
    as null, as in the deliveries; every other value round-trips unchanged.
    """
    text_columns = {
        f.name: blank_to_null(F.col(f.name)) for f in TAX_REPORT if f.dataType == TEXT
    }
    df = roll_df.select(
        *TAX_REPORT.names, F.col("report_year").alias("year")
    ).withColumns(text_columns)
    write_delimited(
        repartition_for_parallelism(df), path, EXPORT_SEPARATOR, partition_by=["year"]
    )


def read_published_roll(spark: SparkSession, path: str) -> DataFrame:
    """Read a published roll, or a single year partition, validating every file's header."""
    return read_back_delimited(spark, path, TAX_REPORT, EXPORT_SEPARATOR)

"""Streaming file sources for corrections and export deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lotledger.errors import InputError
from lotledger.sources.files import Location
from lotledger.sources.schemas import TAX_EXPORT_LINES, TAX_UPDATES
from lotledger.sources.text_lines import with_file_metadata

# Moved files keep their modification time, and by default Spark skips files over a week old.
_MAX_FILE_AGE = "36500d"


def read_update_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of corrections from Parquet files."""
    return _read_parquet_stream(spark, path, TAX_UPDATES, files_per_batch)


def read_export_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of export text files. Line numbers are assigned later, per micro-batch."""
    return with_file_metadata(
        _build_stream_reader(spark, files_per_batch).text(
            _resolve_stream_path(spark, path)
        )
    )


def read_export_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of numbered export lines from Parquet files.

    All lines of an export file must arrive in the same micro-batch.
    """
    return _read_parquet_stream(spark, path, TAX_EXPORT_LINES, files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_resolve_stream_path(spark, path))
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark streams only from directories and globs."""
    location = Location(spark, path)
    if not location.exists():
        raise InputError(f"{path} does not exist")
    if not location.is_file():
        return path
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}{{{name}}}"

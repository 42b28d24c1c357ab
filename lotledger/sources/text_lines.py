"""Read text files into a DataFrame of numbered lines: ``(file_name, line_no, raw_line)``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.operators.skew import join_lookup
from lotledger.sources.files import Location
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise

_LINES_SCHEMA = "file_name string, line_no long, raw_line string"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a text file, or from the files directly inside a directory.

    A zero-byte file yields one empty line, so that a failed transfer is not overlooked.
    """
    if not Location(spark, path).exists():
        raise InputError(f"{path} does not exist")
    text_df = spark.read.text(path)
    lines_df = number_lines(with_file_metadata(text_df))
    placeholder_rows = [
        (unquote(url.rpartition("/")[2]), 1, "") for url in text_df.inputFiles()
    ]
    empty_files_df = create_result_table(spark, placeholder_rows, _LINES_SCHEMA).join(
        lines_df.filter(F.col("line_no") == 1), "file_name", "left_anti"
    )
    return lines_df.union(materialise(empty_files_df))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name and block start offset to each line of a text source."""
    # Spark URL-encodes the name but leaves "+" literal, so escape it before decoding.
    escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("raw_line"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file to the unshuffled output of ``with_file_metadata``.

    A large file is split across tasks. Each task numbers the lines in its own block, and the
    line counts of the preceding blocks are then added as an offset.
    """
    block_keys = ["file_name", "block"]
    indexed_df = materialise(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
    )
    blocks_df = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        *block_keys, (cumulative_count - F.col("last")).alias("offset")
    )
    return join_lookup(indexed_df, materialise(offsets_df), block_keys).select(
        "file_name", (F.col("serial") + F.col("offset")).alias("line_no"), "raw_line"
    )

"""Deterministic, hash-based sampling that is independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import rows_per_task

# Oversampling by this many standard deviations keeps the chance of too few rows below 1e-20.
_OVERSAMPLING_STDDEVS = 10


def uniform_draw(seed: int | str, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined by the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def sample_exactly(
    df: DataFrame,
    size: int,
    total_rows: int,
    seed: int,
    generator: Column | None = None,
) -> DataFrame:
    """Sample exactly ``size`` of ``total_rows`` rows without replacement, or all if there are fewer.

    Each row, including each duplicate, gets its own pseudorandom number, and the rows with the
    smallest numbers are selected. Numbers far above the expected cutoff are filtered out map-side,
    so the final sort sees little more than ``size`` rows regardless of the number of tasks.

    If ``generator`` is given, it expands each row and adds columns, and ``total_rows`` counts the
    expanded rows. These are filtered as they are generated and never shuffled in full.
    """
    generated_cols = [] if generator is None else [generator]
    population_df = df.select("*", *generated_cols)
    if total_rows <= size:
        return population_df
    oversampled_size = (math.sqrt(size) + _OVERSAMPLING_STDDEVS) ** 2
    # The hash skips nulls, so without the flags ("a", null) and (null, "a") would collide.
    null_flags = [F.isnull(name) for name in population_df.columns]
    return (
        number_duplicates(df, "_copy")
        .select("*", *generated_cols)
        .withColumn(
            "_draw", uniform_draw(seed, *population_df.columns, *null_flags, "_copy")
        )
        .filter(F.col("_draw") < oversampled_size / total_rows)
        .orderBy("_draw", *population_df.columns)
        .limit(size)
        .select(*population_df.columns)
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a 1-based index within each set of identical rows."""
    block_size = rows_per_task(df.sparkSession)
    n_copies = F.col("_copies")
    block_start = F.col("_first")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    extra_blocks_df = (
        counts_df.filter(n_copies > block_size)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(block_size + 1), n_copies, F.lit(block_size))),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
        )
    )
    blocks_df = counts_df.withColumn("_first", F.lit(1)).unionByName(extra_blocks_df)
    copy_numbers = F.sequence(
        block_start, F.least(n_copies, block_start + block_size - 1)
    )
    return blocks_df.select(*df.columns, F.explode(copy_numbers).alias(output_col))

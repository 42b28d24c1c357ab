"""Skew-aware joins for data in which one key holds a large share of the rows.

One housing complex can account for a third of the assessment roll. Adaptive query execution splits
a skewed key only when both sides of the join come directly from a shuffle, which is rare here, so
these joins detect and salt hot keys themselves. Which keys are treated as hot never affects results.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.files import get_parquet_row_count
from lotledger.sources.scratch import materialise

ROWS_PER_TASK_OPTION = "spark.lotledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000
# A key outside the top 10,000 holds under 0.01% of the rows and does not need salting.
MAX_HOT_KEYS = 10_000

_MIN_BYTES_PER_TASK = 128 * 1024
_SAMPLE_ROWS_PER_TASK = 200
# Skip hot key detection if the keys fit this many times in a broadcast and fill at most this many tasks.
_SKIP_PROBE_SIZE_FACTOR = 16
_SKIP_PROBE_MAX_TASKS = 4
_MAX_FOOTERS_TO_READ = 16
_SALT_COUNT_COLUMN = "_pieces"
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_OPTION, str(DEFAULT_ROWS_PER_TASK)))


def is_broadcastable(df: DataFrame, copies: int = 1) -> bool:
    """Whether so many copies of the table fit under ``spark.sql.autoBroadcastJoinThreshold``.

    The planner goes by file sizes, and repeated rows compress to almost nothing. So a table that
    passes its test must also have few enough rows, which its files' footers usually show.
    """
    max_bytes = _broadcast_threshold(df) // copies
    if _estimated_bytes(df) > max_bytes:
        return False
    return _has_at_most_rows(df, max_bytes // max(1, df._jdf.schema().defaultSize()))


def with_size_stats(summary_df: DataFrame) -> DataFrame:
    """Ensure an aggregate has accurate enough size statistics for choosing a join strategy.

    The planner estimates an aggregate to be as large as its input, so it is materialised unless
    it is already small enough to broadcast.
    """
    return summary_df if is_broadcastable(summary_df) else materialise(summary_df)


def repartition_for_parallelism(df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Repartition a small DataFrame with few input splits so that expensive work uses more cores.

    ``fan_out`` is the approximate number of rows that work produces per input row.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, _estimated_bytes(df) * fan_out // _MIN_BYTES_PER_TASK)
    has_few_splits = _estimated_bytes(df) <= _broadcast_threshold(df)
    return df.repartition(n_partitions) if n_partitions > 1 and has_few_splits else df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, estimated by sampling, or None if none exist.

    The result has at most ``MAX_HOT_KEYS`` rows and carries a broadcast hint.
    """
    df = df.select(*keys)
    spark = df.sparkSession
    max_rows = rows_per_task(spark)
    is_estimated_small = _estimated_bytes(
        df
    ) * _SKIP_PROBE_SIZE_FACTOR <= _broadcast_threshold(df)
    if is_estimated_small and _has_at_most_rows(df, _SKIP_PROBE_MAX_TASKS * max_rows):
        return None
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / max_rows)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * max_rows)).alias(_SALT_COUNT_COLUMN))
        .filter(F.col(_SALT_COUNT_COLUMN) > 1)
        .orderBy(F.desc(_SALT_COUNT_COLUMN))
        .limit(MAX_HOT_KEYS)
        .withColumn(
            _SALT_COUNT_COLUMN, F.least(_SALT_COUNT_COLUMN, F.lit(4 * n_partitions))
        )
        .toArrow()
    )
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (None if there are none)."""
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return df, None
    return (
        equi_join(df, hot_keys_df, keys, "left_anti", null_safe=True),
        equi_join(df, hot_keys_df, keys, "left_semi", null_safe=True),
    )


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named keys and an optional ``condition``, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    predicates = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), predicates, how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Uses a broadcast join if the lookup is small enough, and ``join_salted`` otherwise.
    """
    if is_broadcastable(lookup_df):
        return equi_join(df, F.broadcast(lookup_df), on, how, null_safe=null_safe)
    return join_salted(df, lookup_df, on, how, null_safe=null_safe)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` across several tasks."""
    df = _disable_broadcast_if_large(df)
    lookup_df = _disable_broadcast_if_large(lookup_df)
    hot_keys_df = find_hot_keys(df, on)
    if hot_keys_df is None:
        return equi_join(
            df, lookup_df, on, how, null_safe=null_safe, condition=condition
        )
    df = _salt_hot_keys(df, hot_keys_df, on, "_salt")
    lookup_df = _replicate_hot_keys(lookup_df, hot_keys_df, on, "_salt").drop(
        _SALT_COUNT_COLUMN
    )
    joined_df = equi_join(
        df, lookup_df, [*on, "_salt"], how, null_safe=null_safe, condition=condition
    )
    return joined_df.drop("_salt")


def left_join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames whose keys may be duplicated and skewed on either side."""
    right_df = right_df.dropna(subset=list(on))
    hot_keys_df = find_hot_keys(right_df, on)
    if hot_keys_df is None:
        return join_lookup(left_df, right_df, on, "left")
    salted_df = _salt_hot_keys(right_df, hot_keys_df, on, "_share").withColumn(
        "_matched", F.lit(True)
    )
    replicated_df = _replicate_hot_keys(
        left_df, hot_keys_df, on, "_share"
    ).withColumnRenamed(_SALT_COUNT_COLUMN, "_shares")
    # Duplicates compress so well that the planner might underestimate the table and broadcast it.
    joined_df = join_salted(
        replicated_df, salted_df.hint("merge"), [*on, "_share"], "left"
    )
    # A replicated row always matches in at least one salt bucket, so drop its unmatched replicas.
    filtered_df = joined_df.filter(
        F.col("_matched").isNotNull() | F.col("_shares").isNull()
    )
    return filtered_df.drop("_share", "_shares", "_matched")


def _disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``df`` is under the broadcast threshold only due to compression."""
    is_estimated_small = _estimated_bytes(df) <= _broadcast_threshold(df)
    return df.hint("merge") if is_estimated_small and not is_broadcastable(df) else df


def _has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check the row limit using Parquet footers if there are few files, or a bounded count otherwise."""
    files = df.inputFiles()
    if len(files) <= _MAX_FOOTERS_TO_READ and all(
        path.endswith(".parquet") for path in files
    ):
        return (
            sum(get_parquet_row_count(df.sparkSession, path) for path in files)
            <= max_rows
        )
    return df.limit(min(max_rows + 1, 2**31 - 1)).count() <= max_rows


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _salt_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Distribute the rows of each hot key across its salt buckets.

    Hashing the partition ID spreads out exact duplicates. Unlike a random number, it is stable
    across task retries. Columns containing a map or variant cannot be hashed and are skipped.
    """
    hashable_cols = [
        name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    salt = F.pmod(
        F.xxhash64(*hashable_cols, F.spark_partition_id()), F.col(_SALT_COUNT_COLUMN)
    )
    joined_df = equi_join(df, hot_keys_df, on, "left", null_safe=True)
    return joined_df.withColumn(salt_col, F.coalesce(salt, F.lit(0))).drop(
        _SALT_COUNT_COLUMN
    )


def _replicate_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate the rows of each hot key once per salt bucket."""
    salts = F.sequence(F.lit(0), F.coalesce(F.col(_SALT_COUNT_COLUMN), F.lit(1)) - 1)
    return equi_join(df, hot_keys_df, on, "left", null_safe=True).withColumn(
        salt_col, F.explode(salts)
    )

"""Exact medians computed without collecting a group's values in a single task.

Spark's ``median`` holds every distinct value of a group in one task's memory. Here each pass builds
a histogram with a bounded number of buckets and keeps only the bracket (value range) containing
each group's median. Values outside the bracket can then be clamped to its bounds without changing
the median, so the final pass counts only the few distinct values inside it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.skew import (
    equi_join,
    is_broadcastable,
    join_lookup,
    rows_per_task,
)
from lotledger.sources.scratch import materialise

# The value range is unknown on the first pass, so its buckets are logarithmic and under 2% wide.
_BUCKETS_PER_LOG_UNIT = 64
_BUCKETS_PER_BRACKET = 4096


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's exact median, averaging the two middle values for even counts.

    Null keys form their own groups. Null and non-finite values are ignored, and groups with no
    remaining values are omitted. ``weight`` names an optional column of frequency weights.
    ``df`` is scanned at least twice, so it should be cheap to read.
    """
    value = F.col("_value")
    values_df = df.select(
        *keys,
        F.col(value_col).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    ).filter(F.abs(value) < float("inf"))

    signed_log = F.signum(value) * F.log1p(F.abs(value))
    brackets_df = _find_median_brackets(
        values_df, keys, F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
    )
    if not is_broadcastable(values_df):
        brackets_df = _narrow_brackets(values_df, keys, materialise(brackets_df))
    middle_values_df = _find_median_brackets(
        _clamp_to_brackets(values_df, keys, brackets_df), keys, value
    )
    return middle_values_df.select(
        *keys, (F.col("_low") / 2 + F.col("_high") / 2).alias(output_col)
    )


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per group and append the exact median of ``value_col`` as ``output_col``."""
    summary_df = df.groupBy(*keys).agg(*aggregates)
    return equi_join(
        summary_df,
        compute_medians(df, keys, value_col, output_col),
        keys,
        "left",
        null_safe=True,
    )


def _narrow_brackets(
    values_df: DataFrame, keys: Sequence[str], brackets_df: DataFrame
) -> DataFrame:
    """Subdivide the brackets until each contains few enough values for one task."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    # Out-of-range values are clamped to the bounds, so each bound gets its own bucket.
    bucket = (
        F.when(value == low, -1)
        .when(value == high, _BUCKETS_PER_BRACKET + 1)
        .otherwise(F.floor((value - low) / (high - low) * _BUCKETS_PER_BRACKET))
    )
    exceeds_task_limit = F.col("_inside") > rows_per_task(values_df.sparkSession)
    while not brackets_df.filter(exceeds_task_limit).isEmpty():
        brackets_df = materialise(
            _find_median_brackets(
                _clamp_to_brackets(values_df, keys, brackets_df), keys, bucket
            )
        )
    return brackets_df


def _clamp_to_brackets(
    values_df: DataFrame, keys: Sequence[str], brackets_df: DataFrame
) -> DataFrame:
    bracketed_df = join_lookup(
        values_df, brackets_df.drop("_inside"), keys, null_safe=True
    )
    return bracketed_df.withColumn(
        "_value", F.least(F.greatest("_value", "_low"), "_high")
    )


def _find_median_brackets(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each group's tightest known range containing both middle values, with its row count.

    If both values fall in one bucket, the range is that bucket's min and max. Otherwise they are
    the max of one bucket and the min of the next, with no rows in between.
    """
    histogram_df = values_df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sum("_weight").alias("_rows"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("_rows").over(cumulative_window)
    total = F.sum("_rows").over(group_window)
    is_median_bucket = (2 * cumulative >= total) & (
        2 * (cumulative - F.col("_rows")) <= total
    )
    first_max, last_min = F.min("_max"), F.max("_min")
    return (
        histogram_df.withColumn("_middle", is_median_bucket)
        .filter("_middle")
        .groupBy(*keys)
        .agg(
            F.least(first_max, last_min).alias("_low"),
            F.greatest(first_max, last_min).alias("_high"),
            F.when(last_min < first_max, F.sum("_rows")).otherwise(0).alias("_inside"),
        )
    )

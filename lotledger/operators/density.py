"""Exact Gaussian kernel density estimation on an evenly spaced grid."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.statistics import flush_to_zero, has_variance
from lotledger.operators.skew import repartition_for_parallelism

# Beyond this many bandwidths from its centre, the kernel underflows to exactly zero.
_KERNEL_CUTOFF = 39


def estimate_kernel_densities(
    df: DataFrame, curves: Mapping[str, str], grid: range, smoothing: float
) -> DataFrame:
    """Return one row per grid point ``x``, with a density column for each of ``curves``.

    ``curves`` maps output names to value columns. The bandwidth is ``smoothing`` times Scott's
    rule, and a curve is all null if its values are constant. Rows are pre-aggregated by value, and
    each value contributes to the grid points within the kernel cutoff. ``df`` is scanned twice.
    """
    statistics = df.agg(
        *(
            F.struct(
                F.count(value), F.when(has_variance(F.col(value)), F.stddev_samp(value))
            ).alias(name)
            for name, value in curves.items()
        )
    ).first()
    bandwidths = {
        name: F.lit(smoothing * stddev * n**-0.2 if stddev else None).cast("double")
        for name, (n, stddev) in statistics.asDict().items()
    }

    value_cols = [
        F.col(value).cast("double").alias(name) for name, value in curves.items()
    ]
    value_counts = (
        df.unpivot([], value_cols, "curve", "value").groupBy("curve", "value").count()
    )
    value = F.col("value")
    bandwidth = F.coalesce(
        *(F.when(F.col("curve") == name, h) for name, h in bandwidths.items())
    )
    centre_index = (value - grid.start) / grid.step
    cutoff_steps = _KERNEL_CUTOFF * F.col("h") / grid.step
    first_index = F.greatest(F.ceil(centre_index - cutoff_steps), F.lit(0))
    last_index = F.least(F.floor(centre_index + cutoff_steps), F.lit(len(grid) - 1))
    position = grid.start + F.col("id") * grid.step
    kernel = F.col("count") * F.exp(-0.5 * ((position - value) / F.col("h")) ** 2)
    kernel_sums = (
        repartition_for_parallelism(
            value_counts.withColumn("h", bandwidth).dropna(), fan_out=len(grid)
        )
        .filter(first_index <= last_index)
        .withColumn("id", F.explode(F.sequence(first_index, last_index)))
        .groupBy("id")
        .agg(
            *(
                F.sum(F.when(F.col("curve") == name, kernel)).alias(name)
                for name in curves
            )
        )
    )

    densities = (
        flush_to_zero(
            F.coalesce(name, F.lit(0.0))
            / (statistics[name][0] * h * math.sqrt(2 * math.pi))
        ).alias(name)
        for name, h in bandwidths.items()
    )
    grid_indices = df.sparkSession.range(len(grid))
    return grid_indices.join(kernel_sums, "id", "left").select(
        position.alias("x"), *densities
    )

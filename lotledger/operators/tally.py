"""Per-point target counts and nearest targets within a radius, with handling for dense cells."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.geometry import DistanceMetric
from lotledger.operators.patches import CELL_DIAGONAL, build_patches, split_dense_cells
from lotledger.operators.skew import (
    join_lookup,
    with_size_stats,
    repartition_for_parallelism,
)
from lotledger.operators.spatial import join_within_radius
from lotledger.sources.scratch import materialise

# Targets in a radius-wide cell are joined individually up to this many distinct locations.
CROWDED_CELL = 1024


def count_within_radius(
    points: DataFrame,
    targets: DataFrame,
    name: str,
    radius: float,
    metric: DistanceMetric,
) -> DataFrame:
    """Add ``in_reach``, the number of targets within ``radius``, and the ``nearest`` of them.

    ``points`` must be distinct and have a ``place`` column. ``targets`` needs coordinates in
    ``target`` and the column given by ``name``. ``nearest`` is a struct of distance and name, with
    ties broken by the smallest name.
    """
    aggregates = [F.min(name).alias(name), F.count("*").alias("weight")]
    locations = with_size_stats(targets.groupBy("target").agg(*aggregates))
    sparse_targets, dense_targets = split_dense_cells(
        locations, "target", radius, CROWDED_CELL, metric
    )
    points = repartition_for_parallelism(points)
    pair_dfs = [join_within_radius(points, sparse_targets, radius, metric, "left")]
    if dense_targets is not None:
        pair_dfs += _join_dense_cells(points, dense_targets, name, radius, metric)

    columns = [*points.columns, "distance", name, "weight"]
    neighbour = F.when(F.col("distance").isNotNull(), F.struct("distance", name))
    return (
        reduce(DataFrame.union, (pairs.select(*columns) for pairs in pair_dfs))
        .groupBy(*points.columns)
        .agg(
            F.coalesce(F.sum("weight"), F.lit(0)).alias("in_reach"),
            F.min(neighbour).alias("nearest"),
        )
    )


def _join_dense_cells(
    points: DataFrame,
    targets: DataFrame,
    name: str,
    radius: float,
    metric: DistanceMetric,
) -> Iterator[DataFrame]:
    """Yield point-patch pairs within ``radius``, representing each patch by its sample target.

    A patch is subdivided only if it may cross the radius boundary or contain the nearest target.
    """
    distance = F.col("distance")
    slack = F.col("slack")
    aggregates = [F.min_by(name, "target").alias(name), F.sum("weight").alias("weight")]
    cell_size = radius / 2
    patches = build_patches(targets, "target", cell_size, metric, aggregates)
    padded_radius = radius + CELL_DIAGONAL * cell_size
    pairs = join_within_radius(
        points, patches.withColumnRenamed("sample", "target"), padded_radius, metric
    )
    min_distance = F.min(distance).over(Window.partitionBy(*points.columns))
    needs_split = (slack > 0) & (
        (distance - slack <= min_distance) | (distance + slack > radius)
    )
    while True:
        candidates = materialise(
            pairs.filter(distance - slack <= radius).select(
                *points.columns,
                "patch",
                "distance",
                name,
                "weight",
                needs_split.alias("in_doubt")
            )
        )
        yield candidates.filter(~F.col("in_doubt"))
        parents = candidates.filter("in_doubt").select(
            *points.columns, F.col("patch").alias("parent")
        )
        if parents.isEmpty():
            return
        cell_size /= 2
        child_patches = build_patches(targets, "target", cell_size, metric, aggregates)
        pairs = join_lookup(parents, child_patches, ["parent"]).withColumn(
            "distance", metric.distance(F.col("place"), F.col("sample"))
        )

"""Exact distance joins, implemented as equi-joins on grid cells.

Points store their coordinates in the struct column ``place`` and targets in ``target``. The
remaining target columns are attributes, used in column order to break distance ties.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geometry import DistanceMetric
from lotledger.operators.ordering import top_n_per_group
from lotledger.operators.shortlists import GridAxis, broadcast_nearest_join
from lotledger.operators.skew import (
    equi_join,
    is_broadcastable,
    join_lookup,
    join_salted,
    repartition_for_parallelism,
)
from lotledger.sources.scratch import materialise

# Target sets up to this size, such as the stations of a network, are broadcast.
FEW_TARGETS = 2_000

_TARGETS_PER_CELL = 32
_RADIUS_GROWTH_FACTOR = 4
_INITIAL_RADIUS_DEGREES = 0.01
_MIN_RADIUS_DEGREES = 1e-9
# Tolerance for rounding differences between Cartesian distance and the metric's own distance.
_MARGIN_DEGREES = 1e-11


def get_grid_cell(place: Column, cell_size: float, metric: DistanceMetric) -> Column:
    """Return the Cartesian grid cell containing a point, as a struct of indices."""
    axes = enumerate(metric.axes(place))
    return F.struct(*(F.floor(axis / cell_size).alias(f"axis_{i}") for i, axis in axes))


def join_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius: float,
    metric: DistanceMetric,
    how: str = "inner",
) -> DataFrame:
    """Join each point to every target at most ``radius`` away, adding their ``distance``.

    Cells are twice the radius wide, so each target is replicated to the two cells its radius
    overlaps along each axis. A point joins on its own cell only, so every pair appears exactly
    once. ``how="left"`` keeps points with no target in range.
    """
    padded_radius = radius + _MARGIN_DEGREES * metric.per_degree
    cell_size = 2 * padded_radius
    point_cells, point_axes = _with_axes(points, "place", metric)
    target_cells, target_axes = _with_axes(targets, "target", metric)
    point_cells = point_cells.withColumn(
        "_cell", F.xxhash64(*(F.floor(axis / cell_size) for axis in point_axes))
    )
    index_cols = [f"_index_{i}" for i in range(len(target_axes))]
    for name, axis in zip(index_cols, target_axes):
        span = F.sequence(
            F.floor((axis - padded_radius) / cell_size),
            F.floor((axis + padded_radius) / cell_size),
        )
        target_cells = target_cells.withColumn(name, F.explode(span))
    target_cells = target_cells.withColumn("_cell", F.xxhash64(*index_cols)).drop(
        *index_cols
    )

    distance = metric.distance(F.col("place"), F.col("target"))
    in_range = (
        _squared_distance(point_axes, target_axes) <= padded_radius * padded_radius
    ) & (distance <= radius)
    if is_broadcastable(targets, copies=2 ** len(index_cols)):
        pairs = equi_join(
            point_cells, F.broadcast(target_cells), ["_cell"], how, condition=in_range
        )
    else:
        # Force a sort-merge join, because the planner's size estimate ignores the replicated rows.
        pairs = join_salted(
            point_cells, target_cells.hint("merge"), ["_cell"], how, condition=in_range
        )
    return pairs.select(*points.columns, *targets.columns, distance.alias("distance"))


def with_k_nearest_targets(
    points: DataFrame, targets: DataFrame, k: int, radius: float, metric: DistanceMetric
) -> DataFrame:
    """Add ``nearest``, an array of up to ``k`` nearest targets within ``radius``.

    Elements are structs of distance and target attributes, sorted nearest first. The rows of
    ``points`` must be distinct. To limit candidate pairs, the search starts with a radius suited
    to the densest cell and expands only for points that still have fewer than ``k`` matches.
    """
    attribute_cols = _target_attribute_columns(targets)
    # Among targets with identical coordinates, only the first k can appear in any result.
    targets = materialise(
        top_n_per_group(targets, ["target"], attribute_cols, k, "_nth").drop("_nth")
    )
    search_radius = _choose_initial_radius(targets, radius, metric)
    results, pending = [], points
    while search_radius < radius:
        matches = materialise(
            _find_k_nearest(pending, targets, k, search_radius, metric)
        )
        results.append(matches.filter(F.size("nearest") == k))
        pending = matches.filter(F.size("nearest") < k).drop("nearest")
        if pending.isEmpty():
            break
        search_radius *= _RADIUS_GROWTH_FACTOR
    else:
        results.append(_find_k_nearest(pending, targets, k, radius, metric))
    return reduce(DataFrame.unionByName, results)


def with_nearest_target(
    points: DataFrame, targets: DataFrame, metric: DistanceMetric
) -> DataFrame:
    """Add ``nearest``, the distance and attributes of the nearest target, with no radius limit.

    It is null if the point is invalid for the metric or there are no valid targets.
    A small target set is broadcast, so the points are not shuffled.
    """
    place, target = F.col("place"), F.col("target")
    attribute_cols = _target_attribute_columns(targets)
    targets = targets.filter(metric.accepts(target)).select(*attribute_cols, target)
    probabilities = [i / 10 for i in range(11)]
    n_targets, *deciles = targets.agg(
        F.count("*"),
        *(F.percentile_approx(target[axis], probabilities) for axis in ("lat", "lon")),
    ).first()
    if n_targets > FEW_TARGETS:
        locations = points.select(place).filter(metric.accepts(place)).distinct()
        matches = with_k_nearest_targets(locations, targets, 1, math.inf, metric)
        matches = matches.withColumn("nearest", F.get("nearest", 0))
        return join_lookup(points, matches, ["place"], "left")

    lat_axis, lon_axis = map(GridAxis.around_densest, deciles)
    distance = metric.distance(place, F.col("nearest.target")).alias("distance")
    nearest = F.struct(distance, *(f"nearest.{name}" for name in attribute_cols))
    matches = broadcast_nearest_join(points, targets, lat_axis, lon_axis, metric)
    return matches.withColumn("nearest", F.when(F.isnotnull("nearest"), nearest))


def _find_k_nearest(
    points: DataFrame, targets: DataFrame, k: int, radius: float, metric: DistanceMetric
) -> DataFrame:
    order_cols = ["distance", *_target_attribute_columns(targets)]
    pairs = join_within_radius(
        repartition_for_parallelism(points), targets, radius, metric, "left"
    )
    neighbour = F.when(F.col("distance").isNotNull(), F.struct(*order_cols))
    return (
        top_n_per_group(pairs, points.columns, order_cols, k, "_nth")
        .groupBy(*points.columns)
        .agg(F.sort_array(F.collect_list(neighbour)).alias("nearest"))
    )


def _choose_initial_radius(
    targets: DataFrame, max_radius: float, metric: DistanceMetric
) -> float:
    """Choose a search radius, at most ``max_radius``, at which no cell has too many targets."""
    radius = (
        max_radius
        if math.isfinite(max_radius)
        else _INITIAL_RADIUS_DEGREES * metric.per_degree
    )
    while radius > _MIN_RADIUS_DEGREES * metric.per_degree:
        cell_counts = targets.groupBy(
            get_grid_cell(F.col("target"), 2 * radius, metric)
        ).count()
        max_count = cell_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= _RADIUS_GROWTH_FACTOR * _TARGETS_PER_CELL:
            break
        radius /= _RADIUS_GROWTH_FACTOR ** math.ceil(
            math.log(max_count / _TARGETS_PER_CELL, _RADIUS_GROWTH_FACTOR**3)
        )
    return radius


def _target_attribute_columns(targets: DataFrame) -> list[str]:
    return [name for name in targets.columns if name != "target"]


def _with_axes(
    df: DataFrame, column: str, metric: DistanceMetric
) -> tuple[DataFrame, list[Column]]:
    axes = {f"_{column}_{i}": axis for i, axis in enumerate(metric.axes(F.col(column)))}
    return df.withColumns(axes), [F.col(name) for name in axes]


def _squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return reduce(add, (delta * delta for delta in map(sub, a, b)))

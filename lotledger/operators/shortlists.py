"""Nearest-neighbour join to a small target set, such as stations, without shuffling the points.

The map is divided into a fixed number of grid cells, which are smallest where the targets are
densest and widen outwards. Each cell gets a shortlist of candidate targets that could be nearest to
a point inside it. That table is broadcast, and each point is compared only with its cell's candidates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.geometry import DistanceMetric

_CELLS_PER_SIDE = 48
_MIN_WIDTH_DEGREES = 0.01
# Longer shortlists are dropped to bound the broadcast size. Those cells fall back to all targets.
_MAX_CANDIDATES = 64
# Pad the cell size slightly so that rounding errors cannot exclude a valid candidate.
_SAFETY_FACTOR = 1.001


@dataclass(frozen=True)
class GridAxis:
    """A grid axis spanning 360 degrees each side of ``middle``, with cells widening beyond ``width``."""

    middle: float
    width: float

    @classmethod
    def around_densest(cls, quantiles: Sequence[float] | None) -> Self:
        """Build an axis with its finest resolution where the target quantiles are closest together."""
        low, high = min(
            pairwise(quantiles or (0.0, 0.0)), key=lambda pair: pair[1] - pair[0]
        )
        return cls((low + high) / 2, max(high - low, _MIN_WIDTH_DEGREES))

    @property
    def _step(self) -> float:
        return 2 * math.asinh(360 / self.width) / _CELLS_PER_SIDE

    def cell(self, degrees: Column) -> Column:
        """Return the index of the cell containing a coordinate. Cell 0 starts at ``middle``."""
        return F.floor(F.asinh((degrees - self.middle) / self.width) / self._step)

    def start(self, cell_index: Column) -> Column:
        """Return the coordinate at which a cell starts."""
        return self.middle + self.width * F.sinh(cell_index * self._step)


def broadcast_nearest_join(
    points_df: DataFrame,
    targets_df: DataFrame,
    lat_axis: GridAxis,
    lon_axis: GridAxis,
    metric: DistanceMetric,
) -> DataFrame:
    """Add the nearest target's row as ``nearest``, breaking ties by ascending struct order.

    All targets are sent to every task, so the caller must check that they are small enough to broadcast.
    """
    candidate = F.struct("*", *_named_axes("target", metric))
    all_targets = targets_df.agg(F.sort_array(F.collect_list(candidate))).scalar()
    cells_df = _build_grid_cells(
        points_df.sparkSession, lat_axis, lon_axis, metric
    ).withColumn("_candidates", all_targets)

    position = F.col("place")
    is_valid = metric.accepts(position)
    candidates_df = (
        points_df.withColumns(
            {
                "_row": lat_axis.cell(position["lat"]),
                "_column": lon_axis.cell(position["lon"]),
            }
        )
        .join(
            F.broadcast(_prune_candidates(cells_df, metric)),
            ["_row", "_column"],
            "left",
        )
        .withColumn(
            "_candidates", F.when(is_valid, F.coalesce("_candidates", all_targets))
        )
    )
    return _with_nearest(candidates_df, metric).select(*points_df.columns, "nearest")


def _build_grid_cells(
    spark: SparkSession, lat_axis: GridAxis, lon_axis: GridAxis, metric: DistanceMetric
) -> DataFrame:
    """Return one row per cell, with its centre as ``place`` and ``_diagonal`` bounding its diameter."""
    cells_per_side = _CELLS_PER_SIDE
    cells_df = spark.range(cells_per_side**2).selectExpr(
        f"id DIV {cells_per_side} - {cells_per_side // 2} AS _row",
        f"id % {cells_per_side} - {cells_per_side // 2} AS _column",
    )
    south, north = (lat_axis.start(F.col("_row") + offset) for offset in (0, 1))
    west, east = (lon_axis.start(F.col("_column") + offset) for offset in (0, 1))
    centre = F.struct(
        ((south + north) / 2).alias("lat"), ((west + east) / 2).alias("lon")
    )
    diagonal = F.hypot(north - south, east - west) * (
        metric.per_degree * _SAFETY_FACTOR
    )
    return cells_df.withColumns({"place": centre, "_diagonal": diagonal})


def _prune_candidates(cells_df: DataFrame, metric: DistanceMetric) -> DataFrame:
    """Drop targets that are farther than the centre's nearest target from every point in a cell.

    Moving half a diagonal changes the difference between the squared distances to two targets by
    at most the diagonal times the distance between those targets.
    """
    candidate_predicate = "_gaps[i] - _least <= _diagonal * sqrt(_from_nearest[i])"
    return (
        _with_nearest(cells_df, metric)
        .withColumn("_from_nearest", _squared_distances_from("nearest", metric))
        .withColumn("_least", F.explode(F.array(F.array_min("_gaps"))))
        .withColumn(
            "_shortlist",
            F.expr(f"filter(_candidates, (candidate, i) -> {candidate_predicate})"),
        )
        .selectExpr(
            "_row",
            "_column",
            f"if(size(_shortlist) <= {_MAX_CANDIDATES}, _shortlist, NULL) AS _candidates",
        )
    )


def _with_nearest(candidates_df: DataFrame, metric: DistanceMetric) -> DataFrame:
    """Add the squared Cartesian distances as ``_gaps`` and the closest candidate as ``nearest``.

    Squared Cartesian distances rank candidates in the same order as true distances.
    Scalar values are wrapped in generators because the planner would inline a plain expression
    into later filters and lambdas, repeating the search.
    """
    nearest_candidate = F.expr(
        "slice(_candidates, int(array_position(_gaps, array_min(_gaps))), 1)"
    )
    return (
        candidates_df.withColumn(
            "_here", F.explode(F.array(F.struct(*_named_axes("place", metric))))
        )
        .withColumn("_gaps", _squared_distances_from("_here", metric))
        .withColumn("nearest", F.explode_outer(nearest_candidate))
    )


def _named_axes(position_col: str, metric: DistanceMetric) -> list[Column]:
    return [
        axis.alias(f"axis_{i}")
        for i, axis in enumerate(metric.axes(F.col(position_col)))
    ]


def _squared_distances_from(origin_col: str, metric: DistanceMetric) -> Column:
    squared_diffs = (
        f"pow(other.axis_{i} - {origin_col}.axis_{i}, 2)" for i in range(metric.n_axes)
    )
    return F.expr(f"transform(_candidates, other -> {' + '.join(squared_diffs)})")

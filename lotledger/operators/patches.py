"""Summarise dense point sets as grid patches that can be subdivided until a query is resolved.

A patch is the set of points in one grid cell. It is represented by one of those points, ``sample``,
and by ``slack``, an upper bound on the distance from the sample to any other point in the patch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geometry import DistanceMetric
from lotledger.operators.skew import join_lookup
from lotledger.operators.spatial import get_grid_cell
from lotledger.sources.scratch import materialise

# Slightly above sqrt(3), so that it also bounds distances along a curved surface.
CELL_DIAGONAL = 1.75


def split_dense_cells(
    points_df: DataFrame,
    position_col: str,
    cell_size: float,
    max_points: int,
    metric: DistanceMetric,
) -> tuple[DataFrame, DataFrame | None]:
    """Return points in cells with at most ``max_points``, and those in denser cells (or None)."""
    gridded_df = points_df.withColumn(
        "_crowd", get_grid_cell(F.col(position_col), cell_size, metric)
    )
    dense_cells_df = (
        gridded_df.groupBy("_crowd")
        .count()
        .filter(F.col("count") > max_points)
        .select("_crowd")
    )
    if dense_cells_df.isEmpty():
        return points_df, None
    dense_cells_df = materialise(dense_cells_df)
    return (
        materialise(
            join_lookup(gridded_df, dense_cells_df, ["_crowd"], "left_anti").drop(
                "_crowd"
            )
        ),
        materialise(
            join_lookup(gridded_df, dense_cells_df, ["_crowd"], "left_semi").drop(
                "_crowd"
            )
        ),
    )


def build_patches(
    points_df: DataFrame,
    position_col: str,
    cell_size: float,
    metric: DistanceMetric,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Group distinct positions into one patch per grid cell and compute ``aggregates`` for each.

    ``parent`` is the enclosing patch on the grid with twice the ``cell_size``.
    """
    position = F.col(position_col)
    cells = [
        get_grid_cell(position, 2 * cell_size, metric),
        get_grid_cell(position, cell_size, metric),
    ]
    slack = F.when(F.count("*") > 1, CELL_DIAGONAL * cell_size).otherwise(0.0)
    grouped = points_df.groupBy(cells[0].alias("parent"), cells[1].alias("patch"))
    return materialise(
        grouped.agg(F.min(position).alias("sample"), slack.alias("slack"), *aggregates)
    )

"""Compute the maximum planar distance within each group of points, without comparing all pairs."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import equi_join, join_lookup
from lotledger.sources.scratch import materialise

# Pickle the hull functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_diameters(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct point count ``n_points`` and ``diameter`` per group of non-null keys.

    For up to two points, the diameter is the bounding box diagonal. For larger groups, the two
    furthest points are convex hull vertices. The hull of partial hulls equals the full hull, so
    each task first computes partial hulls and only their vertices are shuffled.
    """
    distinct_points = materialise(
        points.select(*keys, "lat", "lon").dropna().distinct()
    )
    lat_span = F.max("lat") - F.min("lat")
    lon_span = F.max("lon") - F.min("lon")
    bounding_boxes = distinct_points.groupBy(*keys).agg(
        F.count("*").alias("n_points"), F.hypot(lat_span, lon_span).alias("diagonal")
    )
    large_groups = bounding_boxes.where(F.col("n_points") > 2).select(*keys)
    if large_groups.isEmpty():
        return bounding_boxes.withColumnRenamed("diagonal", "diameter")

    def compute_partial_hulls(
        batches: Iterable[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coords = batch[["lat", "lon"]].to_numpy()
            groups = batch.groupby(list(keys)).indices.values()
            yield batch.iloc[
                [row for rows in groups for row in rows[convex_hull(coords[rows])]]
            ]

    def compute_group_diameter(vertices: pd.DataFrame) -> pd.DataFrame:
        coords = vertices[["lat", "lon"]].to_numpy()
        return (
            vertices[list(keys)]
            .head(1)
            .assign(widest=convex_polygon_diameter(coords[convex_hull(coords)]))
        )

    hull_diameters = (
        join_lookup(distinct_points, large_groups, keys, "left_semi")
        .mapInPandas(compute_partial_hulls, distinct_points.schema)
        .groupBy(*keys)
        .applyInPandas(
            compute_group_diameter,
            large_groups.withColumn("widest", F.lit(None).cast("double")).schema,
        )
    )
    return equi_join(bounding_boxes, hull_diameters, keys, "left").select(
        *keys, "n_points", F.coalesce("widest", "diagonal").alias("diameter")
    )


def convex_hull(coords: np.ndarray) -> list[int]:
    """Return the row indices of the hull's vertices in boundary order (Andrew's monotone chain)."""
    order = np.lexsort(coords.T[::-1]).tolist()
    xy = coords.tolist()

    def is_left_turn(a: int, b: int, c: int) -> bool:
        (ax, ay), (bx, by), (cx, cy) = xy[a], xy[b], xy[c]
        return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)

    def build_half_hull(rows: Iterable[int]) -> list[int]:
        vertices: list[int] = []
        for row in rows:
            while len(vertices) > 1 and not is_left_turn(
                vertices[-2], vertices[-1], row
            ):
                vertices.pop()
            vertices.append(row)
        return vertices[:-1]

    return build_half_hull(order) + build_half_hull(reversed(order)) or order


def convex_polygon_diameter(vertices: np.ndarray) -> float:
    """Return the diameter of a convex polygon whose vertices are in anticlockwise order.

    Uses rotating calipers: the diameter joins an endpoint of some edge to its antipodal vertex.
    """
    edges = np.roll(vertices, -1, axis=0) - vertices
    edge_angles = np.arctan2(edges[:, 1], edges[:, 0])
    exterior_angles = np.abs((np.diff(edge_angles) + np.pi) % (2 * np.pi) - np.pi)
    cumulative_angles = np.concatenate([[0.0], np.cumsum(exterior_angles)])
    antipodal_indices = np.searchsorted(
        cumulative_angles, (cumulative_angles + np.pi) % (2 * np.pi)
    )
    distances = (
        np.hypot(
            *(endpoints - vertices[(antipodal_indices + offset) % len(vertices)]).T
        ).max()
        for endpoints in (vertices, np.roll(vertices, -1, axis=0))
        for offset in (-1, 0, 1)
    )
    return float(max(distances))

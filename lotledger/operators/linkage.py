"""Single-linkage clustering of points with a distance threshold.

Linking every nearby pair would be quadratic in dense regions. Instead, points are assigned to grid
cells small enough that all points in a cell are connected, and only edges between cells are needed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geometry import DistanceMetric
from lotledger.operators.components import connected_components
from lotledger.operators.patches import CELL_DIAGONAL, build_patches, split_dense_cells
from lotledger.operators.skew import join_lookup
from lotledger.operators.spatial import get_grid_cell, join_within_radius
from lotledger.sources.scratch import materialise

# Cells with more distinct points than this are dense. Two dense cells are not compared pointwise.
CROWDED_CELL = 32


def single_linkage(
    points: DataFrame, radius: float, metric: DistanceMetric
) -> DataFrame:
    """Add a ``cluster`` ID shared by all points connected through hops of at most ``radius``.

    Coordinates are read from the struct column ``place``. Cluster IDs are opaque.
    """
    cell_size = radius / 2
    gridded = materialise(
        points.withColumn("cell", get_grid_cell(F.col("place"), cell_size, metric))
    )
    distinct_points = gridded.select("cell", "place").distinct()
    sparse_points, dense_points = split_dense_cells(
        distinct_points, "place", cell_size, CROWDED_CELL, metric
    )
    # Each point has a bounded number of neighbours in sparse cells, so this join grows linearly.
    pairs = join_within_radius(
        distinct_points, sparse_points.toDF("other_cell", "target"), radius, metric
    )
    edge_dfs = [pairs.select("cell", "other_cell")]
    if dense_points is not None:
        edge_dfs += _link_dense_cells(dense_points, cell_size, radius, metric)
    roots = connected_components(
        reduce(DataFrame.union, edge_dfs), "cell", "other_cell"
    )
    labelled = join_lookup(
        gridded, roots.withColumnRenamed("node", "cell"), ["cell"], "left"
    )
    return labelled.select(*points.columns, F.coalesce("root", "cell").alias("cluster"))


def _link_dense_cells(
    points: DataFrame, patch_size: float, radius: float, metric: DistanceMetric
) -> list[DataFrame]:
    """Find the edges between dense cells, using one sample point per patch of each cell.

    Two samples within the radius confirm an edge. A pair of patches is pruned if its samples are
    further apart than the radius plus both patches' slack. Only unresolved pairs are retried at
    half the patch size. Single-point patches always resolve, so the loop terminates.
    """
    cell_aggs = [F.min("cell").alias("cell")]
    distance = metric.distance(F.col("sample"), F.col("other_sample"))
    patches = build_patches(points, "place", patch_size, metric, cell_aggs)
    candidates = join_within_radius(
        patches.withColumn("place", F.col("sample")),
        _add_other_prefix(patches).withColumn("target", F.col("other_sample")),
        radius + 2 * CELL_DIAGONAL * patch_size,
        metric,
    ).filter(F.col("cell") < F.col("other_cell"))
    edge_dfs = []
    while True:
        feasible_pairs = materialise(
            candidates.filter(
                distance <= radius + F.col("slack") + F.col("other_slack")
            ).select(
                "cell",
                "other_cell",
                "patch",
                "other_patch",
                (distance <= radius).alias("proven"),
            )
        )
        confirmed_edges = (
            feasible_pairs.filter("proven").select("cell", "other_cell").distinct()
        )
        edge_dfs.append(confirmed_edges)
        unresolved = join_lookup(
            feasible_pairs, confirmed_edges, ["cell", "other_cell"], "left_anti"
        )
        if unresolved.isEmpty():
            return edge_dfs
        patch_size /= 2
        patches = build_patches(points, "place", patch_size, metric, cell_aggs)
        parents = unresolved.select("patch", "other_patch").toDF(
            "parent", "other_parent"
        )
        candidates = parents.join(patches, "parent").join(
            _add_other_prefix(patches), "other_parent"
        )


def _add_other_prefix(patches: DataFrame) -> DataFrame:
    return patches.toDF(*(f"other_{name}" for name in patches.columns))

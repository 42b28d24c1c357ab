"""Prune a fitted random forest to a smaller depth without retraining."""

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.scratch import scratch_path, scratch_scope

_LINK_FIELDS = ("id", "leftChild", "rightChild")


def prune_forest(
    spark: SparkSession, forest: RandomForestRegressionModel, max_depth: int
) -> RandomForestRegressionModel:
    """Return a copy of the forest with the nodes at ``max_depth`` converted to leaves.

    A split does not depend on its descendants. So without feature subsampling, the result matches
    a forest trained on the same data and seed with that depth limit.
    """
    with scratch_scope():
        original_path = scratch_path(spark, "forest")
        pruned_path = scratch_path(spark, "pruned")
        forest.save(original_path)
        _prune_nodes(
            spark.read.parquet(f"{original_path}/data"), max_depth
        ).write.parquet(f"{pruned_path}/data")
        spark.read.parquet(f"{original_path}/treesMetadata").write.parquet(
            f"{pruned_path}/treesMetadata"
        )
        updated_metadata = F.regexp_replace(
            "value", r'"maxDepth":\d+', f'"maxDepth":{max_depth}'
        )
        spark.read.text(f"{original_path}/metadata").select(
            updated_metadata
        ).write.text(f"{pruned_path}/metadata")
        return RandomForestRegressionModel.load(pruned_path)


def _prune_nodes(nodes_df: DataFrame, max_depth: int) -> DataFrame:
    links = nodes_df.select(
        "treeID", *(f"nodeData.{field}" for field in _LINK_FIELDS)
    ).toArrow()
    pruned_links_df = nodes_df.sparkSession.createDataFrame(
        _prune_links(links, max_depth)
    )
    node = F.col("nodeData")
    for field in _LINK_FIELDS:
        node = node.withField(field, F.col(field))
    keyed_nodes_df = nodes_df.withColumn("old_id", F.col("nodeData.id"))
    retained_df = keyed_nodes_df.join(
        F.broadcast(pruned_links_df), ["treeID", "old_id"]
    )
    return retained_df.select("treeID", node.alias("nodeData"))


def _prune_links(links: pa.Table, max_depth: int) -> pa.Table:
    """Return the retained nodes, renumbered consecutively per tree. Leaves have child IDs of -1."""
    links = links.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, old_id, *children = (column.to_numpy() for column in links.columns)
    root_index = np.arange(len(links)) - old_id
    is_retained, is_internal = old_id == 0, np.zeros(len(links), bool)
    for _ in range(max_depth):
        is_internal = is_retained & (children[0] >= 0)
        for child in children:
            is_retained[(root_index + child)[is_internal]] = True
    position = np.cumsum(is_retained, dtype=np.int32)
    new_id = position - position[root_index]
    new_children = (
        np.where(is_internal, new_id[root_index + child], -1) for child in children
    )
    renumbered = pa.table(
        [tree_id, old_id, new_id, *new_children], ["treeID", "old_id", *_LINK_FIELDS]
    )
    return renumbered.filter(is_retained)

"""Array-based forest traversal, adding the feature attribution and null handling MLlib lacks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.scratch import scratch_path, scratch_scope
from lotledger.sources.shipping import ship_library

_BATCH_SIZE = 5_000
# Rows with null features follow multiple paths per tree and need proportionally more memory.
_BRANCHING_BATCH_SIZE = 1_000


class ForestExplainer:
    """Decomposes a forest's prediction into its mean plus per-feature contributions.

    At each split on a row's decision path, the change in prediction is attributed to the split
    feature. A null feature follows both branches, weighted by their share of the training rows.
    """

    def __init__(
        self, spark: SparkSession, forest: RandomForestRegressionModel
    ) -> None:
        ship_library(spark)
        with scratch_scope():
            path = scratch_path(spark, "forest")
            forest.save(path)
            model_df = spark.read.parquet(f"{path}/data")
            table = model_df.select(
                "treeID", "nodeData.*", "nodeData.split.*"
            ).toArrow()
        nodes = _Nodes.of(table, forest.numFeatures)
        self.mean = float(nodes.estimate[nodes.roots].mean())
        self._nodes = spark.sparkContext.broadcast(nodes)

    def contributions(self, features: Column) -> Column:
        """Return each feature's contribution relative to ``mean``, or null for a null array."""
        nodes = self._nodes

        @F.arrow_udf("array<double>")
        def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _BATCH_SIZE):
                    yield nodes.value.contributions(batch[start : start + _BATCH_SIZE])

        return compute_contributions(features)

    def output(self, features: Column) -> Column:
        """Return the forest's prediction for a feature array, or null for a null array."""
        return F.aggregate(
            self.contributions(features), F.lit(self.mean), lambda acc, x: acc + x
        )


@dataclass(frozen=True)
class _Splits:
    """Lookup table of all node splits, so evaluating one costs the same at any forest size.

    A value is encoded as its rank in its feature's ``cuts``, which are thresholds or categories.
    ``sides`` holds 0 for left and 1 for right, indexed by a node's ``start`` plus that rank.
    """

    cuts: list[np.ndarray]
    start: np.ndarray
    sides: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, n_features: int) -> "_Splits":
        split_values = table["leftCategoriesOrThreshold"]
        node = pc.list_parent_indices(split_values).to_numpy()
        value = pc.list_flatten(split_values).to_numpy()
        split_feature = table["featureIndex"].to_numpy()
        n_categories = table["numCategories"].to_numpy()
        cuts, rank = [], np.zeros(len(node), np.intp)
        for feature in range(n_features):
            mask = split_feature[node] == feature
            categories = np.arange(n_categories[node[mask]].max(initial=0))
            cuts.append(np.union1d(value[mask], categories))
            rank[mask] = np.searchsorted(cuts[feature], value[mask])

        # Threshold splits share one run of 0s followed by 1s, each indexing it at its own offset.
        run_length = max(map(len, cuts)) + 1
        is_categorical = n_categories[node] >= 0
        widths = n_categories.astype(np.intp) + 1
        start = np.where(widths > 0, 2 * run_length + np.cumsum(widths) - widths, 0)
        start[node[~is_categorical]] = run_length - 1 - rank[~is_categorical]
        sides = np.ones(2 * run_length + widths.sum(), np.uint8)
        sides[:run_length] = 0
        sides[start[node[is_categorical]] + rank[is_categorical]] = 0
        return cls(cuts, start, sides)

    def ranks(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(list(map(np.searchsorted, self.cuts, features.T)))

    def side(self, node: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return self.sides[self.start[node] + rank]


@dataclass(frozen=True)
class _Nodes:
    """Flat arrays with one element per node across all trees. A leaf's children point to itself.

    ``credit`` holds each feature's cumulative contribution along the path from the root to a node.
    """

    roots: np.ndarray
    depth: int
    estimate: np.ndarray
    weight: np.ndarray
    children: np.ndarray
    tested: np.ndarray
    credit: np.ndarray
    splits: _Splits

    @classmethod
    def of(cls, table: pa.Table, n_features: int) -> "_Nodes":
        table = table.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        ids = table["id"].to_numpy()
        prediction = table["prediction"].to_numpy()
        split_feature = table["featureIndex"].to_numpy().astype(np.intp)
        root_index = np.arange(len(table)) - ids
        child_ids = (table[name].to_numpy() for name in ("leftChild", "rightChild"))
        children = np.column_stack(
            [
                root_index + np.where(split_feature < 0, ids, child_id)
                for child_id in child_ids
            ]
        )

        roots = np.unique(root_index)
        contributions = np.zeros((len(table), n_features))
        level = roots
        depth = 0
        while len(level := level[split_feature[level] >= 0]):
            for child in children[level].T:
                contributions[child] = contributions[level]
                contributions[child, split_feature[level]] += (
                    prediction[child] - prediction[level]
                )
            level, depth = children[level].ravel(), depth + 1
        return cls(
            roots,
            depth,
            prediction,
            pc.list_element(table["impurityStats"], 0).to_numpy(),
            children,
            np.maximum(split_feature, 0),
            contributions,
            _Splits.of(table, n_features),
        )

    def contributions(self, rows: pa.ListArray) -> pa.ListArray:
        offsets = np.r_[0, np.cumsum(rows.value_lengths().fill_null(0))].astype(
            np.int32
        )
        features = (
            rows.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.credit.shape[1])
        )
        totals = np.zeros(features.shape)
        has_missing = np.isnan(features).any(axis=1)
        if not has_missing.all():
            totals[~has_missing] = self._along_single_paths(features[~has_missing])
        missing_indices = np.flatnonzero(has_missing)
        for start in range(0, len(missing_indices), _BRANCHING_BATCH_SIZE):
            batch_indices = missing_indices[start : start + _BRANCHING_BATCH_SIZE]
            totals[batch_indices] = self._along_forking_paths(features[batch_indices])
        mean = totals.ravel() / len(self.roots)
        return pa.ListArray.from_arrays(offsets, mean, mask=rows.is_null())

    def _along_single_paths(self, features: np.ndarray) -> np.ndarray:
        ranks = self.splits.ranks(features).ravel()
        children = self.children.ravel()
        row_offset = np.arange(0, features.size, features.shape[1])
        totals = np.zeros(features.shape)
        for node in self.roots:
            for _ in range(self.depth):
                side = self.splits.side(node, ranks[row_offset + self.tested[node]])
                node = children[2 * node + side]
            totals += self.credit.take(node, axis=0)
        return totals

    def _along_forking_paths(self, features: np.ndarray) -> np.ndarray:
        ranks = self.splits.ranks(features).ravel()
        is_missing = np.isnan(features).ravel()
        row_offset = np.repeat(
            np.arange(0, features.size, features.shape[1]), len(self.roots)
        )
        node = np.tile(self.roots, len(features))
        path_weight = np.ones(len(node))
        totals = np.zeros(features.size)
        while (is_active := (self.children[node, 0] != node) & (path_weight > 0)).any():
            row_offset = row_offset[is_active]
            node = node[is_active]
            path_weight = path_weight[is_active]
            flat_index = row_offset + self.tested[node]
            children = self.children[node].T
            train_left_fraction = self.weight[children[0]] / self.weight[node]
            goes_left = self.splits.side(node, ranks[flat_index]) == 0
            left_fraction = np.where(
                is_missing[flat_index], train_left_fraction, goes_left
            )
            child_weights = path_weight * np.stack([left_fraction, 1 - left_fraction])
            delta = (
                child_weights * (self.estimate[children] - self.estimate[node])
            ).sum(axis=0)
            totals += np.bincount(flat_index, delta, features.size)
            row_offset = np.tile(row_offset, 2)
            node = children.ravel()
            path_weight = child_weights.ravel()
        return totals.reshape(features.shape)

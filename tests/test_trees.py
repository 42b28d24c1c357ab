"""Test decision path traversal and feature contributions for a fitted random forest."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from lotledger.operators.trees import ForestExplainer

FEATURE_COLUMNS = ["x", "y", "kind"]


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), 20).cast("double")
        for name in FEATURE_COLUMNS
    }
    df = spark.range(1000, numPartitions=2).withColumns(feature_exprs)
    df = df.withColumn("label", F.expr("x * y + 50 * (kind % 3)"))
    df = df.withMetadata("kind", {"ml_attr": {"type": "nominal", "num_vals": 20}})
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        df
    )


@pytest.fixture(scope="module")
def forest(examples):
    return RandomForestRegressor(numTrees=50, maxDepth=6, seed=1).fit(examples)


@pytest.fixture(scope="module")
def paths(spark, forest):
    return ForestExplainer(spark, forest)


def test_explainer_matches_model_predictions_at_split_thresholds(
    examples, forest, paths
):
    shifted_df = examples.drop("features").withColumns(
        {"x": F.col("x") + 0.5, "y": F.col("y") - 3}
    )
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(shifted_df)
    scored_df = forest.transform(features_df).select(
        "prediction", paths.output(F.array(*FEATURE_COLUMNS))
    )
    expected, actual = zip(*scored_df.collect())
    assert actual == pytest.approx(expected)


def test_rows_without_nulls_need_no_per_tree_memory(paths):
    rows = pa.array(
        np.random.default_rng(0).integers(20, size=(1000, 3)).astype(float).tolist()
    )
    compute_contributions = paths._nodes.value.contributions
    # Warm up before measuring: the first use also loads the nodes and imports modules.
    compute_contributions(rows[:1])
    tracemalloc.start()
    try:
        compute_contributions(rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 500 * len(rows)


def test_batch_can_mix_null_features_null_rows_and_complete_rows(paths):
    rows = [[3.0, 4.0, None], None, [3.0, 4.0, 5.0], [None, None, None]]
    compute_contributions = paths._nodes.value.contributions
    arrow_type = pa.list_(pa.float64())
    single_row_results = [
        compute_contributions(pa.array([row], arrow_type))[0].as_py() for row in rows
    ]
    assert (
        compute_contributions(pa.array(rows[:3] * 1100, arrow_type)).to_pylist()
        == single_row_results[:3] * 1100
    )
    assert single_row_results[1] is None and single_row_results[3] == pytest.approx(
        [0, 0, 0], abs=1e-9
    )

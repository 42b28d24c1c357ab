"""Test that cross-validation reuses trees across depths and limits concurrency to save memory."""

from unittest.mock import patch

import pytest
from pyspark.ml.regression import RandomForestRegressor

from lotledger import ForestSettings, StudySettings
from lotledger.operators.training import fills_cluster
from lotledger.plans.forecast import selection
from lotledger.plans.forecast.features import is_training
from lotledger.plans.forecast.models import training_set
from lotledger.sources.scratch import materialise
from tests.support import assert_same_rows, collect_dicts

SETTINGS = StudySettings(forest=ForestSettings(trees=3))


@pytest.fixture(scope="module")
def rows(spark):
    price_exprs = (
        f"9000 * (id + pmod(xxhash64(id, {year}), 90)) AS price_{year}"
        for year in SETTINGS.years
    )
    id_exprs = ["string(id) AS pid", "string(id) AS folio", "'train' AS split_name"]
    attribute_exprs = ["int(1900 + id % 97) AS year_built", "string(id div 70) AS fsa"]
    ids_df = spark.range(400, numPartitions=1)
    return materialise(ids_df.selectExpr(*id_exprs, *price_exprs, *attribute_exprs))


def spy_on_fit():
    original_fit = RandomForestRegressor.fit
    return patch.object(
        RandomForestRegressor, "fit", autospec=True, side_effect=original_fit
    )


def test_pruned_forest_matches_forest_trained_at_same_depth(rows):
    with (
        training_set(rows, is_training(), SETTINGS) as training_data,
        spy_on_fit() as fit_spy,
    ):
        trained, _, pruned = (training_data.fit_forest(depth) for depth in (4, 7, 4))
    assert fit_spy.call_count == 2
    models = [forest.pipeline.stages[-1] for forest in (trained, pruned)]
    expected, actual = (model.toDebugString.splitlines()[1:] for model in models)
    assert actual == expected
    assert [model.getMaxDepth() for model in models] == [4, 4]
    assert pruned.importances() == pytest.approx(trained.importances())


def test_folds_that_saturate_cluster_run_sequentially_and_fit_once(spark, rows):
    assert fills_cluster(spark, 10**9) and not fills_cluster(spark, 400)
    parallel_df = selection.cross_validate_depth(rows, (1, 2), 2, SETTINGS)
    with (
        patch.object(selection, "fills_cluster", return_value=True),
        patch.object(selection, "run_together", side_effect=AssertionError),
        spy_on_fit() as fit_spy,
    ):
        sequential_df = selection.cross_validate_depth(rows, (1, 2), 2, SETTINGS)
    assert fit_spy.call_count == 2
    assert_same_rows(collect_dicts(sequential_df), collect_dicts(parallel_df))

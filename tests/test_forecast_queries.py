"""Tests for forecast queries and their persisted output against a directly fitted reference forest."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger import ForestSettings, StudySettings
from lotledger.catalog import QUERIES
from lotledger.plans.data_folder import load_model_rows, load_panel
from lotledger.plans.forecast import evaluation, outlook
from lotledger.sources.scratch import materialise
from lotledger.sources.tables import read_roll, table_path
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_correction,
    collect_dicts,
    collect_sorted_tuples,
)

SETTINGS = StudySettings(forest=ForestSettings(trees=3, max_depth=3, price_step=0.2))


@pytest.fixture(scope="module")
def run(spark, small_data):
    def run_query(name, *output_paths):
        return QUERIES[name](
            spark, small_data, *map(str, output_paths), settings=SETTINGS
        )

    return run_query


@pytest.fixture(scope="module")
def rows(spark, small_data):
    return load_model_rows(spark, small_data)


@pytest.fixture(scope="module")
def fitted(rows):
    return outlook.fit_and_predict(rows, [2023, 2024], SETTINGS)


@pytest.fixture(scope="module")
def forest(fitted):
    return fitted[0]


@pytest.fixture(scope="module")
def pairs(fitted):
    return materialise(evaluation.select_prediction_pairs(fitted[1]))


def test_validation_metrics_match_persisted_prediction_pairs(
    spark, run, pairs, tmp_path
):
    metrics_df = run("forest_validation_score", tmp_path)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), *pairs.columns
    ) == collect_sorted_tuples(pairs)
    assert_same_rows(
        collect_dicts(metrics_df), collect_dicts(evaluation.evaluate_holdout(pairs))
    )


def test_scoring_overwrites_existing_forecast(spark, small_data, run, forest, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "forecast"))
    expected = collect_sorted_tuples(
        outlook.forecast_from_roll(forest, read_roll(spark, small_data), 2024)
    )
    assert collect_sorted_tuples(run("saved_model_scoring", tmp_path)) == expected
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "forecast")))
        == expected
    )


def test_query_results_match_reference_forest(
    spark, small_data, run, forest, rows, pairs
):
    known_areas_model = forest.for_known_areas
    panel_df = load_panel(spark, small_data)
    expected = {
        "prediction_scatter": pairs,
        "price_density": evaluation.estimate_density_curves(pairs),
        "forecast_backtest": evaluation.backtest(
            known_areas_model, rows, read_roll(spark, small_data)
        ),
        "forecast_multi_year": outlook.forecast_recursively(known_areas_model, rows),
        "forecast_incomplete_histories": outlook.forecast_with_imputation(
            forest, panel_df, rows
        ),
        "forest_feature_importance": evaluation.rank_features(spark, forest),
    }
    for name, expected_df in expected.items():
        assert_same_rows(collect_dicts(run(name)), collect_dicts(expected_df))


def test_model_comparison_metrics_match_reference_forest(run, pairs):
    metrics = {row.model_name: row for row in run("model_comparison").collect()}
    overall = evaluation.evaluate_holdout(pairs).filter("scope = 'all'").first()
    assert {(row.n_rows, row.n_valid) for row in metrics.values()} == {
        (overall.n_rows, overall.n_valid)
    }
    assert (metrics["forest"].mae, metrics["forest"].rmse) == pytest.approx(
        (overall.mae, overall.rmse)
    )


def test_tuning_selects_depth_with_lowest_rmse(run):
    results = sorted(
        run("forest_tuning").collect(), key=lambda row: (row.mean_rmse, row.max_depth)
    )
    assert {row.max_depth for row in results} == {4, 8, 12}
    assert [row.chosen for row in results] == [True, False, False]


def test_restarted_stream_scores_with_saved_forest(spark, small_data, rows, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    shutil.copytree(small_data, data_dir, ignore=shutil.ignore_patterns("tax_updates*"))
    Path(data_dir).chmod(0o755)
    landing_dir = Path(table_path(data_dir, "tax_updates"))
    landing_dir.mkdir()
    pid = rows.dropna().first().pid
    # The second run uses different settings, so refitting the forest would change the forecast.
    for run_index, settings in enumerate(
        [SETTINGS, StudySettings(forest=ForestSettings(1, 1))]
    ):
        updates = create_arrow_table(
            "tax_updates", [make_correction(n, pid, 0, 900_000) for n in (0, run_index)]
        )
        pq.write_table(updates, landing_dir / f"{run_index}.parquet")
        forecasts_df = QUERIES["stream_forecast_updates"](
            spark, data_dir, output_dir, settings
        )
    first, second = collect_sorted_tuples(forecasts_df)
    assert (first[0], second[0]) == (0, 1) and first[1:] == second[1:]

"""Tests for the forecast models: holdout accuracy and random forest invariants."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lotledger import ForestSettings, InputError, StudySettings
from lotledger.definitions import load_sql_definition
from lotledger.plans.data_folder import load_model_rows, load_panel
from lotledger.plans.forecast import evaluation, insight, outlook, queries, selection
from lotledger.plans.forecast.features import is_training
from lotledger.plans.forecast.models import (
    PriceForest,
    TrainingSet,
    fit_forest,
    training_set,
)
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise
from lotledger.sources.tables import read_roll
from tests.support import (
    assert_same_rows,
    make_assessment,
    create_input_df,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

SETTINGS = StudySettings(forest=ForestSettings(trees=20))


def predict_both_years(forest, rows):
    model = forest.for_known_areas
    return outlook.predict_year(model, outlook.predict_year(model, rows, 2023), 2024)


@pytest.fixture(scope="module")
def rows(spark, messy_data):
    return load_model_rows(spark, messy_data)


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows, SETTINGS)


@pytest.fixture(scope="module")
def scored(forest, rows):
    return materialise(predict_both_years(forest, rows))


@pytest.fixture(scope="module")
def table(scored):
    return scored.toPandas()


@pytest.fixture(scope="module")
def error_of_the_mean(table):
    by_split = table.groupby("split_name").price_2023
    return (by_split.get_group("valid") - by_split.mean()["train"]).abs().median()


def test_model_rows_match_complete_histories(rows, messy_data):
    expected = run_duckdb_query(messy_data, load_sql_definition("complete_histories"))
    assert_same_rows(collect_dicts(rows.drop("split_name")), expected)


def test_split_holds_out_a_quarter_and_keeps_duplicates_together(spark, messy_data):
    split = queries.train_valid_split(spark, messy_data).toPandas()
    assert (split.split_name == "valid").mean() == pytest.approx(0.25, abs=0.04)
    assert split.groupby(["pid", "folio"], dropna=False).split_name.nunique().max() == 1


def test_forest_beats_mean_baseline_and_predicts_within_label_range(
    table, error_of_the_mean
):
    holdout = table[table.split_name == "valid"]
    labels = table.price_2023[table.split_name == "train"]
    assert (
        holdout.predicted_2023 - holdout.price_2023
    ).abs().median() < error_of_the_mean / 10
    for predicted in (table.predicted_2023, table.predicted_2024):
        assert predicted.between(labels.min(), labels.max()).all()


def test_area_feature_uses_categorical_splits(forest):
    debug_string = forest.pipeline.stages[-1].toDebugString
    assert "feature 5 in {" in debug_string and "feature 5 <=" not in debug_string


def test_fit_ignores_row_order_and_holdout_labels(rows, scored):
    masked_label = F.when(is_training(), F.col("price_2023")).otherwise(1)
    refitted_forest = fit_forest(
        rows.withColumn("price_2023", masked_label).repartition(5), SETTINGS
    )
    rescored_df = predict_both_years(refitted_forest, rows)
    assert_same_rows(collect_dicts(rescored_df), collect_dicts(scored))


def test_training_set_preserves_duplicates_labels_and_year_built(rows):
    duplicated_df = rows.union(rows)
    with training_set(duplicated_df, is_training()) as train_set:
        year_built = vector_to_array("features")[4]
        examples = collect_sorted_tuples(train_set.examples.select("label", year_built))
    assert examples == collect_sorted_tuples(
        duplicated_df.where(is_training()), "price_2023", "year_built"
    )


def test_most_forecasts_are_sensitive_to_small_change_in_latest_price(rows):
    model = fit_forest(rows).for_known_areas
    baseline_df = outlook.predict_year(model, rows, 2024)
    perturbed_df = baseline_df.withColumn("raised", F.col("price_2023") * 1.03)
    rescored_df = model.predict(
        perturbed_df, ["price_2020", "price_2021", "price_2022", "raised"], "after"
    )
    assert rescored_df.where("after <> predicted_2024").count() > 0.9 * rows.count()


def test_forecasts_for_unseen_area_are_unbiased(forest, rows):
    areas = F.explode(F.lit([*forest.areas, "NEW"]))
    sample_df = rows.dropDuplicates(["pid"]).orderBy(F.xxhash64("pid")).limit(300)
    predictions = outlook.predict_year(
        forest, sample_df.withColumn("fsa", areas), 2024
    ).toPandas()
    by_area = predictions.pivot(index="pid", columns="fsa", values="predicted_2024")
    own_area_predictions = pd.Series(
        {row.pid: by_area.at[row.pid, row.fsa] for row in sample_df.collect()}
    )
    for baseline in (by_area[forest.areas].median(axis=1), own_area_predictions):
        relative_diff = by_area.NEW / baseline - 1
        assert relative_diff.mean() == pytest.approx(0, abs=0.02)
        assert 0.1 < (relative_diff[relative_diff.abs() > 1e-9] > 0).mean() < 0.9


def test_linear_model_matches_ordinary_least_squares(rows):
    with training_set(rows, is_training()) as train_set:
        predictions_df = outlook.predict_year(
            train_set.fit_linear(), rows.where(is_training()), 2023
        )
    table = predictions_df.toPandas()
    numeric_features = table[
        ["price_2019", "price_2020", "price_2021", "price_2022", "year_built"]
    ]
    design = np.column_stack(
        [numeric_features / numeric_features.std(), pd.get_dummies(table.fsa)]
    ).astype(float)
    expected = design @ np.linalg.lstsq(design, table.price_2023)[0]
    assert table.predicted_2023.to_numpy() == pytest.approx(expected, abs=1)


def test_feature_contributions_and_base_value_sum_to_forecast(spark, messy_data, table):
    explanations = queries.forecast_explanations(spark, messy_data, SETTINGS).toPandas()
    contributions = explanations.filter(like="from_")
    assert sorted(explanations.predicted_2024) == sorted(table.predicted_2024)
    assert (
        contributions.sum(axis=1)
        + explanations.base_value
        - explanations.predicted_2024
    ).abs().max() < 0.01
    (base_value,) = set(explanations.base_value)
    assert base_value == pytest.approx(
        table.predicted_2023[table.split_name == "train"].mean()
    )
    assert (
        contributions.filter(like="price").sum(axis=1).corr(explanations.predicted_2024)
        > 0.9
    )


def test_unused_feature_has_zero_contribution(rows):
    constant_year_df = rows.withColumn("year_built", F.lit(1990))
    settings = replace(SETTINGS, forest=ForestSettings(trees=2, max_depth=4))
    explanations_df = insight.explain_forecasts(
        fit_forest(constant_year_df, settings), constant_year_df
    )
    assert collect_sorted_tuples(
        explanations_df.select("from_year_built").distinct()
    ) == [(0.0,)]


def test_recursive_forecast_uses_earlier_predictions_as_lags(forest, rows):
    single_row_df = materialise(rows.orderBy("pid").limit(1))
    history = [
        float(single_row_df.first()[f"price_{year}"]) for year in range(2020, 2024)
    ]
    for _ in range(3):
        lags = {f"past_{i}": F.lit(price) for i, price in enumerate(history[-4:])}
        history.append(
            forest.predict(single_row_df.withColumns(lags), list(lags), "next").first()[
                "next"
            ]
        )
    result = collect_sorted_tuples(
        outlook.forecast_recursively(forest, single_row_df),
        "forecast_year",
        "predicted_price",
    )
    assert result == list(zip((2024, 2025, 2026), history[4:]))


def test_reloaded_forest_matches_original_for_known_and_unseen_areas(
    spark, forest, tmp_path
):
    def make_history(pid, postal_code, years=range(2021, 2025)):
        return [
            make_assessment(pid, year, 1_000_000, property_postal_code=postal_code)
            for year in years
        ]

    assessments = [
        *make_history("known", forest.areas[0]),
        *make_history("new", "\N{HOUSE BUILDING}"),
        *make_history("no area", None),
        *make_history("gap", "Z0A", [2021, 2023, 2024]),
        *make_history(None, "Z0A"),
    ]
    roll_df = create_input_df(spark, "tax_report", assessments)
    for _ in range(2):
        forest.save(spark, str(tmp_path))
    loaded_forest = PriceForest.load(spark, str(tmp_path))
    forecast = collect_sorted_tuples(
        outlook.forecast_from_roll(loaded_forest, roll_df, 2024)
    )
    assert forecast == collect_sorted_tuples(
        outlook.forecast_from_roll(forest, roll_df, 2024)
    )
    assert [(row[0], row[4]) for row in forecast] == [("known", True), ("new", False)]
    assert [row[5] for row in forecast] == pytest.approx([1e6, 1e6], rel=0.3)


def test_imputation_gives_plausible_forecasts_for_incomplete_histories(
    spark, messy_data, forest, rows
):
    panel_df = load_panel(spark, messy_data)
    forecast = outlook.forecast_with_imputation(forest, panel_df, rows).toPandas()
    sql = """SELECT 5 - list_count([price_2019, price_2020, price_2021, price_2022, year_built])
             AS n FROM price_panel WHERE fsa NOTNULL AND price_2023 NOTNULL AND n > 0"""
    missing_counts = Counter(
        row["n"] for row in run_duckdb_query(messy_data, sql, ["price_panel"])
    )
    assert Counter(forecast.n_missing) == missing_counts
    assert np.isfinite(forecast.predicted_2024).all()
    assert (forecast.predicted_2024 / forecast.price_2023).between(
        0.7, 1.5
    ).mean() > 0.9


def test_prediction_intervals_cover_90_percent_of_holdout_prices(rows, scored):
    intervals_df = outlook.with_prediction_interval(
        scored, outlook.interval_margins(rows, settings=SETTINGS)
    )
    holdout = intervals_df.where(~is_training()).toPandas()
    is_covered = holdout.price_2023.between(holdout.lower_price, holdout.upper_price)
    assert is_covered.mean() == pytest.approx(0.9, abs=0.07)
    assert holdout.predicted_2023.between(
        holdout.lower_price, holdout.upper_price
    ).all()


def test_metrics_use_only_holdout_rows(scored, table):
    metrics = evaluation.evaluate_holdout(
        evaluation.select_prediction_pairs(scored)
    ).toPandas()
    holdout = table[table.split_name == "valid"]
    error = holdout.predicted_2023 - holdout.price_2023
    overall = metrics[metrics.scope == "all"].iloc[0]
    by_area = metrics[metrics.scope == "fsa"]
    assert (overall.n_rows, overall.n_valid) == (len(table), len(holdout))
    assert (by_area.n_rows.sum(), by_area.n_valid.sum()) == (len(table), len(holdout))
    assert overall.mae == pytest.approx(error.abs().mean())
    assert overall.r2 == pytest.approx(
        1 - (error**2).mean() / holdout.price_2023.var(ddof=0)
    )
    assert (by_area.mae.isna() == (by_area.n_valid == 0)).all()


def test_backtest_compares_against_next_year_assessments(
    spark, messy_data, forest, rows, table
):
    result = evaluation.backtest(forest, rows, read_roll(spark, messy_data)).toPandas()
    sql = "SELECT pid, max(price) AS price FROM priced_roll WHERE report_year = 2024 GROUP BY pid"
    actual = table.pid.map(
        dict(row.values() for row in run_duckdb_query(messy_data, sql, ["priced_roll"]))
    )
    predictions = {
        "forecast_mae": table.predicted_2024,
        "unchanged_mae": table.price_2023,
    }
    for column, predicted in predictions.items():
        expected = (predicted - actual).abs().groupby(table.fsa).mean().dropna()
        assert result.set_index("fsa")[column].to_dict() == pytest.approx(
            expected.to_dict()
        )


def test_distribution_summary_uses_exact_median_and_population_stddev(spark):
    pairs_df = create_result_table(
        spark, [(1, 5), (2, 5), (3, 5), (10, 5)], "actual long, predicted double"
    )
    summary = evaluation.compare_distributions(pairs_df).first()
    assert tuple(summary) == pytest.approx((4, 4, 2.5, 3.535534, 1, 10, 5, 5, 0, 5, 5))
    assert tuple(evaluation.compare_distributions(pairs_df.limit(0)).first()) == (
        0,
        *[None] * 10,
    )


def test_density_curves_integrate_to_approximately_one(scored):
    curves = evaluation.estimate_density_curves(
        evaluation.select_prediction_pairs(scored)
    ).toPandas()
    assert len(curves) == 201
    assert list(curves.drop(columns="grid_price").sum() * 50_000) == pytest.approx(
        [1, 1], abs=0.05
    )


def test_lagged_prices_dominate_feature_importance(spark, forest):
    ranking = (
        evaluation.rank_features(spark, forest)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance[ranking.feature.str.startswith("price")].sum() > 0.5


def test_all_compared_models_beat_mean_baseline(rows, table, error_of_the_mean):
    metrics = (
        selection.compare_models(rows, SETTINGS).toPandas().set_index("model_name")
    )
    holdout = table[table.split_name == "valid"]
    assert sorted(metrics.index) == ["boosted", "forest", "linear", "unchanged"]
    assert (metrics.median_abs_error < error_of_the_mean / 2).all()
    predictions = {"forest": holdout.predicted_2023, "unchanged": holdout.price_2022}
    for model_name, predicted in predictions.items():
        expected = (predicted - holdout.price_2023).abs().median()
        assert metrics.median_abs_error[model_name] == pytest.approx(expected)


def test_tuning_selects_best_depth_without_holdout_rows(rows):
    masked_df = rows.withColumn(
        "price_2023", F.when(is_training(), F.col("price_2023"))
    )
    original_fit = TrainingSet.fit_forest
    tree_counts = []

    def fit_and_record_tree_count(train_set, depth):
        forest = original_fit(train_set, depth)
        tree_counts.append(forest.pipeline.stages[-1].getNumTrees)
        return forest

    with patch.object(TrainingSet, "fit_forest", fit_and_record_tree_count):
        shallow, deep = sorted(
            selection.cross_validate_depth(masked_df, (1, 5)).collect()
        )
    assert tree_counts == [100] * 6
    assert (shallow.chosen, deep.chosen) == (False, True)
    assert deep.min_rmse < deep.mean_rmse < min(deep.max_rmse, shallow.mean_rmse)
    assert deep.n_rows == rows.count()


def test_fit_forest_raises_without_training_rows(rows):
    with pytest.raises(InputError, match="no complete price histories"):
        fit_forest(rows.where(~is_training()))


def test_empty_input_returns_no_forest_or_predictions(rows):
    forest, predictions_df = outlook.fit_and_predict(rows.limit(0), [2023])
    assert (
        forest is None and collect_sorted_tuples(predictions_df, "predicted_2023") == []
    )


def test_forest_fitted_on_identical_rows_predicts_their_price(rows):
    single_row_df = materialise(
        rows.limit(1).withColumns({"split_name": F.lit("train"), "fsa": F.lit("")})
    )
    forest = fit_forest(
        single_row_df.union(single_row_df),
        replace(SETTINGS, forest=ForestSettings(trees=1)),
    )
    row = outlook.predict_year(forest, single_row_df, 2024).first()
    assert row.predicted_2024 == row.price_2023
    assert forest.importances() == [0] * 6

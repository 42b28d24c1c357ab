"""Forecasting and model evaluation queries over the tables in a data folder.

Every query that needs the random forest refits it; training is deterministic for the same input.
Queries that persist results write to ``output``, which defaults to a scratch path.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.concurrency import run_together
from lotledger.plans.data_folder import (
    load_model_rows,
    load_panel,
    load_rates,
    train_and_save_forest,
)
from lotledger.plans.forecast import evaluation, features, insight, outlook, selection
from lotledger.plans.forecast.models import fit_forest
from lotledger.plans.prices.panel import build_panel, select_panel_overview
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise, scratch_path
from lotledger.sources.tables import read_roll, store


def model_features(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Complete price histories with year built and the position of their area's indicator."""
    return features.index_areas(load_model_rows(spark, data_dir, settings), settings)


def train_valid_split(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the deterministic 75/25 train/validation split of the model rows."""
    rows = features.build_model_rows(load_panel(spark, data_dir, settings), settings)
    return rows.select("pid", "folio", features.label_column(settings), "split_name")


def baseline_accuracy_by_fsa(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Evaluate the baseline (previous year's price plus inflation) per postal area."""
    rates = load_rates(spark, data_dir, settings)
    rows = features.build_model_rows(
        build_panel(read_roll(spark, data_dir), rates, settings), settings
    )
    return evaluation.evaluate_baseline(rows, rates, settings)


def prediction_scatter(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the actual and predicted price of each model row, for a scatter plot."""
    rows = load_model_rows(spark, data_dir, settings)
    _, predictions = outlook.fit_and_predict(rows, [settings.anchor_year], settings)
    return evaluation.select_prediction_pairs(predictions, settings)


def forest_validation_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Write the actual and predicted prices, then compute validation metrics from them."""
    path = output or scratch_path(spark, "prediction_pairs")
    pairs = store(prediction_scatter(spark, data_dir, settings), path, "split_name")
    return evaluation.evaluate_holdout(pairs)


def price_density(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Estimate density curves of actual and predicted prices, from zero to ten million."""
    return evaluation.estimate_density_curves(
        materialise(prediction_scatter(spark, data_dir, settings))
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast against the following year's roll."""
    rows = load_model_rows(spark, data_dir, settings)
    forest = fit_forest(rows, settings).for_known_areas
    return evaluation.backtest(forest, rows, read_roll(spark, data_dir), settings)


def forecast_multi_year(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Forecast prices recursively over a three-year horizon."""
    rows = load_model_rows(spark, data_dir, settings)
    forest = fit_forest(rows, settings).for_known_areas
    return outlook.forecast_recursively(forest, rows, settings=settings)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Save and reload the model, score the roll after the anchor year, and write the forecast."""
    path = output or scratch_path(spark, "scoring")
    forest = train_and_save_forest(spark, data_dir, f"{path}/model", settings)
    roll = read_roll(spark, data_dir)
    forecast = outlook.forecast_from_roll(
        forest, roll, settings.forecast_year, settings
    )
    return store(forecast, f"{path}/forecast")


def forecast_incomplete_histories(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Forecast prices for properties that lack an earlier price or the year built."""
    panel = materialise(
        select_panel_overview(load_panel(spark, data_dir, settings), settings)
    )
    rows = features.build_model_rows(panel, settings)
    return outlook.forecast_with_imputation(
        fit_forest(rows, settings), panel, rows, settings
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return the anchor year's predicted prices with 90% prediction intervals."""
    rows = load_model_rows(spark, data_dir, settings)
    tasks = (
        partial(fit, rows, settings=settings)
        for fit in (fit_forest, outlook.interval_margins)
    )
    forest, margins = run_together(spark, tasks)
    scored = outlook.predict_year(
        forest.for_known_areas, rows, settings.anchor_year, settings
    )
    predictions = scored.select(
        "pid",
        "folio",
        features.label_column(settings),
        "split_name",
        outlook.predicted_column(settings.anchor_year),
    )
    return outlook.with_prediction_interval(predictions, margins, settings)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Rank the random forest's features by importance."""
    forest = fit_forest(load_model_rows(spark, data_dir, settings), settings)
    return evaluation.rank_features(spark, forest, settings)


def forecast_explanations(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Decompose each forecast into a shared base value and per-feature dollar contributions."""
    rows = load_model_rows(spark, data_dir, settings)
    return insight.explain_forecasts(fit_forest(rows, settings), rows, settings)


def forecast_input_drift(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Measure drift in the lagged price features between training and forecasting."""
    rows = features.build_model_rows(load_panel(spark, data_dir, settings), settings)
    return insight.compute_feature_drift(rows, settings)


def forest_tuning(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Tune the random forest's maximum depth by cross-validation on the training set."""
    rows = load_model_rows(spark, data_dir, settings)
    return selection.cross_validate_depth(rows, settings=settings)


def model_comparison(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compare the random forest with a no-change baseline, a linear model and boosted trees."""
    return selection.compare_models(
        load_model_rows(spark, data_dir, settings), settings
    )

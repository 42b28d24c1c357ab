"""Model comparison and random forest depth tuning."""

from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.functions.statistics import ForecastErrors
from lotledger.operators.concurrency import run_together
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.training import fills_cluster
from lotledger.plans.forecast.features import (
    assign_fold,
    is_training,
    label_column,
    lag_price_columns,
)
from lotledger.plans.forecast.models import PriceModel, training_set
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table
from lotledger.sources.scratch import materialise


def cross_validate_depth(
    rows: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    n_folds: int = 3,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Return each depth's cross-validated RMSE on the training set, marking the best ``chosen``.

    All other hyperparameters keep the values used in the study.
    """
    training = rows.filter(is_training())
    depths_desc = sorted(depths, reverse=True)

    def evaluate_fold(fold: int) -> Sequence[float]:
        is_validation = assign_fold(n_folds, settings) == fold
        with training_set(training, ~is_validation, settings) as train_set:
            forests = {
                f"depth_{d}": train_set.fit_forest(d).for_known_areas
                for d in depths_desc
            }
        scored = _predict_with_all(forests, training.filter(is_validation), settings)
        actual = F.col(label_column(settings))
        rmse_aggs = (ForecastErrors(actual, F.col(f"depth_{d}")).rmse for d in depths)
        rmses = scored.agg(*rmse_aggs).first()
        if None in tuple(rmses):
            raise InputError(f"there are too few properties to fill {n_folds} folds")
        return rmses

    tasks = [partial(evaluate_fold, fold) for fold in range(n_folds)]
    if fills_cluster(rows.sparkSession, training.count() * (n_folds - 1) // n_folds):
        # Each fit caches a count per row and tree, so concurrent large fits would compete for memory.
        rmse_by_fold = [task() for task in tasks]
    else:
        rmse_by_fold = run_together(rows.sparkSession, tasks)
    rmse_by_depth = dict(zip(depths, zip(*rmse_by_fold)))
    best_depth = min(depths, key=lambda depth: (fmean(rmse_by_depth[depth]), depth))
    n_rows = rows.count()
    return create_result_table(
        rows.sparkSession,
        [
            (d, n_rows, fmean(e), min(e), max(e), d == best_depth)
            for d, e in rmse_by_depth.items()
        ],
        "max_depth int, n_rows long, mean_rmse double, min_rmse double, max_rmse double, "
        "chosen boolean",
    )


def compare_models(rows: DataFrame, settings: StudySettings = DEFAULTS) -> DataFrame:
    """Return validation metrics for no-change, linear, random forest and boosted tree models."""
    with training_set(rows, is_training(), settings) as train_set:
        tasks = {
            "linear": train_set.fit_linear,
            "forest": lambda: train_set.fit_forest().for_known_areas,
            "boosted": train_set.fit_boosted,
        }
        models = dict(zip(tasks, run_together(rows.sparkSession, tasks.values())))

    label = label_column(settings)
    last_price = F.col(lag_price_columns(settings.anchor_year, settings)[-1]).cast(
        "double"
    )
    holdout = _predict_with_all(models, rows.filter(~is_training()), settings)
    predictions = materialise(
        holdout.select(label, last_price.alias("unchanged"), *models)
    )
    errors = ForecastErrors(F.col(label), F.col("guess"))
    metrics = aggregate_with_median(
        predictions.unpivot(label, None, "model_name", "guess").withColumn(
            "error", F.abs(F.col("guess") - F.col(label))
        ),
        ["model_name"],
        "error",
        "median_abs_error",
        F.lit(rows.count()).cast("long").alias("n_rows"),
        F.count("*").alias("n_valid"),
        errors.mae.alias("mae"),
        errors.rmse.alias("rmse"),
    )
    return metrics.select(
        "model_name", "n_rows", "n_valid", "median_abs_error", "mae", "rmse"
    )


def _predict_with_all(
    models: Mapping[str, PriceModel], rows: DataFrame, settings: StudySettings
) -> DataFrame:
    for name, model in models.items():
        rows = model.predict(
            rows, lag_price_columns(settings.anchor_year, settings), name
        )
    return rows

"""Forecast accuracy metrics and naive baselines for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price
from lotledger.functions.statistics import ForecastErrors, standard_deviation
from lotledger.operators.density import estimate_kernel_densities
from lotledger.operators.medians import aggregate_with_median
from lotledger.operators.skew import join_lookup
from lotledger.plans.forecast.features import (
    is_training,
    label_column,
    lag_price_columns,
)
from lotledger.plans.forecast.models import PriceForest, PriceModel
from lotledger.plans.forecast.outlook import predict_year, predicted_column
from lotledger.plans.prices.inflation import Rates
from lotledger.plans.prices.panel import price_column
from lotledger.plans.prices.scopes import aggregate_city_and_areas
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.results import create_result_table

DENSITY_GRID = range(0, 10_000_001, 50_000)
# Halve the default bandwidth, which would oversmooth the long-tailed price distribution.
DENSITY_SMOOTHING = 0.5

_PRICE_COLUMNS = ("actual", "predicted")
_STATISTICS = ("mean", "median", "stddev", "min", "max")


def select_prediction_pairs(
    predictions: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Select each row's keys, area and split, with its ``actual`` and ``predicted`` price."""
    return predictions.select(
        "pid",
        "folio",
        "fsa",
        "split_name",
        F.col(label_column(settings)).alias("actual"),
        F.col(predicted_column(settings.anchor_year)).alias("predicted"),
    )


def evaluate_holdout(pairs: DataFrame) -> DataFrame:
    """Compute error metrics on the holdout set, citywide and per area."""
    errors = ForecastErrors(F.when(~is_training(), F.col("actual")), F.col("predicted"))
    return aggregate_city_and_areas(
        pairs, F.count_if(~is_training()).alias("n_valid"), *_metric_columns(errors)
    )


def compare_distributions(pairs: DataFrame) -> DataFrame:
    """Summarise actual and predicted prices in one row: mean, exact median, stddev, min and max."""
    prices = [F.col(price_type).cast("double") for price_type in _PRICE_COLUMNS]
    stats_by_type = aggregate_with_median(
        pairs.unpivot([], prices, "side", "price"),
        ["side"],
        "price",
        "median",
        F.count("*").alias("n_rows"),
        F.avg("price").alias("mean"),
        standard_deviation(F.col("price")).alias("stddev"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    return stats_by_type.agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_rows"),
        *(
            F.max(F.when(F.col("side") == price_type, F.col(statistic))).alias(
                f"{price_type}_{statistic}"
            )
            for price_type in _PRICE_COLUMNS
            for statistic in _STATISTICS
        ),
    )


def estimate_density_curves(pairs: DataFrame, grid: range = DENSITY_GRID) -> DataFrame:
    """Estimate kernel densities of the actual and predicted prices at each grid point."""
    density_cols = {
        f"{price_type}_density": price_type for price_type in _PRICE_COLUMNS
    }
    densities = estimate_kernel_densities(pairs, density_cols, grid, DENSITY_SMOOTHING)
    return densities.withColumnRenamed("x", "grid_price")


def evaluate_baseline(
    rows: DataFrame, rates: Rates, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compute per-area error metrics for a baseline of the previous year's price plus inflation."""
    year = settings.anchor_year
    price_index = {
        settings.base_year: 100.0,
        **{rate_year: 100 + rate for rate_year, rate in rates.items()},
    }
    scaled_price = F.col(price_column(year - 1)) * F.lit(price_index.get(year))
    errors = ForecastErrors(
        F.col(label_column(settings)),
        F.try_divide(scaled_price, F.lit(price_index.get(year - 1))),
    )
    return rows.groupBy("fsa").agg(
        F.count("*").alias("n_rows"),
        errors.bias.alias("mean_error"),
        *_metric_columns(errors),
    )


def backtest(
    model: PriceModel,
    rows: DataFrame,
    roll: DataFrame,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Evaluate the forecast and a no-change baseline against the next year's roll, per area."""
    year = settings.forecast_year
    actual_prices = (
        roll.filter((F.col("report_year") == year) & current_price().isNotNull())
        .groupBy("pid")
        .agg(F.max(current_price()).alias("actual"))
    )
    actual = F.col("actual")
    forecast = F.col(predicted_column(year))
    return (
        predict_year(model, join_lookup(rows, actual_prices, ["pid"]), year, settings)
        .groupBy("fsa")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(actual).alias("actual_mean"),
            ForecastErrors(actual, F.col(label_column(settings))).mae.alias(
                "unchanged_mae"
            ),
            F.avg(forecast).alias("forecast_mean"),
            ForecastErrors(actual, forecast).mae.alias("forecast_mae"),
        )
    )


def rank_features(
    spark: SparkSession, forest: PriceForest, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Rank the forest's features by descending importance, with postal area as a single feature."""
    feature_names = [
        *lag_price_columns(settings.anchor_year, settings),
        "year_built",
        "fsa",
    ]
    ranked = sorted(
        zip(feature_names, forest.importances()), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_result_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def _metric_columns(errors: ForecastErrors) -> list[Column]:
    return [errors.mae.alias("mae"), errors.rmse.alias("rmse"), errors.r2.alias("r2")]

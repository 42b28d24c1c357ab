"""Feature attribution for forecasts, and feature drift between training and forecast inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordering import Running, with_running_aggregates
from lotledger.plans.forecast.features import (
    is_training,
    label_column,
    lag_price_columns,
)
from lotledger.plans.forecast.models import PriceForest
from lotledger.plans.forecast.outlook import predict_year, predicted_column
from lotledger.plans.prices.panel import price_column
from lotledger.plans.prices.scopes import aggregate_city_and_areas
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise


def explain_forecasts(
    forest: PriceForest, rows: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Decompose each forecast into a shared ``base_value`` plus ``from_<feature>`` dollar amounts.

    The base value is the mean prediction on the training rows. Each amount is the feature's
    contribution along the row's decision paths, minus its mean contribution on the training rows.
    """

    def predict_with_contributions(df: DataFrame, year: int) -> DataFrame:
        predictions = predict_year(forest.for_known_areas, df, year, settings)
        return forest.attribute(predictions, lag_price_columns(year, settings), "added")

    features = [
        *lag_price_columns(settings.forecast_year, settings),
        "year_built",
        "fsa",
    ]
    contributions = [F.col("added")[i] for i in range(len(features))]
    train_predictions = predict_with_contributions(
        rows.filter(is_training()), settings.anchor_year
    )
    mean_exprs = map(F.avg, [predicted_column(settings.anchor_year), *contributions])
    base_value, *train_means = train_predictions.agg(*mean_exprs).first()
    return predict_with_contributions(rows, settings.forecast_year).select(
        "pid",
        "folio",
        label_column(settings),
        predicted_column(settings.forecast_year),
        F.lit(base_value).alias("base_value"),
        *(
            (value - mean).alias(f"from_{name}")
            for name, value, mean in zip(features, contributions, train_means)
        ),
    )


def compute_feature_drift(
    rows: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Compare each lagged price feature with the next year's prices, which replace it in forecasts.

    Results are per ``feature_year``, citywide and per area. ``drift`` is the exact
    Kolmogorov-Smirnov distance, and ``n_outside`` counts new prices outside the old price range.
    """
    group_cols = ["feature_year", "scope", "fsa"]
    price = F.col("price")
    old_count, new_count = F.col("old"), F.col("new")

    def build_observation(year: int, is_new: bool) -> Column:
        value = F.col(price_column(year + is_new)).alias("price")
        return F.struct(
            F.lit(year).alias("feature_year"), value, F.lit(is_new).alias("is_new")
        )

    observations = (
        build_observation(year, is_new)
        for year in settings.years[:-1]
        for is_new in (False, True)
    )
    price_counts = aggregate_city_and_areas(
        rows.select("fsa", F.inline(F.array(*observations))),
        F.count_if(~F.col("is_new")).alias("old"),
        F.count_if("is_new").alias("new"),
        per=["feature_year", "price"],
    )
    cumulative_counts = with_running_aggregates(
        materialise(price_counts.drop("n_rows")),
        group_cols,
        ["price"],
        old_below=Running("sum", old_count, "before"),
        new_below=Running("sum", new_count, "before"),
        total=Running("sum", old_count, "all"),
    ).fillna(0, ["old_below", "new_below"])
    cumulative_diff = F.abs(
        F.col("old_below") + old_count - F.col("new_below") - new_count
    )
    is_out_of_range = (F.col("old_below") + old_count == 0) | (
        F.col("old_below") == F.col("total")
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum(old_count).alias("n_rows"),
        (F.sum(price.cast("double") * old_count) / F.sum(old_count)).alias("old_mean"),
        (F.sum(price.cast("double") * new_count) / F.sum(new_count)).alias("new_mean"),
        (F.max(cumulative_diff) / F.sum(old_count)).alias("drift"),
        F.sum(F.when(is_out_of_range, new_count).otherwise(0)).alias("n_outside"),
    )

"""Price forecasts that apply the fitted random forest to later years without refitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.functions.addresses import postal_area
from lotledger.functions.prices import current_price, max_price_in_year
from lotledger.plans.forecast.features import (
    assign_fold,
    is_training,
    label_column,
    lag_price_columns,
)
from lotledger.plans.forecast.models import (
    PriceForest,
    PriceModel,
    fit_forest,
    training_set,
)
from lotledger.plans.prices.panel import (
    unpivot_years,
    price_column,
    filter_with_postal_area,
)
from lotledger.settings import DEFAULTS, StudySettings

# The training rows are split into this many folds; one is held out to calibrate the intervals.
_CALIBRATION_FOLDS = 3


def predicted_column(year: int) -> str:
    """Return the name of the predicted price column for ``year``."""
    return f"predicted_{year}"


def predict_year(
    model: PriceModel, rows: DataFrame, year: int, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Add the predicted price for ``year``, using the preceding years' prices as lag features."""
    return model.predict(
        rows, lag_price_columns(year, settings), predicted_column(year)
    )


def fit_and_predict(
    rows: DataFrame, years: Sequence[int], settings: StudySettings = DEFAULTS
) -> tuple[PriceForest | None, DataFrame]:
    """Fit one random forest and return it along with ``rows`` scored for each of ``years``.

    If ``rows`` is empty, return ``None`` and an empty DataFrame with the prediction columns.
    """
    if rows.isEmpty():
        null_price = F.lit(None).cast("double")
        return None, rows.withColumns(
            {predicted_column(year): null_price for year in years}
        )
    forest = fit_forest(rows, settings)
    for year in years:
        rows = predict_year(forest.for_known_areas, rows, year, settings)
    return forest, rows


def forecast_recursively(
    model: PriceModel,
    rows: DataFrame,
    n_years: int = 3,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Return one forecast per input row and future year, using each as a lag for the next."""
    years = range(settings.forecast_year, settings.forecast_year + n_years)
    for year in years:
        rows = model.predict(
            rows, lag_price_columns(year, settings), price_column(year)
        )
    forecasts = unpivot_years(
        years, lambda year: [F.col(price_column(year)).alias("predicted_price")]
    )
    unpivoted = rows.select("pid", "folio", label_column(settings), forecasts)
    return unpivoted.withColumnRenamed("year", "forecast_year")


def get_recent_prices(roll: DataFrame, years: range, *extra_aggs: Column) -> DataFrame:
    """Return each pid's maximum price in each of ``years``, plus ``extra_aggs``.

    Pids with a missing price in any year or a null in any extra aggregate are dropped.
    """
    has_pid_and_price = F.col("pid").isNotNull() & current_price().isNotNull()
    prices = (
        max_price_in_year(current_price(), year).alias(price_column(year))
        for year in years
    )
    recent = roll.filter(has_pid_and_price & F.col("report_year").isin(list(years)))
    return recent.groupBy("pid").agg(*prices, *extra_aggs).dropna()


def forecast_from_roll(
    model: PriceModel,
    roll: DataFrame,
    latest_year: int,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Forecast the year after ``latest_year`` for every property with enough history on the roll.

    This includes properties and postal areas not seen during training.
    """
    is_latest_year = F.col("report_year") == latest_year
    histories = get_recent_prices(
        roll,
        range(latest_year + 1 - len(settings.report_years), latest_year + 1),
        F.min(F.when(is_latest_year, postal_area())).alias("fsa"),
        F.min(F.when(is_latest_year, F.col("year_built"))).alias("year_built"),
    )
    return predict_year(model, histories, latest_year + 1, settings).select(
        "pid",
        "fsa",
        "year_built",
        price_column(latest_year),
        F.col("fsa").isin(model.areas).alias("fsa_known"),
        predicted_column(latest_year + 1),
    )


def forecast_with_imputation(
    model: PriceModel,
    panel: DataFrame,
    complete_rows: DataFrame,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Impute and forecast the priced panel rows that lack an earlier price or the year built.

    A missing price is imputed from the following year's price using the median year-over-year
    ratio in ``complete_rows``. A missing year built is imputed with the median of those rows.
    """
    prior_years = list(reversed(settings.years[:-1]))
    feature_cols = [*map(price_column, prior_years), "year_built"]
    ratios = (
        F.try_divide(price_column(year), price_column(year + 1)) for year in prior_years
    )
    median_aggs = (
        F.percentile_approx(column, 0.5) for column in ("year_built", *ratios)
    )
    median_year_built, *median_ratios = complete_rows.agg(*median_aggs).first()

    rows = (
        filter_with_postal_area(panel)
        .filter(F.col(label_column(settings)).isNotNull())
        .withColumn(
            "n_missing", sum(F.col(name).isNull().cast("int") for name in feature_cols)
        )
        .filter(F.col("n_missing") > 0)
        .fillna({"year_built": median_year_built})
    )
    for year, ratio in zip(prior_years, median_ratios):
        imputed_price = F.col(price_column(year + 1)) * (
            1.0 if ratio is None else ratio
        )
        rows = rows.withColumn(
            price_column(year), F.coalesce(price_column(year), imputed_price)
        )
    return predict_year(model, rows, settings.forecast_year, settings).select(
        "pid",
        "folio",
        "fsa",
        label_column(settings),
        "n_missing",
        predicted_column(settings.forecast_year),
    )


def interval_margins(
    rows: DataFrame, coverage: float = 0.9, settings: StudySettings = DEFAULTS
) -> tuple[float, float]:
    """Return the lower and upper interval margins for ``coverage``, relative to the prediction.

    Uses split conformal prediction. In-sample residuals underestimate the error, so a second
    forest is fitted on part of the training set and calibrated on the rest. The validation set
    is not used.
    """
    training = rows.filter(is_training())
    is_calibration = assign_fold(_CALIBRATION_FOLDS, settings) == 0
    with training_set(training, ~is_calibration, settings) as train_set:
        model = train_set.fit_forest().for_known_areas
    predicted = F.col(predicted_column(settings.anchor_year))
    relative_error = (F.col(label_column(settings)) - predicted) / _prediction_scale(
        predicted
    )
    quantiles_agg = F.percentile_approx(
        relative_error, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    scored = predict_year(
        model, training.filter(is_calibration), settings.anchor_year, settings
    )
    (quantiles,) = scored.agg(quantiles_agg).first()
    if quantiles is None:
        raise InputError("there are too few properties to measure the forest's errors")
    return max(-quantiles[0], 0.0), max(quantiles[1], 0.0)


def with_prediction_interval(
    predictions: DataFrame,
    margins: tuple[float, float],
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Add ``lower_price`` and ``upper_price`` bounds around the anchor year's prediction."""
    predicted = F.col(predicted_column(settings.anchor_year))
    lower_offset, upper_offset = (
        margin * _prediction_scale(predicted) for margin in margins
    )
    return predictions.withColumns(
        {
            "lower_price": predicted - lower_offset,
            "upper_price": predicted + upper_offset,
        }
    )


def _prediction_scale(predicted: Column) -> Column:
    return F.greatest(F.abs(predicted), F.lit(1.0))

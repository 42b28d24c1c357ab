"""Stage definitions for the study, with their inputs, outputs and dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.operators.concurrency import run_together
from lotledger.operators.skew import join_lookup
from lotledger.plans.forecast import evaluation
from lotledger.plans.forecast.features import (
    build_area_index,
    sort_for_scoring,
    is_training,
    label_column,
    build_model_rows,
    lag_price_columns,
)
from lotledger.plans.forecast.outlook import fit_and_predict, predicted_column
from lotledger.plans.geo.geocoding import Gazetteer, geocode
from lotledger.plans.geo.registry import normalise_registry
from lotledger.plans.geo.station_effects import compute_citywide_correlation
from lotledger.plans.geo.transit import with_station_distance
from lotledger.plans.prices import inflation, panel, reports, trends
from lotledger.plans.study.folder import StageOutput, StudyFolder
from lotledger.settings import StudySettings
from lotledger.sources.delimited import read_delimited
from lotledger.sources.scratch import materialise


@dataclass(frozen=True)
class StageContext:
    """The input DataFrames, upstream tables, output writer and settings of a running stage."""

    inputs: Mapping[str, DataFrame]
    folder: StudyFolder
    output: StageOutput
    settings: StudySettings


@dataclass(frozen=True)
class Stage:
    """A stage of the study pipeline.

    Attributes:
        inputs: Names of the required inputs.
        optional_inputs: Names of the inputs that are used only if provided.
        after: The upstream stages whose tables it reads.
        settings: The settings that affect its tables, in addition to those of upstream stages.
    """

    run: Callable[[StageContext], None]
    inputs: tuple[str, ...] = ()
    optional_inputs: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


def anchor_prices_table_name(settings: StudySettings) -> str:
    """Return the name of the table with each panel row's adjusted anchor-year price."""
    return f"adjusted_prices_{settings.anchor_year}"


def predictions_table_name(settings: StudySettings) -> str:
    """Return the name of the anchor-year predictions table."""
    return f"predictions_{settings.anchor_year}"


def forecast_table_name(settings: StudySettings) -> str:
    """Return the name of the forecast table for the year after the anchor year."""
    return f"forecast_{settings.forecast_year}"


def join_forecasts_with_predictions(
    folder: StudyFolder, settings: StudySettings
) -> DataFrame:
    """Join the stored forecasts to their anchor-year predictions on ``row_id``.

    This is a full outer join, so unmatched rows have nulls in the other table's columns.
    """
    predictions_df = folder.read(predictions_table_name(settings))
    predictions_df = predictions_df.select(
        "row_id", predicted_column(settings.anchor_year)
    )
    return folder.read(forecast_table_name(settings)).join(
        predictions_df, "row_id", "full"
    )


def _run_inflation_stage(work: StageContext) -> None:
    rates = inflation.inflation_rates(work.inputs["cpi"], work.settings)
    work.output.report(
        "inflation_rate", inflation.rates_to_table(work.folder.spark, rates)
    )


def _run_panel_stage(work: StageContext) -> None:
    spark = work.folder.spark
    output = work.output
    settings = work.settings
    rates_df = read_delimited(spark, work.folder.locate("inflation_rate").path)
    rates = inflation.rates_from_table(rates_df, settings)
    df = panel.build_panel(work.inputs["roll"], rates, settings)
    df = output.table("price_panel", df, all_years=F.col("fsa").isNotNull())
    anchor_prices_df = df.select(
        "pid", "folio", panel.adjusted_column(settings.anchor_year)
    )
    run_together(
        spark,
        [
            lambda: output.report(
                "year_built_report", reports.price_by_year_built(df, settings)
            ),
            lambda: output.report(
                "fsa_price_report", reports.price_by_postal_area(df, settings)
            ),
            lambda: output.table(
                "adjusted_prices", panel.stack_adjusted_prices(df, settings)
            ),
            lambda: output.table(anchor_prices_table_name(settings), anchor_prices_df),
            lambda: output.table(
                "addresses", panel.select_property_addresses(df, settings)
            ),
        ],
    )


def _run_forecast_stage(work: StageContext) -> None:
    output, settings = work.output, work.settings
    features_df = sort_for_scoring(
        build_model_rows(work.folder.read("all_years"), settings), settings
    )
    # Duplicate rows have no unique key, so add a surrogate key before deriving the two tables.
    keyed_df = materialise(
        features_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    years = [settings.anchor_year, settings.forecast_year]
    forest, predictions_df = fit_and_predict(keyed_df, years, settings)
    scored_df = materialise(
        join_lookup(predictions_df, build_area_index(keyed_df), ["fsa"])
    )

    def save_forest() -> None:
        if forest is not None:
            forest.save(work.folder.spark, output.path("forest"))

    def select_predictions(year: int) -> DataFrame:
        feature_columns = [
            *lag_price_columns(year, settings),
            "year_built",
            "fsa",
            "fsa_index",
        ]
        id_columns = ["row_id", "pid", "folio", "split_name"]
        return scored_df.select(*id_columns, *feature_columns, predicted_column(year))

    forecast_df = select_predictions(settings.forecast_year)
    preview_df = forecast_df.drop("row_id").orderBy(*forecast_df.columns[1:]).limit(1)
    pairs_df = evaluation.select_prediction_pairs(scored_df, settings)
    run_together(
        work.folder.spark,
        [
            save_forest,
            lambda: output.table(
                predictions_table_name(settings),
                select_predictions(settings.anchor_year),
            ),
            lambda: output.table(forecast_table_name(settings), forecast_df),
            lambda: output.table("validation_pairs", pairs_df.filter(~is_training())),
            lambda: output.report(
                "validation_scores", evaluation.evaluate_holdout(pairs_df)
            ),
            lambda: output.report("forecast_preview", preview_df),
        ],
    )


def _run_geocode_stage(work: StageContext) -> None:
    gazetteer_df = work.inputs.get("gazetteer")
    locations_df = geocode(
        work.folder.read("addresses"),
        materialise(normalise_registry(work.inputs["registry"])),
        None if gazetteer_df is None else Gazetteer.of(gazetteer_df, work.settings),
    )
    work.output.table("coordinates", locations_df.drop("property_postal_code"))


def _run_analysis_stage(work: StageContext) -> None:
    settings = work.settings
    adjusted_prices_df = work.folder.read("adjusted_prices")
    trend_df = trends.fit_trend(adjusted_prices_df)
    trend = trend_df.first()
    trend_columns = [
        F.lit(trend[f.name]).cast(f.dataType).alias(f.name) for f in trend_df.schema
    ]

    def write_trend_points() -> None:
        points_df = trends.trend_points(
            work.folder.read("price_panel"), trend, settings
        )
        work.output.report("trend_points", points_df)

    def write_price_analysis() -> None:
        locations_df = work.folder.read("coordinates")
        distances_df = with_station_distance(
            locations_df, work.inputs["stations"], settings
        )
        correlation_df = compute_citywide_correlation(distances_df, settings)
        work.output.report("price_analysis", correlation_df.select(*trend_columns, "*"))

    run_together(work.folder.spark, [write_trend_points, write_price_analysis])


def _run_model_report_stage(work: StageContext) -> None:
    settings = work.settings
    points_df = work.output.table(
        "accuracy_points",
        join_forecasts_with_predictions(work.folder, settings).select(
            "row_id",
            F.col(label_column(settings)).alias("actual"),
            F.col(predicted_column(settings.anchor_year)).alias("predicted"),
        ),
    )
    matched_id = F.when(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull(), F.col("row_id")
    )
    n_rows, n_matched = points_df.agg(
        F.count("*"), F.count_distinct(matched_id)
    ).first()
    if n_rows != n_matched:
        raise InputError("the predictions and the forecast do not hold the same rows")
    work.output.report("model_summary", evaluation.compare_distributions(points_df))


STAGES = {
    "inflation": Stage(
        _run_inflation_stage,
        ("cpi",),
        settings=("base_year", "anchor_year", "cpi_series"),
    ),
    "panel": Stage(
        _run_panel_stage,
        ("roll",),
        after=("inflation",),
        settings=("excluded_zoning", "adjustment", "min_group_rows"),
    ),
    "forecast": Stage(
        _run_forecast_stage, after=("panel",), settings=("seed", "forest")
    ),
    "geocode": Stage(
        _run_geocode_stage,
        ("registry",),
        ("gazetteer",),
        after=("panel",),
        settings=("city", "country"),
    ),
    "analysis": Stage(
        _run_analysis_stage,
        ("stations",),
        after=("panel", "geocode"),
        settings=("distance_unit", "sample_size", "seed"),
    ),
    "model_report": Stage(_run_model_report_stage, after=("forecast",)),
}

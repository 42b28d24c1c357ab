"""Loaders shared across queries. The data directory holds one Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.forecast.features import sort_for_scoring, build_model_rows
from lotledger.plans.forecast.models import PriceForest, fit_forest
from lotledger.plans.geo.geocoding import Gazetteer
from lotledger.plans.geo.registry import normalise_registry
from lotledger.plans.prices.inflation import Rates, inflation_rates
from lotledger.plans.prices.panel import build_panel
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import materialise
from lotledger.sources.tables import read_roll, read_table


def load_rates(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> Rates:
    """Compute inflation rates from the monthly CPI table."""
    return inflation_rates(read_table(spark, data_dir, "cpi_monthly"), settings)


def load_panel(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Build the price panel from the assessment roll and inflation rates."""
    return build_panel(
        read_roll(spark, data_dir), load_rates(spark, data_dir, settings), settings
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalised address registry, materialised so its text is parsed only once."""
    return materialise(
        normalise_registry(read_table(spark, data_dir, "address_registry"))
    )


def load_gazetteer(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> Gazetteer:
    """Load the gazetteer."""
    return Gazetteer.of(read_table(spark, data_dir, "gazetteer"), settings)


def load_model_rows(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Build the model rows, sorted and materialised for efficient reuse and scoring."""
    rows = build_model_rows(load_panel(spark, data_dir, settings), settings)
    return materialise(sort_for_scoring(rows, settings))


def train_and_save_forest(
    spark: SparkSession, data_dir: str, path: str, settings: StudySettings = DEFAULTS
) -> PriceForest:
    """Fit the forest, save it to ``path`` and return the reloaded model."""
    fit_forest(load_model_rows(spark, data_dir, settings), settings).save(spark, path)
    return PriceForest.load(spark, path)

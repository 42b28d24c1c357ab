"""Run the streaming jobs over the files currently available in a data directory.

Each job stores its checkpoint and tables under ``output``, defaulting to scratch space. Rerunning
with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.data_folder import load_gazetteer, train_and_save_forest
from lotledger.plans.forecast.models import PriceForest
from lotledger.plans.geo.queries import registry_normalised
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.files import Location
from lotledger.sources.scratch import scratch_path
from lotledger.sources.tables import read_roll, table_path
from lotledger.streaming import arrivals, corrections
from lotledger.streaming.deliveries import LandedDeliveries


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered file exactly once and return the ingestion ledger."""
    sink = LandedDeliveries(spark, output or scratch_path(spark, "deliveries"))
    lines_df = arrivals.read_export_line_stream(
        spark, table_path(data_dir, "tax_export_lines")
    )
    sink.start(lines_df).awaitTermination()
    return sink.ledger()


def stream_latest_assessment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest corrected price for each property and year."""
    sink = corrections.LatestAssessments(spark, output or scratch_path(spark, "latest"))
    sink.start(_read_updates(spark, data_dir)).awaitTermination()
    return sink.rows()


def stream_daily_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return on-time and late upsert counts and the mean on-time price per day and postal area."""
    sink = corrections.DailyCorrections(spark, output or scratch_path(spark, "daily"))
    sink.start(_read_updates(spark, data_dir)).awaitTermination()
    return sink.rows()


def stream_geocode_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Geocode each upsert and return its coordinates."""
    sink = corrections.LocatedCorrections(
        spark, output or scratch_path(spark, "located")
    )
    registry_df = registry_normalised(spark, data_dir)
    gazetteer = load_gazetteer(spark, data_dir, settings)
    sink.start(
        _read_updates(spark, data_dir), registry_df, gazetteer
    ).awaitTermination()
    return sink.rows()


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the upserts whose price differs from the published roll by more than 25%."""
    sink = corrections.PriceJumpAlerts(spark, output or scratch_path(spark, "alerts"))
    sink.start(
        _read_updates(spark, data_dir), read_roll(spark, data_dir)
    ).awaitTermination()
    return sink.rows()


def stream_forecast_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Return updated forecasts for corrections, using the forest model saved on the first run."""
    output_dir = Location(spark, output or scratch_path(spark, "forecasts"))
    model_path = (output_dir / "model").path
    if (output_dir / "checkpoint").exists():
        model = PriceForest.load(spark, model_path)
    else:
        model = train_and_save_forest(spark, data_dir, model_path, settings)
    sink = corrections.CorrectedForecasts(spark, output_dir.path)
    roll_df = read_roll(spark, data_dir)
    sink.start(
        _read_updates(spark, data_dir), roll_df, model, settings=settings
    ).awaitTermination()
    return sink.rows()


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.read_update_stream(spark, table_path(data_dir, "tax_updates"))

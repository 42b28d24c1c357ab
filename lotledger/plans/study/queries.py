"""Run the full study on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.study.folder import StudyFolder
from lotledger.plans.study.inputs import StudyInputs
from lotledger.plans.study.runner import build_area_overview, run_study
from lotledger.settings import StudySettings
from lotledger.sources.scratch import scratch_path
from lotledger.sources.tables import table_path

SHORT_STUDY = StudySettings(base_year=2020, anchor_year=2022)


def study_from_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = SHORT_STUDY,
) -> DataFrame:
    """Run a study of the configured years without a gazetteer and summarise it by postal area."""
    inputs = StudyInputs(
        cpi=table_path(data_dir, "cpi_monthly"),
        roll=table_path(data_dir, "tax_report"),
        registry=table_path(data_dir, "address_registry"),
        stations=table_path(data_dir, "transit_stations"),
    )
    folder = StudyFolder(spark, output or scratch_path(spark, "study"))
    run_study(inputs, folder, settings)
    return build_area_overview(folder, settings)

"""Queries that ingest, correct and publish the roll in a data folder.

Queries that persist data write to ``output``, or to scratch space if it is not given.
"""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.roll import diagnostics, ingest, publishing
from lotledger.plans.roll.area_summary import AreaSummary
from lotledger.plans.roll.change_log import build_change_log
from lotledger.plans.roll.corrections import CorrectedRoll, build_version_history
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import scratch_path
from lotledger.sources.tables import read_roll, read_table, store


def tax_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw lines as typed rows, partitioned by report year, alongside a quarantine table."""
    lines_df = read_table(spark, data_dir, "tax_export_lines")
    return ingest.ingest_delivery(lines_df, output or scratch_path(spark, "delivery"))


def export_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the errors in each delivered file."""
    return diagnostics.summarise_delivery_problems(
        read_table(spark, data_dir, "tax_export_lines")
    )


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all its values."""
    return diagnostics.infer_column_types(
        read_table(spark, data_dir, "tax_export_lines")
    )


def tax_report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the roll as delimited text partitioned by report year, and read it back."""
    path = output or scratch_path(spark, "published_roll")
    publishing.publish_roll(read_roll(spark, data_dir), path)
    return publishing.read_published_roll(spark, path)


def report_year_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivery twice to simulate a retry, and return the years of the stored roll."""
    path = output or scratch_path(spark, "yearly_roll")
    roll_path = f"{path}/roll"
    quarantine_path = f"{path}/quarantine"
    ingest.store_roll(read_roll(spark, data_dir), roll_path)
    delivery = ingest.Delivery(read_table(spark, data_dir, "tax_export_lines"))
    ingest.upsert_year_partitions(delivery, roll_path, quarantine_path)
    return ingest.upsert_year_partitions(delivery, roll_path, quarantine_path)


def tax_updates_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored roll and return the result."""
    corrected_roll = CorrectedRoll(
        spark, output or scratch_path(spark, "corrected_roll")
    )
    corrected_roll.start_from(read_roll(spark, data_dir))
    corrected_roll.merge(read_table(spark, data_dir, "tax_updates"))
    return corrected_roll.rows()


def assessment_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return every corrected version of each assessment with its validity period."""
    versions_df = build_version_history(read_table(spark, data_dir, "tax_updates"))
    return store(versions_df, output or scratch_path(spark, "assessment_versions"))


def fsa_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored summary by year and postal area with monthly batches of corrections."""
    summary = AreaSummary(spark, output or scratch_path(spark, "area_summary"))
    summary.start_from(read_roll(spark, data_dir))
    summary.apply_by_month(read_table(spark, data_dir, "tax_updates"))
    return summary.rows()


def roll_change_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Store and return the properties added, dropped or modified, partitioned by report year."""
    changes_df = build_change_log(
        read_roll(spark, data_dir), settings.report_years[0] + 1
    )
    return store(changes_df, output or scratch_path(spark, "change_log"), "report_year")

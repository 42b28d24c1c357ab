"""Data quality checks and repairs for the roll in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.quality import audits, property_counts
from lotledger.plans.quality.lineage import trace_lineages
from lotledger.plans.quality.postal_codes import repair_postal_codes
from lotledger.plans.quality.profile import profile_columns
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.scratch import scratch_path
from lotledger.sources.tables import read_roll


def report_year_counts(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count rows per year, in total and after each cleaning rule."""
    return audits.build_cleaning_funnel(read_roll(spark, data_dir), settings)


def tax_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each roll column per year: null count, distinct count and maximum string length."""
    return profile_columns(read_roll(spark, data_dir), per="report_year")


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties duplicated within a year, which cause join fan-out in the panel."""
    return audits.find_duplicate_keys(read_roll(spark, data_dir))


def previous_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previous-year values that do not match the previous year's roll."""
    return audits.find_price_mismatches(read_roll(spark, data_dir))


def panel_gap_patterns(
    spark: SparkSession, data_dir: str, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Count properties by gap pattern, distinguishing missing years from zoning exclusions."""
    return audits.count_gap_patterns(read_roll(spark, data_dir), settings)


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise postal codes, imputing invalid or missing ones from the same address."""
    return repair_postal_codes(read_roll(spark, data_dir))


def property_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of every pid across pid and folio changes."""
    return trace_lineages(read_roll(spark, data_dir))


def distinct_counts_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct properties per area, storing sketches at ``output`` or in scratch space."""
    path = output or scratch_path(spark, "property_sketches")
    sketches = property_counts.update_sketches(read_roll(spark, data_dir), path)
    return property_counts.estimate_distinct_properties(sketches)

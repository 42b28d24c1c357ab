"""Ingest a delivery into report year partitions and quarantine invalid records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.prices import current_price
from lotledger.plans.roll.parsing import (
    ROW_COLUMNS,
    validate_headers,
    filter_lines_by_file,
    parse_records,
)
from lotledger.sources.schemas import TAX_EXPORT_LINES, TAX_REPORT
from lotledger.sources.scratch import materialise
from lotledger.sources.tables import read_stored, overwrite_partitions, store


class Delivery:
    """Delivered files, validated and parsed once for all downstream tables.

    ``persist`` stores the parsed records and returns the stored DataFrame. In addition to the typed
    fields, malformed records carry their ``problems`` and ``raw_line``.
    """

    def __init__(
        self, lines: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialise
    ) -> None:
        self._lines = lines
        self._verdicts = validate_headers(lines)
        records = parse_records(lines, self._verdicts)
        malformed_line = F.when(F.col("damaged"), F.col("raw_line"))
        self._records = persist(records.withColumn("raw_line", malformed_line))

    def rows(self) -> DataFrame:
        """Return all records from accepted files, with their source and ``damaged`` flag."""
        return self._records.select(*ROW_COLUMNS)

    def assessments(self) -> DataFrame:
        """Return the well-formed records that have a report year, in the roll schema."""
        is_valid = ~F.col("damaged") & F.col("report_year").isNotNull()
        return self._records.filter(is_valid).select(*TAX_REPORT.names)

    def quarantine(self) -> DataFrame:
        """Return raw malformed lines and all lines of rejected files, with their problems."""
        rejected = filter_lines_by_file(
            self._lines, self._verdicts.filter(~F.col("accepted"))
        )
        malformed = self._records.filter("damaged").select(
            *TAX_EXPORT_LINES.names, "problems"
        )
        return malformed.unionByName(rejected.withColumn("problems", F.lit(["header"])))

    def ledger(self) -> DataFrame:
        """Return each file's acceptance status, row counts and total price of well-formed rows."""
        file_stats = self._records.groupBy("file_name").agg(
            F.count("*").alias("n_rows"),
            F.count_if("damaged").alias("n_damaged"),
            F.sum(F.when(~F.col("damaged"), current_price())).alias("total_price"),
        )
        return self._verdicts.join(file_stats, "file_name", "left").fillna(
            0, ["n_rows", "n_damaged"]
        )


def ingest_delivery(lines: DataFrame, output: str) -> DataFrame:
    """Write ``rows`` by report year and a ``quarantine`` under ``output``, and return the rows."""
    delivery = Delivery(
        lines, lambda records: store(records, f"{output}/rows", "report_year")
    )
    store(delivery.quarantine(), f"{output}/quarantine")
    return delivery.rows()


def store_roll(roll: DataFrame, path: str) -> DataFrame:
    """Overwrite the roll, partitioned by report year as ``upsert_year_partitions`` expects."""
    return store(roll.select(*TAX_REPORT.names), path, "report_year")


def upsert_year_partitions(
    delivery: Delivery, roll_path: str, quarantine_path: str
) -> DataFrame:
    """Add or overwrite the delivered report year partitions, and return totals per stored year.

    Other partitions are left untouched, and reloading a delivery is idempotent.
    """
    assessments = delivery.assessments()
    store(delivery.quarantine(), quarantine_path)
    overwrite_partitions(assessments, roll_path, "report_year")

    stored_roll = read_stored(assessments.sparkSession, roll_path, TAX_REPORT)
    year_stats = stored_roll.groupBy("report_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("pid").alias("n_pids"),
        F.sum(current_price()).alias("total_price"),
    )
    delivered_years = assessments.select(
        "report_year", F.lit(True).alias("delivered")
    ).distinct()
    return year_stats.join(delivered_years, "report_year", "left").fillna(
        {"delivered": False}
    )

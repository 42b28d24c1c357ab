"""Streaming ingestion of delivered export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotledger.plans.roll.ingest import Delivery
from lotledger.plans.roll.parsing import ROW_COLUMNS
from lotledger.sources.batches import BATCH_COLUMN, BatchTable
from lotledger.sources.text_lines import number_lines
from lotledger.streaming.sinks import start_stream


class LandedDeliveries:
    """Streaming sink for the parsed records, quarantined lines and ledger of ingested files.

    The ledger is written last and acts as the commit log: readers see only the batches it
    contains, which keeps the three tables consistent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._rows = BatchTable(spark, f"{folder}/rows")
        self._quarantine = BatchTable(spark, f"{folder}/quarantine")
        self._ledger = BatchTable(spark, f"{folder}/ledger")

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting from ``read_export_file_stream`` or ``read_export_line_stream``."""
        return start_stream(lines_df, self._folder, self._ingest, every)

    def rows(self) -> DataFrame:
        """Return the parsed records from accepted files."""
        return self._rows.read_numbered(self._ledger.batches()).select(*ROW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines and all lines from rejected files."""
        return self._quarantine.read_numbered(self._ledger.batches()).drop(BATCH_COLUMN)

    def ledger(self) -> DataFrame:
        """Return the ingestion summary for each file."""
        return self._ledger.read()

    def _ingest(self, batch_id: int, lines_df: DataFrame) -> None:
        if self._ledger.has(batch_id):
            return

        def store_records(records_df: DataFrame) -> DataFrame:
            self._rows.write(batch_id, records_df, "report_year")
            return self._rows.read_numbered([batch_id])

        delivery = Delivery(
            lines_df if "line_no" in lines_df.columns else number_lines(lines_df),
            store_records,
        )
        self._quarantine.write(batch_id, delivery.quarantine())
        self._ledger.write(batch_id, delivery.ledger())

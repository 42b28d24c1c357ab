"""A Parquet table written in numbered batches, each visible only once it is committed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.errors import InputError
from lotledger.sources.files import Location
from lotledger.sources.tables import write_parquet

BATCH_COLUMN = "batch"


class BatchTable:
    """A table with one partition per batch and a commit marker written after each batch's data.

    An interrupted job leaves no marker, so readers never see its files and a retry overwrites
    them. Writing an already committed batch is a no-op. Together these make batch writes
    idempotent without relying on renames, which object stores lack.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._markers = self._folder / "_complete"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(int(name) for name in self._markers.names())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return (self._markers / str(batch_id)).exists()

    def write(self, batch_id: int, df: DataFrame, *partition_by: str) -> None:
        """Write and commit a batch, unless it is already committed."""
        if self.has(batch_id):
            return
        folder = self._batch_folder(batch_id)
        write_parquet(df, folder.path, *partition_by)
        (folder / "_columns").write_text(df.schema.toDDL())
        (self._markers / str(batch_id)).write_text("")

    def append(self, df: DataFrame, *partition_by: str) -> None:
        """Write a batch with the next batch ID."""
        self.write(max(self.batches(), default=-1) + 1, df, *partition_by)

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch, for tables in which each batch is a full snapshot."""
        return self.read_numbered(self.batches()[-1:]).drop(BATCH_COLUMN)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self.batches()).drop(BATCH_COLUMN)

    def read_numbered(self, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, with the batch ID in the ``batch`` column."""
        if not batch_ids:
            raise InputError(f"nothing has been stored in {self._folder.path} yet")
        folders = [self._batch_folder(batch_id) for batch_id in batch_ids]
        schema = StructType.fromDDL((folders[-1] / "_columns").read_text()).add(
            BATCH_COLUMN, "long"
        )
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )

    def _batch_folder(self, batch_id: int) -> Location:
        return self._folder / f"{BATCH_COLUMN}={batch_id}"

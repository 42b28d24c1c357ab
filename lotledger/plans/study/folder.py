"""A study's output folder, with stage manifests that separate complete from partial writes."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.errors import InputError
from lotledger.sources.delimited import read_back_delimited, write_delimited
from lotledger.sources.files import Location
from lotledger.sources.tables import read_stored, write_parquet

TableFormat = Literal["parquet", "csv"]


class StageOutput:
    """Writes the tables of a running stage, overwriting their previous versions."""

    def __init__(self, root: Location, table_format: TableFormat) -> None:
        self._root = root
        self._format = table_format
        self.written: dict[str, dict[str, str]] = {}

    def table(self, name: str, df: DataFrame, **partitions: Column) -> DataFrame:
        """Write a table in the folder's format and read it back.

        Each entry in ``partitions`` names an additional table holding the rows that match a
        predicate. It is stored as a partition of this table, which avoids a second write.
        """
        return self._write(name, df, self._format, **partitions)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV report for users and charting tools, and read it back."""
        return self._write(name, df, "csv")

    def path(self, name: str) -> str:
        """Return the path for an output that is not a table."""
        return (self._root / name).path

    def _write(
        self, name: str, df: DataFrame, table_format: TableFormat, **partitions: Column
    ) -> DataFrame:
        folder = f"{name}.{table_format}"
        output_df = df.withColumns(partitions)
        if table_format == "csv":
            write_delimited(
                output_df, (self._root / folder).path, partition_by=list(partitions)
            )
        else:
            write_parquet(output_df, (self._root / folder).path, *partitions)
        for partition in partitions:
            # Writing the marker also creates the folder for an empty partition.
            (self._root / folder / f"{partition}=true/_SUCCESS").write_text("")
            self._note(partition, f"{folder}/{partition}=true", df)
        self._note(name, folder, df)
        return _read_entry(self._root, self.written[name])

    def _note(self, name: str, folder: str, df: DataFrame) -> None:
        fingerprint = (self._root / folder).fingerprint()
        schema_ddl = df.schema.toDDL()
        self.written[name] = {
            "folder": folder,
            "columns": schema_ddl,
            "contents": fingerprint,
        }


class StudyFolder:
    """Holds the tables of a study and one manifest per stage under ``_stages``.

    A stage's manifest is cleared before its first write and committed after its last. Only tables
    listed in a manifest can be read, so an interrupted run never exposes partial output.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_format: TableFormat = "parquet"
    ) -> None:
        self.spark = spark
        self.table_format = table_format
        self._root = Location(spark, path)
        self._records = self._root / "_stages"

    def read(self, name: str) -> DataFrame:
        """Read a table written by a completed stage."""
        return _read_entry(self._root, self._entry(name))

    def locate(self, name: str) -> Location:
        """Return the location of a table written by a completed stage."""
        return self._root / self._entry(name)["folder"]

    @contextmanager
    def running(self, stage: str, sources: Mapping[str, str]) -> Iterator[StageOutput]:
        """Yield a writer for the stage, and commit its manifest with ``sources`` on success."""
        self.forget(stage)
        output = self.new_output()
        yield output
        manifest = {
            "run": uuid.uuid4().hex,
            "sources": dict(sources),
            "tables": output.written,
        }
        (self._records / f"{stage}.json").write_text(json.dumps(manifest, indent=2))

    def new_output(self) -> StageOutput:
        """Create a writer for a stage's tables."""
        return StageOutput(self._root, self.table_format)

    def forget(self, stage: str) -> None:
        """Invalidate a stage so that its tables can no longer be read."""
        (self._records / f"{stage}.json").write_text("{}")

    def run_of(self, stage: str, settings: str) -> str:
        """Return a stage's latest run ID. Raise unless that run completed with ``settings``."""
        manifest = self._record(stage)
        if not manifest:
            raise InputError(f"the {stage} stage has not finished in {self._root.path}")
        if (run_settings := manifest["sources"]["settings"]) != settings:
            raise InputError(
                f"the {stage} stage must run again, as it had other settings: {run_settings}"
            )
        return manifest["run"]

    def is_current(self, stage: str, sources: Mapping[str, str]) -> bool:
        """Return whether a stage completed with the same sources and its tables are unchanged."""
        manifest = self._record(stage)
        if manifest.get("sources") != sources:
            return False
        tables = (
            (self._root / entry["folder"], entry)
            for entry in manifest["tables"].values()
        )
        return all(
            loc.exists() and loc.fingerprint() == entry["contents"]
            for loc, entry in tables
        )

    def _entry(self, name: str) -> dict[str, str]:
        for file_name in self._records.names():
            tables = self._record(file_name.removesuffix(".json")).get("tables", {})
            if name in tables:
                return tables[name]
        raise InputError(
            f"no finished stage in {self._root.path} has written the table {name}"
        )

    def _record(self, stage: str) -> dict[str, Any]:
        manifest_file = self._records / f"{stage}.json"
        try:
            return (
                json.loads(manifest_file.read_text()) if manifest_file.exists() else {}
            )
        except json.JSONDecodeError:
            # The run was interrupted while the manifest itself was being written.
            return {}


def _read_entry(root: Location, entry: Mapping[str, str]) -> DataFrame:
    path = (root / entry["folder"]).path
    schema = StructType.fromDDL(entry["columns"])
    reader = read_back_delimited if ".csv" in entry["folder"] else read_stored
    return reader(root.spark, path, schema)

"""The input files of a study."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.sources import schemas
from lotledger.sources.tables import open_input, read_input_with_schema

# The schema of each input, and the separator to use when it is delimited text.
_INPUT_FORMATS = {
    "roll": (schemas.TAX_REPORT, schemas.EXPORT_SEPARATOR),
    "registry": (schemas.ADDRESS_REGISTRY, schemas.EXPORT_SEPARATOR),
    "gazetteer": (schemas.GAZETTEER, ","),
    "stations": (schemas.POSITIONS, ","),
}


@dataclass(frozen=True)
class StudyInputs:
    """Input file or folder paths: delimited text if they end in ``.csv``, otherwise Parquet.

    A single stage needs only the inputs that it reads.

    Attributes:
        cpi: The monthly price index, with a date column followed by the series columns.
        roll: The 29-column assessment roll; semicolon-delimited if text.
        registry: The city's address points; semicolon-delimited if text.
        gazetteer: Cached responses from a geocoding service. Without them, addresses missing
            from the registry stay unresolved.
        stations: The coordinates of the transit stations.
        multiline: Whether quoted values in text inputs may contain line breaks. Such files
            cannot be split across tasks.
    """

    cpi: str | None = None
    roll: str | None = None
    registry: str | None = None
    gazetteer: str | None = None
    stations: str | None = None
    multiline: bool = False

    def path(self, name: str) -> str:
        """Return the path of an input, raising if none was given."""
        path = getattr(self, name)
        if path is None:
            raise InputError(f"no path was given for the input '{name}'")
        return path

    def open(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input as a DataFrame, failing fast if it or any of its columns is missing."""
        if name not in _INPUT_FORMATS:
            return open_input(spark, self.path(name), multiline=self.multiline)
        return read_input_with_schema(
            spark, self.path(name), *_INPUT_FORMATS[name], multiline=self.multiline
        )

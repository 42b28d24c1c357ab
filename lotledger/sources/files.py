"""File utilities built on the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

import re
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lotledger.errors import InputError

# Entries that Spark writes to a table or model folder: markers, part files and partitions.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_temporary|_columns|\.spark-staging.*|\..*\.crc|part-.*|\w+=.*|metadata|stages"
)
# Spark puts a per-write UUID in part file names, so a name is never reused for different contents.
_UNIQUE_PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}")


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._store.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        )

    def require_replaceable(self) -> None:
        """Raise if overwriting this path would delete anything but a previous job's output."""
        if (self / "_SUCCESS").exists():
            return
        unexpected = [
            name for name in self.names() if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected:
            raise InputError(
                f"{self.path} is not earlier output, as it holds {unexpected[0]}"
            )

    def fingerprint(self) -> str:
        """Return the file count, total size and modification time, for change detection."""
        summary = self._store.getContentSummary(self._path)
        mtime = self._store.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._store.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def get_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Return the row count from the footer of a Parquet file."""
    return (
        _cached_footer_row_count
        if _UNIQUE_PART_FILE_PATTERN.search(uri)
        else _read_footer_row_count
    )(spark, uri)


def _read_footer_row_count(spark: SparkSession, uri: str) -> int:
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    read_options_cls = getattr(jvm, "org.apache.parquet.HadoopReadOptions")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")(
        input_file_cls.fromPath(path, hadoop_conf),
        read_options_cls.builder(hadoop_conf).build(),
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


_cached_footer_row_count = lru_cache(maxsize=1024)(_read_footer_row_count)


class TemporaryFolder(Location):
    """A folder created by this run and deleted on application exit, unless discarded earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} is already in use")
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)

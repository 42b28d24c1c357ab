"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the planner
a measured size in place of an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.session import session_options
from lotledger.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path on shared storage, valid until its scope or the application ends."""
    return f"{_create_scratch_folder(spark).path}/{name}"


def materialise(table: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once."""
    return _write(table, _create_scratch_folder(table.sparkSession))


def materialise_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, materialise its result, and delete its other scratch data.

    Shuffle files are also cleaned up after each step of the job. Spark would otherwise keep them
    until the next garbage collection, letting them accumulate across steps.
    """
    outer_scope = _scope.get()
    with scratch_scope(), session_options(
        SparkSession.active(), {_SHUFFLE_CLEANUP_OPTION: "true"}
    ):
        result_df = job()
        token = _scope.set(outer_scope)
        try:
            return materialise(result_df)
        finally:
            _scope.reset(token)


class IterationState:
    """Materialised state of an iterative job. Only the latest version is retained in storage."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(self, table: DataFrame) -> DataFrame:
        """Materialise ``table``, then delete the previous version, which ``table`` may read."""
        previous_folder, self._folder = self._folder, _create_scratch_folder(
            table.sparkSession
        )
        materialised_df = _write(table, self._folder)
        if previous_folder is not None:
            previous_folder.discard()
        return materialised_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit. Results must be saved elsewhere before then."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def _write(table: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(
        spark, f"{_get_checkpoint_dir(spark)}/lotledger-{uuid.uuid4().hex}"
    )
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return sc.getCheckpointDir()

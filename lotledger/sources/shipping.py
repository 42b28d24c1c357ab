"""Distribute this library to the executors for jobs that run its Python code there."""

import io
import os
import zipfile
from contextvars import Context
from pathlib import Path

from pyspark.sql import SparkSession

from lotledger.sources.files import Location
from lotledger.sources.scratch import scratch_path

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    On a cluster it is distributed as a zip archive, unless already supplied via ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if sc.master.partition("[")[0] == "local":
        paths = filter(
            None, [sc.environment.get("PYTHONPATH"), str(package_dir.parent)]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    elif package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        # Executors may be added at any time, so store the archive outside any open scratch scope.
        archive_path = Context().run(scratch_path, spark, "lotledger-for-workers.zip")
        Location(spark, archive_path).write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path)
    _applications_with_library.add(sc.applicationId)

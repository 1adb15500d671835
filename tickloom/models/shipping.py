"""Distribute this package and model files to the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tickloom.sources import files
from tickloom.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source once per application, so executors don't need it installed."""
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it came from a spark-submit archive that the executors already have.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        archive_path = f"{new_scratch_path(spark)}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))
        _shipped_app_ids.add(sc.applicationId)


def ship_file(spark: SparkSession, path: str) -> str:
    """Distribute a file once to each executor and return its unique name for ``SparkFiles.get``."""
    staged_path = f"{new_scratch_path(spark)}-{path.rsplit('/', 1)[-1]}"
    files.copy(spark, path, staged_path)
    spark.sparkContext.addFile(files.qualify_path(spark, staged_path))
    return staged_path.rsplit("/", 1)[-1]

"""Working space in the folder that the whole cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from streamwatch.folders import CreatedFolderTracker, write_bytes_atomic
from streamwatch.session import fallback_settings, is_single_node

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame, str], DataFrame]
"""Writes rows under a label and reads them back: ``materialize``, or what ``scratch`` yields."""

# Upstream shuffle files are no longer needed once a DataFrame has been materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_LIBRARY_ARCHIVE = "streamwatch-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for the session.

    The setting is required on a cluster. Only a single-process session falls back to a temporary
    directory, and the session's configuration is left unchanged.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_node(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor reaches"
        )
    return _get_process_temp_dir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _materialize(CreatedFolderTracker(), rows, label)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted on exit.

    This keeps long-running jobs from leaking files with every batch.
    """
    tracker = CreatedFolderTracker()
    try:
        yield partial(_materialize, tracker)
    finally:
        tracker.keep_only(spark, set())


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Already running from an archive submitted with the application.
    with _SHIP_LIBRARY_LOCK:
        if not any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
            folder = make_unique_path(spark, "library")
            write_bytes_atomic(
                spark, folder, _LIBRARY_ARCHIVE, _zip_package(package_dir)
            )
            sc.addPyFile(f"{folder}/{_LIBRARY_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()


@cache
def _get_process_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="streamwatch-")).as_uri()


def _materialize(own: CreatedFolderTracker, rows: DataFrame, label: str) -> DataFrame:
    spark = rows.sparkSession
    path = make_unique_path(spark, label)
    with fallback_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        own.write(rows, path)
    return spark.read.schema(rows.schema).parquet(path)

"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamwatch.session import WRITE_SETTINGS, fallback_settings


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether the path resolves to the ``file:`` scheme."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under a folder recursively. Return 1 if the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file, which determine its maximum read parallelism."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _get_fs_and_path(spark, path)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder in a single operation. The destination must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically write a small text file to a folder."""
    write_bytes_atomic(spark, folder, name, text.encode())


def write_bytes_atomic(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Atomically write a small binary file to a folder."""
    staging_path = f"{folder}/_{name}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    output = fs.create(hadoop_path)
    try:
        output.write(bytearray(content))
    finally:
        output.close()
    rename(spark, staging_path, f"{folder}/{name}")


class CreatedFolderTracker:
    """Tracks the folders a writer has created since startup, so that it deletes only those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write Parquet to a hidden staging folder, then rename it to ``folder``."""
        staging_path = f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        with fallback_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(staging_path)
        rename(df.sparkSession, staging_path, folder)
        self._made.add(folder)

    def keep_only(self, spark: SparkSession, retained_folders: set[str]) -> None:
        """Delete the tracked folders that are not in ``retained_folders``."""
        for folder in self._made - retained_folders:
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)
        self._made &= retained_folders

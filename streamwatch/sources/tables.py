"""Readers for input tables, each stored as a Parquet file or directory under a data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwatch import folders
from streamwatch.schemas import TABLE_SCHEMAS
from streamwatch.session import WRITE_SETTINGS, fallback_settings
from streamwatch.workspace import make_unique_path

# Spark's minimum file split size under the default configuration.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Below this size, processing the data in a single task is faster than shuffling it.
_MIN_REPARTITION_BYTES = 1024 * 1024

# A shuffle only pays off once a task would read more than this multiple of the per-task average.
_MAX_FILE_SKEW_FACTOR = 2


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a batch DataFrame with its declared schema.

    Set ``spread`` when per-row work, such as parsing, costs far more than a shuffle. It
    repartitions across all cores if the table is a single file that would leave most of them idle.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_across_cores(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batches: int = 1,
    spread: bool = False,
) -> DataFrame:
    """Stream a table's existing data in approximately ``batches`` micro-batches.

    Batches consist of whole files, so a table with too few files is first rewritten as smaller
    files in the shared directory.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    path = get_table_path(data_dir, name)
    if batches > 1:
        if folders.count_files(spark, path) < batches:
            table = read_table(spark, data_dir, name)
            path = make_unique_path(spark, name)
            writer = table.write.option(
                "maxRecordsPerFile", math.ceil(table.count() / batches)
            )
            with fallback_settings(spark, WRITE_SETTINGS):
                writer.parquet(path)
        files_per_batch = max(folders.count_files(spark, path) // batches, 1)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    parent, _, basename = path.rpartition("/")
    df = reader.parquet(
        f"{parent}/{{{basename}}}" if folders.is_file(spark, path) else path
    )
    return repartition_across_cores(df, path) if spread else df


def repartition_large_files(df: DataFrame, path: str, tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions if the largest file at ``path`` would cause skew.

    Reducing the split size would not help, because a row group is always read by a single task.
    """
    if tasks <= _MAX_FILE_SKEW_FACTOR:
        return df
    files = df.sparkSession.read.format("binaryFile").load(path)
    max_bytes, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    return (
        df.repartition(tasks)
        if total_bytes and max_bytes * tasks > _MAX_FILE_SKEW_FACTOR * total_bytes
        else df
    )


def repartition_across_cores(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if ``path`` is a single file that would leave most idle."""
    spark = df.sparkSession
    if not folders.is_file(spark, path):
        return df
    size_bytes = folders.get_size_bytes(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        math.ceil(size_bytes / _MIN_SPLIT_BYTES), folders.count_row_groups(spark, path)
    )
    most_cores_idle = 2 * num_tasks < num_cores
    return (
        df.repartition(num_cores)
        if most_cores_idle and size_bytes >= _MIN_REPARTITION_BYTES
        else df
    )

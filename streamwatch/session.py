"""Helpers for creating a Spark session and temporarily configuring an existing one."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Artifact isolation gives each streaming query its own class loader, forcing it to recompile
# the same code.
SHARED_CODE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

_DEFAULTS = {
    **SHARED_CODE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark defaults to Parquet's legacy INT96 timestamps, which are slow and prevent filter pushdown.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the UTC time zone and WARN-level logging.

    The master is set by ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share the same local disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def at_least_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to ``partitions`` if it is lower."""
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key, None)
    with ExitStack() as stack:
        if int(spark.conf.get(key)) < partitions:
            if original_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, original_value)
            spark.conf.set(key, partitions)
        yield

"""Time-window aggregations for batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from streamwatch.functions.times import clamp_to_initial_watermark, add_seconds


def window_aggregate(
    events: DataFrame,
    time_col: str,
    window_seconds: int,
    keys: Sequence[str],
    *aggregates: Column,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window of length ``window_seconds``.

    Windows are tumbling unless ``slide`` is given. The first columns are ``window_start``
    (inclusive) and ``window_end`` (exclusive). Events with a null timestamp are dropped. In a
    watermarked stream, a window closes when the watermark reaches its end, and the result supports
    chained window aggregations.
    """
    window = F.window(
        time_col, f"{window_seconds} seconds", f"{slide or window_seconds} seconds"
    )
    # Copying the event-time column's metadata propagates its watermark to derived columns.
    watermark_metadata = events.schema[time_col].metadata
    close_time = clamp_to_initial_watermark(col("window.end")).alias(
        "closes", metadata=watermark_metadata
    )
    return (
        events.withColumn("window", window)
        .select("*", col("window.start").alias("start"), close_time)
        .groupBy("start", "closes", *keys)
        .agg(*aggregates)
        .select(
            col("start").alias("window_start", metadata=watermark_metadata),
            add_seconds("start", window_seconds).alias("window_end"),
            "*",
        )
        .drop("start", "closes")
    )


def count_by_window(
    events: DataFrame, time_col: str, window_seconds: int, keys: Sequence[str]
) -> DataFrame:
    """Count events per key and tumbling window as ``cnt``."""
    return window_aggregate(
        events, time_col, window_seconds, keys, count("*").alias("cnt")
    )


def collect_time_literal(df: DataFrame, aggregate: Column) -> Column:
    """Collect a timestamp aggregate as a literal, which unlike a subquery is pushed down to scans."""
    micros = df.agg(unix_micros(aggregate)).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))

"""Streaming reader for Kafka topics. Requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_END_OF_PARTITION = -1


def build_topic_options(
    servers: str,
    topic: str,
    start: str = "latest",
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build the Kafka reader options for a topic.

    ``start`` is ``earliest``, ``latest`` or the result of ``build_starting_offsets``; it applies
    only when no checkpoint exists. Offsets no longer available on the broker are skipped, because
    a stopped monitor is worse than a gap in the data. Pass credentials and tuning in ``options``;
    for example, ``maxOffsetsPerTrigger`` limits batch size, and therefore state size, while
    processing a backlog.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": "false",
        **(options or {}),
    }


def build_starting_offsets(
    topic: str, next_offsets: Mapping[int, int], partitions: Iterable[int]
) -> str:
    """Build the ``startingOffsets`` JSON. Partitions not in ``next_offsets`` start at latest."""
    offsets = {
        str(partition): next_offsets.get(partition, _END_OF_PARTITION)
        for partition in partitions
    }
    return json.dumps({topic: offsets})


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to the message schema that the jobs expect."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("broker_time"),
        col("timestampType").alias("time_type"),
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic's messages with their metadata. See ``build_topic_options`` for arguments.

    Batches are split into evenly sized offset ranges, so multiple tasks can read a hot partition.
    """
    num_cores = spark.sparkContext.defaultParallelism
    reader = spark.readStream.format("kafka").option("minPartitions", num_cores)
    return to_messages(
        reader.options(**build_topic_options(servers, topic, start, options)).load()
    )

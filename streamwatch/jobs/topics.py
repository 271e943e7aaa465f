"""Kafka topic health metrics: offset gaps, consumer lag and per-minute traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide

from streamwatch.functions.json_text import TEXT
from streamwatch.functions.times import MINUTE, floor_div, floor_time
from streamwatch.jobs.log_errors import is_error
from streamwatch.operators.decoding import with_json_members
from streamwatch.operators.sequences import (
    SequenceSpec,
    with_previous,
    with_running_sum,
)
from streamwatch.schemas import COMPLETION, MESSAGE_POSITION
from streamwatch.sources import kafka
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

_OFFSETS_PER_BUCKET = 16_384


def offset_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the offset ranges missing between consecutive messages, per feed and partition."""
    positions = reduce(
        DataFrame.unionByName,
        (
            messages.select(lit(name).alias("feed"), *MESSAGE_POSITION, "broker_time")
            for name, messages in feeds.items()
        ),
    )
    offset = col("msg_offset")
    previous = col("previous")
    offset_order = SequenceSpec(
        ["feed", "partition_id"],
        ["msg_offset"],
        [floor_div(offset, _OFFSETS_PER_BUCKET)],
    )
    return (
        with_previous(positions, offset_order, "previous", offset)
        .filter(offset - previous > 1)
        .select(
            "feed",
            "partition_id",
            (previous + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous - 1).alias("missing"),
            col("broker_time").alias("resumed_at"),
        )
    )


def group_positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    keys = ("consumer_group", "partition_id")
    return commits.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def committed_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """Return a consumer group's next offset for each partition that has a commit."""
    positions = group_positions(commits.filter(col("consumer_group") == group))
    return dict(positions.select("partition_id", "next_offset").collect())


def stream_from_commits(
    spark: SparkSession,
    servers: str,
    topic: str,
    partitions: int,
    commits_path: str,
    group: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from a group's commits stored in Parquet, without fetching earlier offsets."""
    positions = committed_offsets(spark.read.parquet(commits_path), group)
    starting_offsets = kafka.build_starting_offsets(topic, positions, range(partitions))
    return kafka.stream_topic(spark, servers, topic, starting_offsets, options)


def start_positions(
    commits: DataFrame, group: str, backlog: DataFrame | None
) -> DataFrame:
    """Return a group's ``next_offset`` per partition: its latest commit, else the backlog's end.

    Backlog offsets are read only for partitions without a commit.
    """
    group_commits = commits.filter(col("consumer_group") == group)
    positions = group_positions(group_commits).select("partition_id", "next_offset")
    if backlog is None:
        return positions
    uncommitted_backlog = backlog.filter(
        ~col("partition_id").isin(*committed_offsets(commits, group))
    )
    return positions.union(
        uncommitted_backlog.groupBy("partition_id").agg(F.max("msg_offset") + 1)
    )


def is_unread(positions: Sequence[tuple[int, int]]) -> Column:
    """Match messages at or after their partition's position, or in a partition without one.

    The predicate compares only with literals, so it is pushed down to the scan to skip row groups.
    """
    if len(positions) > 1:
        return is_unread(positions[::2]) & is_unread(positions[1::2])
    if not positions:
        return lit(True)
    [(partition, offset)] = positions
    return (col("partition_id") != partition) | (col("msg_offset") >= offset)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset and ``unread`` message count per consumer group and partition.

    Subtracting offsets would also count missing ones. Instead, the commits are unioned with the
    messages, so a single running count per partition covers any number of groups.
    """
    positions = group_positions(commits).withColumns(
        {"countdown": -col("next_offset"), "is_position": lit(True)}
    )
    message_offsets = messages.select(
        "partition_id",
        (-col("msg_offset")).alias("countdown"),
        lit(False).alias("is_position"),
    )
    bucket = floor_div(col("countdown"), _OFFSETS_PER_BUCKET)
    descending_order = SequenceSpec(
        ["partition_id"], ["countdown", "is_position"], [bucket]
    )
    combined = message_offsets.unionByName(positions, allowMissingColumns=True)
    return (
        with_running_sum(
            combined, descending_order, "unread", (~col("is_position")).cast("bigint")
        )
        .filter("is_position")
        .select(
            "consumer_group", "partition_id", "next_offset", "committed_at", "unread"
        )
    )


def _sum_minute_counts(counts: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    return counts.groupBy("window_start").agg(
        sum_or_zero("order_count"),
        sum_or_zero("unreadable"),
        sum_or_zero("successes"),
        sum_or_zero("log_count"),
        sum_or_zero("log_errors"),
    )


def health_table(path: str) -> UpsertTable:
    """Return the table of order and log counts per minute of broker time; see ``health_board``."""
    return UpsertTable(path, _sum_minute_counts)


def start_health_counts(
    orders: DataFrame, logs: DataFrame, sink: Sink, run: RunConfig
) -> Running:
    """Upsert each batch's per-minute counts into a ``health_table``.

    The topics are unioned rather than joined, so an idle topic never blocks the other.
    """
    minute = floor_time("broker_time", MINUTE).alias("window_start")
    members = col("members")
    order_metrics = with_json_members(orders, "msg_value", [("state", TEXT)]).select(
        minute,
        members.isNotNull().cast("bigint").alias("order_count"),
        members.isNull().cast("bigint").alias("unreadable"),
        (TEXT.read(members["state"]) == COMPLETION).cast("bigint").alias("successes"),
    )
    log_metrics = logs.select(
        minute, lit(1).alias("log_count"), is_error().cast("bigint").alias("log_errors")
    )
    return run.start(
        order_metrics.unionByName(log_metrics, allowMissingColumns=True), sink
    )


def health_board(counts: DataFrame) -> DataFrame:
    """Add a success rate to ``health_table`` rows. It is null for minutes with no orders."""
    rate = try_divide("successes", "order_count").alias("success_rate")
    return counts.select(
        "window_start",
        "order_count",
        "unreadable",
        "successes",
        rate,
        "log_count",
        "log_errors",
    )

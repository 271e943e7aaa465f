"""Per-message filters and checks on the log topic. None of them shuffles the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from streamwatch.functions.json_text import TEXT
from streamwatch.functions.text import decode_utf8, like, contains_text
from streamwatch.jobs.topics import is_unread, start_positions
from streamwatch.operators.decoding import with_json_members
from streamwatch.operators.rules import match_rules
from streamwatch.schemas import MESSAGE_POSITION
from streamwatch.sources import Loader
from streamwatch.streaming.memory import caching
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import SnapshotTable


def matching_messages(messages: DataFrame, pattern: str = "%ERROR%") -> DataFrame:
    """Return the decoded key and value of messages whose entire value matches a ``LIKE`` pattern."""
    decoded = messages.select(
        *(decode_utf8(col(name)).alias(name) for name in ("msg_key", "msg_value"))
    )
    return decoded.filter(like(col("msg_value"), pattern))


def start_filter(
    messages: DataFrame, sink: Sink, run: RunConfig, pattern: str = "%ERROR%"
) -> Running:
    """Emit every message that matches the pattern."""
    return run.start(matching_messages(messages, pattern), sink)


def flag_matches(messages: DataFrame, needle: str = "error") -> DataFrame:
    """Return each message's partition, offset and whether it contains ``needle`` (null if no value)."""
    has_error = contains_text(col("msg_value"), needle)
    return messages.select(*MESSAGE_POSITION, has_error.alias("has_error"))


def start_flagging(
    messages: DataFrame, sink: Sink, run: RunConfig, needle: str = "error"
) -> Running:
    """Emit a flag per message indicating whether its value contains ``needle``."""
    return run.start(flag_matches(messages, needle), sink)


def start_resumed_flagging(
    messages: DataFrame,
    commits: DataFrame,
    sink: Sink,
    run: RunConfig,
    new_commits: Sink,
    group: str,
    backlog: DataFrame | None = None,
    needle: str = "error",
) -> Running:
    """Flag only the messages a consumer group has not read, and commit the new offsets.

    A partition with no committed offset starts at the end of ``backlog``, the messages stored so
    far. Partitions added later are read from the beginning. Starting offsets are fixed on the
    first run. Commits are written to ``new_commits``, with the schema of ``commits``, only after
    the batch's flags are written, so a crash causes no data loss.

    For file sources, the offsets are applied as a scan filter. For Kafka, read the messages with
    ``stream_from_commits``, which starts at those offsets and needs no ``backlog``.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        next_offsets = batch.groupBy(
            lit(group).alias("consumer_group"), "partition_id"
        ).agg(
            (F.max("msg_offset") + 1).alias("next_offset"),
            current_timestamp().alias("committed_at"),
        )
        with caching() as cache:
            sink.write(cache(batch), batch_id)
            new_commits.write(next_offsets, batch_id)

    spark = messages.sparkSession
    start_offsets = SnapshotTable(f"{run.checkpoint}/start-positions")
    if not start_offsets.batches(spark):
        start_offsets.put(start_positions(commits, group, backlog))
    unread = messages.filter(is_unread(start_offsets.read(spark).collect()))
    return run.start_batches(
        flag_matches(unread, needle), process_batch, sink, new_commits
    )


def member_values(
    messages: DataFrame, member: str = "name", part: str = "msg_value"
) -> DataFrame:
    """Extract a top-level member as a string from each message whose ``part`` is a JSON object.

    ``part`` is ``msg_value`` or ``msg_key``. The result includes the topic, partition and offset.
    """
    candidates = messages.filter(contains_text(col(part), "{"))
    return (
        with_json_members(candidates, part, [(member, TEXT)])
        .filter("members IS NOT NULL")
        .select(
            "topic", *MESSAGE_POSITION, TEXT.read(col("members")[member]).alias(member)
        )
    )


def start_member_extraction(
    messages: DataFrame,
    sink: Sink,
    run: RunConfig,
    member: str = "name",
    part: str = "msg_value",
) -> Running:
    """Emit one member of every JSON message, skipping messages that are not JSON objects."""
    return run.start(member_values(messages, member, part), sink)


def start_rule_alerts(
    messages: DataFrame, load_rules: Loader, sink: Sink, run: RunConfig
) -> Running:
    """Emit one alert per message and matching rule. Rules are reloaded for each batch."""
    decoded = messages.select(
        *MESSAGE_POSITION, "broker_time", decode_utf8(col("msg_value")).alias("text")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = match_rules(batch, "text", load_rules(batch.sparkSession))
        sink.write(alerts.select(*MESSAGE_POSITION, "rule_id", "broker_time"), batch_id)

    return run.start_batches(decoded, process_batch, sink)

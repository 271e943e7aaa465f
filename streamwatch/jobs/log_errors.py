"""Error log analysis: rates, bursts, throttled alerts, signatures and order correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    session_window,
    struct,
    substring_index,
    when,
)

from streamwatch.functions.text import decode_utf8, contains_text
from streamwatch.functions.times import MINUTE, floor_time
from streamwatch.jobs.order_intake import parse_order_fields
from streamwatch.jobs.order_pairs import PAIRING_TIMEOUT_SECONDS
from streamwatch.operators.decoding import evaluate_once
from streamwatch.operators.follow_ups import FollowUpJoin
from streamwatch.operators.joins import join_null_safe
from streamwatch.operators.throttle import throttle
from streamwatch.operators.windows import window_aggregate
from streamwatch.schemas import MESSAGE_POSITION, REQUEST
from streamwatch.streaming.marks import start_ordered_stream, start_pair_join
from streamwatch.streaming.memory import BatchResult, BatchContext
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

_ORDER_ID_PATTERN = "order=([A-Za-z0-9]+)"


def is_error() -> Column:
    """Return whether a log message's value contains ``ERROR``."""
    return contains_text(col("msg_value"), "ERROR")


def _source_column() -> Column:
    return decode_utf8(col("msg_key")).alias("source")


def error_rates(messages: DataFrame) -> DataFrame:
    """Compute the error rate per source in one-minute windows."""
    counts = window_aggregate(
        messages.withColumn("source", _source_column()),
        "broker_time",
        MINUTE,
        ["source"],
        count("*").alias("messages"),
        count_if(is_error()).alias("errors"),
    )
    return counts.withColumn("error_rate", col("errors") / col("messages"))


def start_error_rates(messages: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Emit the error rate per source as each one-minute window closes."""
    return run.start(error_rates(run.watermark(messages, "broker_time")), sink)


def error_bursts(messages: DataFrame, gap: int = MINUTE) -> DataFrame:
    """Sessionize each source's errors, with at most ``gap`` seconds between consecutive errors."""
    # Keep the filter above the watermark in the plan, so non-error traffic also closes sessions.
    errors = evaluate_once(messages, {"is_error": is_error()}).filter("is_error")
    return (
        errors.groupBy(
            _source_column(), session_window("broker_time", f"{gap} seconds")
        )
        .agg(
            F.min("broker_time").alias("burst_start"),
            F.max("broker_time").alias("burst_end"),
            count("*").alias("errors"),
        )
        .drop("session_window")
    )


def start_bursts(
    messages: DataFrame, sink: Sink, run: RunConfig, gap: int = MINUTE
) -> Running:
    """Emit each error burst when its session window closes."""
    return run.start(error_bursts(run.watermark(messages, "broker_time"), gap), sink)


def _latest_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("source", "alert_time").agg(F.max("errors").alias("errors"))


def alert_outbox(path: str) -> UpsertTable:
    """Return an upsert table with one row per throttled alert and its latest error count."""
    return UpsertTable(path, _latest_counts)


def start_throttled_alerts(
    messages: DataFrame, sink: Sink, run: RunConfig, pause: int = 5 * MINUTE
) -> Running:
    """Alert on a source's first error, then hold its errors back for ``pause`` seconds.

    An error waits out the lateness allowance, by the clock of all messages, in case an earlier one
    is still on its way. An alert is delivered again, with a higher count, when a later batch adds
    errors to its pause. An error that turns up behind its source's latest alert is set aside.
    """

    def process_batch(context: BatchContext, _watermark: Column) -> BatchResult:
        errors = context.batch.filter("errors > 0")
        late_errors = None
        if context.remembered is not None:
            cooldowns = context.remembered.select(
                "source", col("alert_time").alias("paused_at")
            )
            joined = join_null_safe(errors, cooldowns, ["source"], "left")
            is_late = (col("alert_time") < col("paused_at")).eqNullSafe(True)
            errors, late_errors = (
                joined.filter(condition).drop("paused_at")
                for condition in (~is_late, is_late)
            )
        alerts = context.cache(
            throttle(
                context.with_remembered(errors), "source", "alert_time", "errors", pause
            )
        )
        latest = F.max(struct("alert_time", "errors")).alias("latest")
        return BatchResult(
            (
                alerts
                if context.remembered is None
                else alerts.subtract(context.remembered)
            ),
            alerts.groupBy("source").agg(latest).select("source", "latest.*"),
            late_errors,
        )

    events = messages.select(
        when(is_error(), _source_column()).alias("source"),
        col("broker_time").alias("alert_time"),
        is_error().cast("bigint").alias("errors"),
    )
    return start_ordered_stream(events, "alert_time", process_batch, sink, run)


def signatures(messages: DataFrame) -> DataFrame:
    """Aggregate errors by signature: their first line with each number replaced by ``#``."""
    first_line = substring_index(decode_utf8(col("msg_value")), "\n", 1)
    return (
        messages.filter(is_error())
        .groupBy(regexp_replace(first_line, "[0-9]+", "#").alias("signature"))
        .agg(
            count("*").alias("messages"),
            count_distinct("msg_key").alias("sources"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def _extract_order_references(
    messages: DataFrame, order_id: Column, *fields: str
) -> DataFrame:
    """Select the ``id``, timestamp, partition and offset of messages that reference an order.

    Other messages keep only their timestamp, truncated to the second.
    """
    has_order_id = col("id").isNotNull()
    event_time = when(has_order_id, col("broker_time")).otherwise(
        floor_time("broker_time", 1)
    )
    return evaluate_once(messages, {"id": order_id}).select(
        "id",
        event_time.alias("broker_time"),
        *(
            when(has_order_id, col(name)).alias(name)
            for name in (*MESSAGE_POSITION, *fields)
        ),
    )


def start_order_matching(
    logs: DataFrame,
    orders: DataFrame,
    sink: Sink,
    run: RunConfig,
    within: int = PAIRING_TIMEOUT_SECONDS,
) -> Running:
    """Join errors to requests with the same order ID from the preceding ``within`` seconds.

    All messages advance the watermark, so state is evicted even when there are no errors.
    """
    party_columns = ("merchant_id", "bank_no")
    decoded = parse_order_fields(
        orders, ["state", "id", *party_columns], [*MESSAGE_POSITION, "broker_time"]
    )
    requests = _extract_order_references(
        decoded, when(col("state") == REQUEST, col("id")), *party_columns
    )
    logged_order_id = regexp_extract(
        col("msg_value").cast("string"), _ORDER_ID_PATTERN, 1
    )
    errors = _extract_order_references(
        logs, when(is_error(), nullif(logged_order_id, lit("")))
    )
    events = requests.withColumn("is_log", lit(False)).unionByName(
        errors.withColumn("is_log", lit(True)), allowMissingColumns=True
    )
    columns = [
        col("answer.partition_id").alias("log_partition"),
        col("answer.msg_offset").alias("log_offset"),
        col("question.partition_id").alias("order_partition"),
        col("question.msg_offset").alias("order_offset"),
        *(col(f"question.{name}") for name in ("id", *party_columns)),
        col("answer.broker_time").alias("logged_at"),
    ]
    join_spec = FollowUpJoin("id", "broker_time", col("is_log"), within)
    return start_pair_join(events, join_spec, columns, sink, run)

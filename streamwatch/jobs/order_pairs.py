"""Streaming jobs that match order requests to their completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from streamwatch.functions.times import MINUTE, floor_time, seconds_between, add_seconds
from streamwatch.operators.copies import COPIES_COLUMN, fold_copies, explode_copies
from streamwatch.operators.follow_ups import FollowUpJoin
from streamwatch.operators.windows import window_aggregate
from streamwatch.schemas import COMPLETION, REQUEST
from streamwatch.streaming.marks import (
    compute_watermark,
    is_at_or_after,
    get_slower_stream_time,
    start_pair_join,
)
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink

PAIRING_TIMEOUT_SECONDS = 120
"""Maximum seconds between a request and a matching completion."""


def completions_within(timeout_seconds: int) -> FollowUpJoin:
    """Build the join that matches requests to completions by id within ``timeout_seconds``."""
    return FollowUpJoin("id", "trade_time", col("state") == COMPLETION, timeout_seconds)


def requests_and_completions(orders: DataFrame, *request_fields: str) -> DataFrame:
    """Select joinable requests and completions, populating ``request_fields`` on requests only."""
    is_request = col("state") == REQUEST
    events = orders.filter(col("state").isin(REQUEST, COMPLETION))
    return events.dropna(subset=["id", "trade_time"]).select(
        "id",
        "state",
        "trade_time",
        *(when(is_request, col(field)).alias(field) for field in request_fields),
    )


def start_pairing(
    orders: DataFrame, sink: Sink, run: RunConfig, within: int = PAIRING_TIMEOUT_SECONDS
) -> Running:
    """Emit each request-completion pair as soon as both events have arrived.

    Spark's stream-stream join would compare every request with every completion of the same id.
    Here the cost of a batch is proportional to its input events and output pairs.
    """
    event_times = col("question.trade_time"), col("answer.trade_time")
    columns = [
        *(col(f"question.{name}") for name in ("id", "merchant_id", "bank_no")),
        event_times[0].alias("request_time"),
        event_times[1].alias("completion_time"),
        seconds_between(*event_times).alias("wait_seconds"),
    ]
    events = requests_and_completions(orders, "merchant_id", "bank_no")
    return start_pair_join(events, completions_within(within), columns, sink, run)


def _joint_watermark(events: DataFrame | None, lateness: int) -> Column:
    """Return the minimum of the request and completion watermarks; null until both have data."""
    return compute_watermark(
        events,
        get_slower_stream_time(completions_within(PAIRING_TIMEOUT_SECONDS)),
        lateness,
    )


def start_timeouts(
    orders: DataFrame, sink: Sink, run: RunConfig, within: int = PAIRING_TIMEOUT_SECONDS
) -> Running:
    """Alert on each request whose deadline has passed on both streams without a completion.

    A stream-stream outer join would produce every matched pair only to discard it. Here each batch
    is processed in one pass, and only events that can still affect the result are kept in state. A
    request that arrives after the watermark has passed its deadline can no longer be evaluated and
    is routed to the late output.
    """
    fields = ("merchant_id", "bank_no", "money")

    def process_batch(ctx: BatchContext) -> BatchResult:
        prev_cutoff = add_seconds(
            _joint_watermark(ctx.remembered, run.lateness), -within
        )
        new_events = ctx.batch.filter(
            is_at_or_after("trade_time", prev_cutoff)
        ).withColumn(COPIES_COLUMN, lit(1))
        events = ctx.cache(fold_copies(ctx.with_remembered(new_events)))
        cutoff = add_seconds(_joint_watermark(events, run.lateness), -within)
        timeouts = (
            completions_within(within)
            .first_answers(events)
            .filter(col("answered_at").isNull() & (col("trade_time") < cutoff))
            .select(
                "id",
                *fields,
                col("trade_time").alias("request_time"),
                add_seconds("trade_time", within).alias("deadline"),
                COPIES_COLUMN,
            )
        )
        late_events = (
            None
            if ctx.remembered is None
            else ctx.batch.filter(col("trade_time") < prev_cutoff)
        )
        return BatchResult(
            explode_copies(timeouts),
            events.filter(is_at_or_after("trade_time", cutoff)),
            late_events,
        )

    return start_stateful_stream(
        requests_and_completions(orders, *fields), process_batch, sink, run
    )


def pair_counts(events: DataFrame, within: int = PAIRING_TIMEOUT_SECONDS) -> DataFrame:
    """Aggregate pair counts and latencies by completion minute and the request's bank.

    ``events`` must be requests and completions with duplicates collapsed by ``fold_copies``.
    """
    return window_aggregate(
        completions_within(within).pair_totals(events, "bank_no"),
        "trade_time",
        MINUTE,
        ["bank_no"],
        F.sum("pairs").alias("pairs"),
        (F.sum("total_wait") / F.sum("pairs")).alias("mean_wait_seconds"),
        F.max("max_wait").alias("max_wait_seconds"),
    )


def start_pair_counts(
    orders: DataFrame, sink: Sink, run: RunConfig, within: int = PAIRING_TIMEOUT_SECONDS
) -> Running:
    """Emit one final row of pair counts per minute and bank once both watermarks pass the window.

    Pairs are counted without being materialized, so the cost of a hot id is proportional to its
    event count. Events for windows that were already emitted are routed to the late output.
    """

    def first_open_window(events: DataFrame | None) -> Column:
        return floor_time(_joint_watermark(events, run.lateness), MINUTE)

    def count_pairs_since(start: Column, events: DataFrame) -> DataFrame:
        return pair_counts(events, within).filter(is_at_or_after("window_start", start))

    def process_batch(ctx: BatchContext) -> BatchResult:
        new_events = ctx.batch.withColumn(COPIES_COLUMN, lit(1))
        events = ctx.cache(fold_copies(ctx.with_remembered(new_events)))
        prev_cutoff = first_open_window(ctx.remembered)
        cutoff = first_open_window(events)
        return BatchResult(
            count_pairs_since(prev_cutoff, events).filter(col("window_start") < cutoff),
            events.filter(is_at_or_after("trade_time", add_seconds(cutoff, -within))),
            (
                None
                if ctx.remembered is None
                else ctx.batch.filter(col("trade_time") < prev_cutoff)
            ),
        )

    def flush(ctx: BatchContext) -> DataFrame:
        return count_pairs_since(first_open_window(ctx.remembered), ctx.remembered)

    return start_stateful_stream(
        requests_and_completions(orders, "bank_no"), process_batch, sink, run, flush
    )

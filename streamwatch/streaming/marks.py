"""Watermark handling for out-of-order events: ordering, window finalization and stream joins.

The *watermark* is the maximum event time seen minus the allowed lateness. Data before it is
considered complete, so rows that are out of order by no more than the allowed lateness give the
same result regardless of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from streamwatch.functions.times import add_seconds
from streamwatch.operators.copies import COPIES_COLUMN, fold_copies, explode_copies
from streamwatch.operators.follow_ups import FollowUpJoin
from streamwatch.operators.windows import collect_time_literal
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink


def compute_watermark(df: DataFrame | None, max_time: Column, lateness: int) -> Column:
    """Return the ``max_time`` aggregate minus ``lateness``, or null if there is no event time yet.

    The latest row is never behind the watermark. A job that keeps all rows at or after the
    watermark in state can therefore recover the previous batch's watermark from its state alone.
    """
    event_time = (
        lit(None).cast("timestamp")
        if df is None
        else collect_time_literal(df, max_time)
    )
    return add_seconds(event_time, -lateness)


def get_slower_stream_time(join: FollowUpJoin) -> Column:
    """Return an aggregate for the latest event time that both sides of the join have reached."""
    maxima = [
        F.max(when(join.is_answer == side, col(join.time))) for side in (False, True)
    ]
    return when(maxima[0].isNotNull() & maxima[1].isNotNull(), least(*maxima))


def is_at_or_after(time_col: str, cutoff: Column) -> Column:
    """Return whether ``time_col`` is at or after ``cutoff``; always true for a null cutoff."""
    return cutoff.isNull() | (col(time_col) >= cutoff)


def start_ordered_stream(
    stream: DataFrame,
    time_col: str,
    process_batch: Callable[[BatchContext, Column], BatchResult],
    sink: Sink,
    config: RunConfig,
) -> Running:
    """Like ``start_stateful_stream``, but buffer each row until the watermark has passed it.

    ``process_batch`` also receives the watermark. The buffer is flushed at the end of the input,
    and nothing is buffered when the allowed lateness is zero.
    """

    def process_ready(
        ctx: BatchContext, flush_all: bool = config.lateness == 0
    ) -> BatchResult:
        df, inner_state = ctx.batch, None
        if ctx.remembered is not None:
            df = df.unionByName(
                ctx.remembered.filter("held IS NOT NULL").select("held.*")
            )
            inner_state = ctx.remembered.filter("own IS NOT NULL").select("own.*")
        df = ctx.cache(df)
        watermark = compute_watermark(df, F.max(time_col), config.lateness)
        is_ready = lit(flush_all) | (col(time_col) < watermark)
        result = process_batch(
            replace(ctx, batch=df.filter(is_ready), remembered=inner_state), watermark
        )
        buffered_df = df.filter(~is_ready).select(struct("*").alias("held"))
        inner_state = result.memory.select(struct("*").alias("own"))
        return result._replace(
            memory=buffered_df.unionByName(inner_state, allowMissingColumns=True)
        )

    return start_stateful_stream(
        stream, process_ready, sink, config, lambda ctx: process_ready(ctx, True).output
    )


def close_windows(ctx: BatchContext, counts: DataFrame, lateness: int) -> BatchResult:
    """Merge a batch's window counts into the state and return the closed, open and late counts.

    ``counts`` has ``window_end``, ``cnt`` and ``newest``, the maximum event time counted. All
    columns except ``cnt`` and ``newest`` form the grouping key.
    """
    keys = [name for name in counts.columns if name not in ("cnt", "newest")]
    window_end = col("window_end")
    is_late = (
        window_end <= compute_watermark(ctx.remembered, F.max("newest"), lateness)
    ).eqNullSafe(True)
    totals = ctx.cache(
        ctx.with_remembered(counts.filter(~is_late))
        .groupBy(*keys)
        .agg(F.sum("cnt").alias("cnt"), F.max("newest").alias("newest"))
    )
    is_closed = window_end <= compute_watermark(totals, F.max("newest"), lateness)
    late_df = None if ctx.remembered is None else counts.filter(is_late)
    return BatchResult(totals.filter(is_closed), totals.filter(~is_closed), late_df)


def start_pair_join(
    events: DataFrame,
    join: FollowUpJoin,
    columns: list[Column],
    sink: Sink,
    config: RunConfig,
) -> Running:
    """Emit ``columns`` for each ``question`` and ``answer`` pair as soon as both have arrived.

    The watermark follows the slower side. Events behind it go to the late rows table, since their
    matches may have been evicted from state. An event with a null join key never matches and only
    advances the watermark.
    """

    def process_batch(ctx: BatchContext) -> BatchResult:
        has_key = col(join.key).isNotNull()
        is_on_time = is_at_or_after(
            join.time,
            compute_watermark(
                ctx.remembered, get_slower_stream_time(join), config.lateness
            ),
        )
        batch_df = ctx.cache(fold_copies(ctx.batch))
        combined_df = ctx.with_remembered(
            batch_df.filter(is_on_time).withColumn("is_new", lit(True))
        )
        is_new = None if ctx.remembered is None else col("is_new").isNotNull()
        pairs = join.pairs(combined_df.filter(has_key), is_new)
        retention_cutoff = add_seconds(
            compute_watermark(
                combined_df, get_slower_stream_time(join), config.lateness
            ),
            -join.within,
        )
        return BatchResult(
            explode_copies(pairs.select(*columns, COPIES_COLUMN)),
            fold_copies(
                combined_df.filter(is_at_or_after(join.time, retention_cutoff)).drop(
                    "is_new"
                )
            ),
            (
                None
                if ctx.remembered is None
                else explode_copies(batch_df.filter(has_key & ~is_on_time))
            ),
        )

    return start_stateful_stream(events, process_batch, sink, config)

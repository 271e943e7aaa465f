"""Time-range joins between requests and responses that avoid a per-key cross join.

The operators partition events by key and short time bucket, then sort and scan each partition once.
Cost scales with input and output size rather than quadratically with the events per key, and a hot
key is spread across its time buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from streamwatch.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    add_seconds,
    window_index,
)
from streamwatch.operators.copies import COPIES_COLUMN

_SPANS_PER_TIME_BUCKET = 5
_RESPONSES_PER_BLOCK = 64


@dataclass(frozen=True)
class FollowUpJoin:
    """Match each request to responses with the same key that occur 0 to ``within`` seconds later.

    The input holds both event types, with ``is_answer`` true for responses. Key and time must not
    be null, and duplicate events should already be collapsed into a ``copies`` count.
    """

    key: str
    time: str
    is_answer: Column
    within: int

    def first_answers(self, events: DataFrame) -> DataFrame:
        """Return each request with its first response time in ``answered_at``, or null if none."""
        reverse_window = (
            Window.partitionBy(self.key, "_slot")
            .orderBy(desc(self.time), self.is_answer.desc())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        is_in_range = col("_next") <= add_seconds(self.time, self.within)
        return (
            self._in_slots_of_questions(events)
            .withColumn(
                "_next",
                F.min(when(self.is_answer, col(self.time))).over(reverse_window),
            )
            .filter(~self.is_answer)
            .select(
                *events.columns, when(is_in_range, col("_next")).alias("answered_at")
            )
        )

    def pairs(self, events: DataFrame, is_new: Column | None = None) -> DataFrame:
        """Return matched pairs as ``question`` and ``answer`` structs with a ``copies`` count.

        If ``is_new`` is given, pairs of two old events are never generated.

        Responses are numbered in time order. Two running counts give each request the index range
        of its responses, so it only joins the index blocks that overlap that range.
        """
        if is_new is None:
            in_new_partition = lit(True)
        else:
            request_partitions = when(is_new, lit([True, False])).otherwise(lit([True]))
            in_new_partition = explode(
                when(self.is_answer, array(is_new)).otherwise(request_partitions)
            )
        partition_cols = [self.key, "_slot", "_new_answers"]
        window = Window.partitionBy(*partition_cols).orderBy("_tick")
        response_count = count_if(self.is_answer)
        frame_start = Window.unboundedPreceding
        indexed = (
            self._in_slots_of_questions(events)
            .withColumns(
                {"_new_answers": in_new_partition, "_tick": unix_micros(self.time)}
            )
            .select(
                *partition_cols,
                struct(*events.columns).alias("_event"),
                self.is_answer.alias("_is_answer"),
                response_count.over(window.rowsBetween(frame_start, 0)).alias(
                    "_number"
                ),
                response_count.over(window.rangeBetween(frame_start, -1)).alias(
                    "_after"
                ),
                response_count.over(
                    window.rangeBetween(frame_start, self.within * MICROS_PER_SECOND)
                ).alias("_last"),
            )
        )
        response_idx = col("_number")
        first_idx = col("_after") + 1
        last_idx = col("_last")
        block, first_block, last_block = (
            floor_div(idx, _RESPONSES_PER_BLOCK)
            for idx in (response_idx, first_idx, last_idx)
        )
        requests = indexed.filter(~col("_is_answer") & (first_idx <= last_idx)).select(
            *partition_cols,
            col("_event").alias("question"),
            "_after",
            "_last",
            explode(sequence(first_block, last_block)).alias("_block"),
        )
        responses = indexed.filter("_is_answer").select(
            *partition_cols,
            col("_event").alias("answer"),
            response_idx,
            block.alias("_block"),
        )
        pair_count = col("question")[COPIES_COLUMN] * col("answer")[COPIES_COLUMN]
        return (
            requests.join(responses, [*partition_cols, "_block"])
            .filter(response_idx.between(first_idx, last_idx))
            .select("question", "answer", pair_count.alias(COPIES_COLUMN))
        )

    def pair_totals(self, events: DataFrame, group: str) -> DataFrame:
        """Return ``pairs``, ``total_wait`` and ``max_wait`` per response and request ``group``.

        Events need a ``copies`` column. Wait times are in seconds. ``group`` must have low
        cardinality, since a response is replicated for each group in its key and time bucket.

        This is a sweep line in reverse time order: a request's interval opens ``within`` seconds
        after its timestamp and closes at its timestamp. Running sums over these endpoints give the
        count and total age of open requests at each response; the last one opened is the oldest.
        """
        reverse_window = (
            Window.partitionBy(self.key, "_slot", group)
            .orderBy(desc("_at"), desc("_change"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sweep_time, delta, request_time, open_count = map(
            col, ("_at", "_change", "_asked", "_open")
        )
        wait_micros = open_count.cast("double") * sweep_time - col("_asked_sum")
        return (
            self._moments(events, group)
            .withColumns(
                {
                    "_open": F.sum(delta).over(reverse_window),
                    "_asked_sum": F.sum(delta.cast("double") * request_time).over(
                        reverse_window
                    ),
                    "_oldest": F.min(when(delta > 0, request_time)).over(
                        reverse_window
                    ),
                }
            )
            .filter((delta == 0) & (open_count > 0))
            .select(
                self.time,
                group,
                (open_count * col(COPIES_COLUMN)).alias("pairs"),
                (wait_micros * col(COPIES_COLUMN) / MICROS_PER_SECOND).alias(
                    "total_wait"
                ),
                ((sweep_time - col("_oldest")) / MICROS_PER_SECOND).alias("max_wait"),
            )
        )

    @property
    def _width(self) -> int:
        return max(_SPANS_PER_TIME_BUCKET * self.within, 1)

    def _in_slots_of_questions(self, events: DataFrame) -> DataFrame:
        """Add time bucket ``_slot``, replicating responses to buckets that may hold a match."""
        event_bucket = window_index(self.time, self._width)
        first_bucket = window_index(add_seconds(self.time, -self.within), self._width)
        buckets = sequence(
            when(self.is_answer, first_bucket).otherwise(event_bucket), event_bucket
        )
        return events.withColumn("_slot", explode(buckets))

    def _moments(self, events: DataFrame, group: str) -> DataFrame:
        """Expand events into sweep-line points.

        A request yields two endpoints per bucket its interval overlaps, and a response yields one
        row per candidate group. Times are microseconds since the bucket start, which keeps them
        small enough to sum exactly.
        """
        event_bucket = window_index(self.time, self._width)
        last_bucket = window_index(add_seconds(self.time, self.within), self._width)
        buckets = sequence(
            event_bucket, when(self.is_answer, event_bucket).otherwise(last_bucket)
        )
        request_groups = collect_set(when(~self.is_answer, struct(group)))
        offset = unix_micros(self.time) - col("_slot") * (
            self._width * MICROS_PER_SECOND
        )
        candidate_groups = when(self.is_answer, col("_groups")).otherwise(
            array(struct(group))
        )
        signs = when(self.is_answer, lit([0])).otherwise(lit([1, -1]))
        sign = col("_sign")
        passthrough_cols = (self.key, "_slot", self.time, COPIES_COLUMN)
        return (
            events.withColumn("_slot", explode(buckets))
            .withColumn(
                "_groups", request_groups.over(Window.partitionBy(self.key, "_slot"))
            )
            .withColumn("_sign", explode(signs))
            .select(
                *passthrough_cols,
                inline(candidate_groups),
                offset.alias("_asked"),
                when(sign > 0, offset + self.within * MICROS_PER_SECOND)
                .otherwise(offset)
                .alias("_at"),
                (sign * col(COPIES_COLUMN)).alias("_change"),
            )
        )

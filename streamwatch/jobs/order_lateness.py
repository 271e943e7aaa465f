"""Late order handling: lateness threshold profiling, late event routing and count repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streamwatch.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    seconds_between,
    add_seconds,
    window_index,
)
from streamwatch.operators.sequences import SequenceSpec, with_earlier_max
from streamwatch.operators.windows import window_aggregate
from streamwatch.streaming.marks import compute_watermark
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import ALLOWED_LATENESS_SECONDS, RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

LATENESS_THRESHOLDS = (0, 30, 60, 300, 1800, 3600)

_GROUP_KEYS = ("window_start", "bank_no", "term_type", "state")


def _minute_end() -> Column:
    return add_seconds(floor_time("trade_time", MINUTE), MINUTE)


def allowance_profile(
    orders: DataFrame, allowances: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the events that each candidate lateness threshold would drop, per terminal type.

    An event is dropped if its one-minute window ended at least the threshold before ``front``, the
    maximum trade time among strictly earlier arrivals. This running maximum covers all events, but
    is partitioned by arrival minute so that no task sorts more than one minute of data.
    """
    arrivals = (
        orders.filter("trade_time IS NOT NULL")
        .groupBy(
            unix_micros("arrival_time").alias("arrived"),
            "term_type",
            _minute_end().alias("ends"),
        )
        .agg(count("*").alias("events"), F.max("trade_time").alias("newest"))
    )
    by_arrival = SequenceSpec(
        [], ["arrived"], [window_index(timestamp_micros("arrived"), MINUTE)]
    )

    def dropped_count_struct(threshold: int) -> Column:
        is_dropped = col("ends") <= add_seconds("front", -threshold)
        dropped_count = F.sum(when(is_dropped, col("events")).otherwise(0))
        return struct(
            lit(threshold).alias("allowance_seconds"), dropped_count.alias("lost")
        )

    return (
        with_earlier_max(arrivals, by_arrival, "front", col("newest"))
        .groupBy("term_type")
        .agg(
            F.sum("events").alias("events"),
            array(*map(dropped_count_struct, allowances)).alias("losses"),
        )
        .select("term_type", "events", inline("losses"))
        .select("term_type", "allowance_seconds", "events", "lost")
        .withColumn("lost_share", col("lost") / col("events"))
    )


def clock_skew(
    orders: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS, stale_after: int = DAY
) -> DataFrame:
    """Report the frequency and size of clock skew for each affected merchant and terminal type.

    An event timestamped more than ``lateness`` seconds after its arrival is ``ahead``: it advances
    the watermark into the future, so all other events are dropped until wall-clock time catches up.
    An event more than ``stale_after`` seconds old on arrival is ``stale`` and is itself dropped.
    """
    skew_seconds = seconds_between("arrival_time", "trade_time")
    return (
        orders.filter("trade_time IS NOT NULL")
        .groupBy("merchant_id", "term_type")
        .agg(
            count("*").alias("events"),
            count_if(skew_seconds > lateness).alias("ahead"),
            count_if(skew_seconds < -stale_after).alias("stale"),
            F.max(skew_seconds).alias("greatest_lead_seconds"),
            F.min(skew_seconds).alias("least_lead_seconds"),
        )
        .filter("ahead > 0 OR stale > 0")
    )


def _merge_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("window_start", "window_end", "bank_no").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("dropped").alias("dropped"),
        F.max("mark").alias("mark"),
    )


def tally_table(path: str) -> UpsertTable:
    """Return the upsert table of accepted and dropped order counts per minute and bank."""
    return UpsertTable(path, _merge_tallies)


def start_late_drop(
    orders: DataFrame, sink: Sink, run: RunConfig, dropped: Sink, period: int = DAY
) -> Running:
    """Count orders per minute and bank into a ``tally_table``, routing late orders to ``dropped``.

    Orders are bucketed by ``period`` of arrival time (the ``delivery`` column). An order is dropped
    if its window had closed by the end of the previous bucket. Spark's watermark does the same per
    micro-batch, but drops late rows silently, and its batch boundaries depend on the trigger. Here
    late rows are written to ``dropped``, and catching up after an outage gives the same counts as
    running live.

    A bucket is complete once the next one starts or the input ends. Only then does it advance the
    watermark. Its stragglers are checked against the current watermark, so closed counts are final.
    """

    def process_batch(ctx: BatchContext) -> BatchResult:
        counts = ctx.cache(
            window_aggregate(
                ctx.batch,
                "trade_time",
                MINUTE,
                ["delivery", "bank_no"],
                count("*").alias("orders"),
                F.max("trade_time").alias("newest"),
            )
        )
        by_bucket = ctx.with_remembered(counts.select("delivery", "newest")).groupBy(
            "delivery"
        )
        current_watermark = compute_watermark(ctx.remembered, F.max("mark"), lateness=0)
        # An unpartitioned window is safe here: there is only one row per arrival bucket.
        preceding = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermark = greatest(
            add_seconds(F.max("newest").over(preceding), -run.lateness),
            current_watermark,
        )
        buckets = by_bucket.agg(F.max("newest").alias("newest")).withColumn(
            "mark", watermark
        )
        buckets = ctx.store(buckets, "deliveries")
        watermarks = buckets.drop("newest")
        late_orders = ctx.batch.join(watermarks, "delivery").filter(
            _minute_end() <= col("mark")
        )
        dropped.write(late_orders.select(*orders.columns), ctx.batch_id)
        dropped_count = when(col("window_end") <= col("mark"), col("orders")).otherwise(
            0
        )
        batch_counts = counts.join(watermarks, "delivery").withColumns(
            {"cnt": col("orders") - dropped_count, "dropped": dropped_count}
        )
        return BatchResult(_merge_tallies(batch_counts), buckets)

    def flush(ctx: BatchContext) -> DataFrame:
        final_watermark = ctx.remembered.agg(
            add_seconds(F.max("newest"), -run.lateness).alias("mark")
        )
        null_window_cols = dict.fromkeys(
            ["window_start", "window_end"], lit(None).cast("timestamp")
        )
        zero_count_cols = {
            "bank_no": lit(None).cast("string"),
            "cnt": lit(0),
            "dropped": lit(0),
        }
        return _merge_tallies(
            final_watermark.withColumns(null_window_cols | zero_count_cols)
        )

    run.claim(orders.sparkSession, dropped)
    valid_orders = orders.filter("trade_time IS NOT NULL")
    bucketed_orders = valid_orders.withColumn(
        "delivery", window_index("arrival_time", period)
    )
    return start_stateful_stream(bucketed_orders, process_batch, sink, run, flush)


def closed_tallies(tallies: DataFrame) -> DataFrame:
    """Return the rows for closed windows, whose accepted count is final."""
    watermark = tallies.select(F.max("mark")).scalar()
    return tallies.filter(col("window_end") <= watermark).drop("mark")


def _max_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(
        *(F.max(name).alias(name) for name in ("on_time", "late"))
    )


def repairable_counts_table(path: str) -> UpsertTable:
    """Return the upsert table of per-minute ``on_time`` and ``late`` counts, which sum to the total.

    Each count is recomputed in full and merged by maximum, so repairs are idempotent.
    """
    return UpsertTable(path, _max_counts)


def _recount(orders: DataFrame, late: bool, lateness: int) -> DataFrame:
    is_late = col("arrival_time") >= add_seconds(_minute_end(), lateness)
    return (
        orders.filter(is_late == late)
        .withColumn("window_start", floor_time("trade_time", MINUTE))
        .groupBy(*_GROUP_KEYS)
        .agg(count_if(~is_late).alias("on_time"), count_if(is_late).alias("late"))
    )


def store_on_time_counts(
    orders: DataFrame, table: UpsertTable, lateness: int = ALLOWED_LATENESS_SECONDS
) -> None:
    """Upsert the on-time counts, as a live monitor would have computed them."""
    table.put(_recount(orders, late=False, lateness=lateness))


def repair_counts(
    orders: DataFrame, table: UpsertTable, lateness: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Merge late orders into the stored counts and return the corrections.

    ``orders`` must contain every event received so far for the minutes it covers. Only groups with
    late orders are written.
    """
    repaired = table.put(_recount(orders, late=True, lateness=lateness))
    return repaired.filter("late > 0").select(
        *_GROUP_KEYS,
        col("on_time").alias("old_cnt"),
        (col("on_time") + col("late")).alias("new_cnt"),
        when(col("on_time") == 0, "insert").otherwise("update").alias("change_kind"),
    )

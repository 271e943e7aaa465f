"""Monitor merchants against a changing watchlist and detect periods of inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, unix_micros, when

from streamwatch.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    add_seconds,
    window_index,
)
from streamwatch.jobs.merchant_table import listing_changes, filter_by_watched_merchants
from streamwatch.jobs.order_intake import parse_timestamped_orders
from streamwatch.schemas import TABLE_SCHEMAS
from streamwatch.sources import Loader
from streamwatch.streaming.marks import start_ordered_stream
from streamwatch.streaming.memory import BatchResult, BatchContext
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

_GROUP_KEYS = ("window_start", "merchant_id", "term_type", "state")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(F.sum("cnt").alias("cnt"))


def live_counts_table(path: str) -> UpsertTable:
    """Return a table of watched merchants' running counts per minute, terminal type and state."""
    return UpsertTable(path, _sum_counts)


def count_orders_per_listing(
    orders: DataFrame, merchants: DataFrame, edits: DataFrame, period: int = HOUR
) -> DataFrame:
    """Count each order once per watched listing, as of the end of its ``period`` of broker time.

    Orders are pre-aggregated and unioned with the listing changes, and a running sum gives the
    number of active listings. The size of each merchant's window partition is therefore bounded by
    the number of minutes in the batch, not by its order volume.
    """
    period_tick = unix_micros(floor_time("broker_time", period)).alias("tick")
    counts = (
        orders.withColumn("window_start", floor_time("trade_time", MINUTE))
        .groupBy(period_tick, *_GROUP_KEYS)
        .count()
    )
    changes = listing_changes(merchants, edits, floor_time("edited_at", period))
    listing_count = F.sum("change").over(
        Window.partitionBy("merchant_id").orderBy("tick")
    )
    return (
        counts.unionByName(changes, allowMissingColumns=True)
        .select(*_GROUP_KEYS, (col("count") * listing_count).alias("cnt"))
        .filter("cnt > 0")
        .transform(_sum_counts)
    )


def start_live_monitor(
    messages: DataFrame,
    load_merchants: Loader,
    sink: Sink,
    run: RunConfig,
    load_edits: Loader | None = None,
    period: int = HOUR,
) -> Running:
    """Upsert watched merchants' order counts into a ``live_counts_table`` as the watchlist changes.

    Each batch reloads the current watchlist from its source (a database table, files or a shared
    snapshot). If ``load_edits`` provides a change log, a batch that spans several periods, for
    example after an outage, is counted as if each period were a separate batch. Late orders are
    never dropped.
    """

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        spark = orders.sparkSession
        edits = load_edits(spark) if load_edits else _empty_edits(spark)
        sink.write(
            count_orders_per_listing(orders, load_merchants(spark), edits, period),
            batch_id,
        )

    fields = ["merchant_id", "term_type", "state"]
    return run.start_batches(
        parse_timestamped_orders(messages, fields, keep=["broker_time"]),
        process_batch,
        sink,
    )


def _empty_edits(spark: SparkSession) -> DataFrame:
    # limit(0) lets Catalyst recognize this as an empty relation.
    return spark.createDataFrame([], TABLE_SCHEMAS["merchant_filter_edits"]).limit(0)


def _merge_silences(silences: DataFrame) -> DataFrame:
    return silences.groupBy("merchant_id", "silent_since").agg(
        F.min("resumed_at").alias("resumed_at")
    )


def silence_table(path: str) -> UpsertTable:
    """Return a table of inactivity periods; ``resumed_at`` is set when orders resume."""
    return UpsertTable(path, _merge_silences)


def start_silence_watch(
    orders: DataFrame,
    load_merchants: Loader,
    sink: Sink,
    run: RunConfig,
    quiet: int = 30 * MINUTE,
) -> Running:
    """Alert on watched merchants that have no orders for more than ``quiet`` seconds.

    An alert with a null ``resumed_at`` is emitted once other merchants' orders advance the
    watermark past the timeout, and is emitted again when the merchant resumes. Orders are buffered
    for the allowed lateness; any still older than their merchant's latest order are marked late.

    A gap longer than ``quiet`` seconds cannot fall within a time bucket of that size, so orders are
    pre-aggregated to the first and last timestamp per merchant and bucket before the shuffle.
    """

    def process_batch(ctx: BatchContext, watermark: Column) -> BatchResult:
        activity_spans = ctx.batch.groupBy(
            "merchant_id", window_index("trade_time", quiet).alias("slot")
        ).agg(
            F.min("trade_time").alias("first"),
            F.max("trade_time").alias("silent_since"),
            lit(None).cast("boolean").alias("raised"),
        )
        last_seen = col("silent_since")
        is_state_row = col("raised").isNotNull()
        merchant_window = Window.partitionBy("merchant_id")
        resume_time = when(col("first") <= col("known"), last_seen).otherwise(
            col("first")
        )
        timeline = ctx.cache(
            ctx.with_remembered(activity_spans)
            .withColumn(
                "known", F.max(when(is_state_row, last_seen)).over(merchant_window)
            )
            .filter(is_state_row | col("known").isNull() | (last_seen > col("known")))
            .withColumn(
                "resumed_at", lead(resume_time).over(merchant_window.orderBy(last_seen))
            )
        )
        resumed_at = col("resumed_at")
        was_alerted = coalesce("raised", lit(False))
        exceeds_timeout = coalesce(resumed_at, watermark) > add_seconds(
            last_seen, quiet
        )
        should_emit = when(was_alerted, resumed_at.isNotNull()).otherwise(
            exceeds_timeout
        )
        merchants = load_merchants(ctx.batch.sparkSession)
        late_orders = None
        if ctx.remembered is not None:
            orders_with_state = ctx.batch.join(ctx.remembered, "merchant_id")
            late_orders = orders_with_state.filter(
                col("trade_time") < last_seen
            ).select(*ctx.batch.columns)
        return BatchResult(
            filter_by_watched_merchants(
                timeline.filter(should_emit).select(
                    "merchant_id", last_seen, resumed_at
                ),
                merchants,
            ),
            timeline.filter(resumed_at.isNull()).select(
                "merchant_id", last_seen, exceeds_timeout.alias("raised")
            ),
            late_orders,
        )

    order_times = orders.filter("trade_time IS NOT NULL").select(
        "merchant_id", "trade_time"
    )
    return start_ordered_stream(order_times, "trade_time", process_batch, sink, run)

"""Order monitors that emit per-minute counts once, when each window closes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from streamwatch.functions.json_text import row_json
from streamwatch.functions.times import HOUR, MINUTE, floor_time, add_seconds
from streamwatch.jobs.merchant_table import filter_watched_listings
from streamwatch.jobs.order_intake import (
    parse_order_fields,
    parse_order_objects,
    parse_timestamped_orders,
)
from streamwatch.operators.windows import window_aggregate, count_by_window
from streamwatch.schemas import MESSAGE_POSITION, ORDER_FIELDS
from streamwatch.sources import Loader
from streamwatch.streaming.marks import close_windows
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import SnapshotTable

ORDER_KEYS = ("bank_no", "agent_id", "merchant_id", "group_id")

_DETAIL_COLUMNS = ("term_type", "state")
_COUNT_COLUMNS = (
    "window_start",
    "window_end",
    "group_by",
    *_DETAIL_COLUMNS,
    "cnt",
    "group_by_type",
)


def minute_counts(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count orders per minute, terminal type and state for each of the given key columns.

    ``group_by_type`` holds the key column's name and ``group_by`` its value, so all keys share one
    schema and, when streaming, a single pass and state store.
    """
    key_structs = [
        struct(col(key).alias("group_by"), lit(key).alias("group_by_type"))
        for key in keys
    ]
    keyed_orders = orders.select("*", inline(array(*key_structs)))
    counts = count_by_window(
        keyed_orders,
        "trade_time",
        MINUTE,
        ["group_by", "group_by_type", *_DETAIL_COLUMNS],
    )
    return counts.select(*_COUNT_COLUMNS)


def count_messages(counts: DataFrame) -> DataFrame:
    """Serialize minute counts to the JSON ``value`` that consumers of the output topic expect."""
    window = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    message = row_json(
        window.alias("window"),
        col("group_by").alias("groupBy"),
        *_DETAIL_COLUMNS,
        col("cnt").alias("count"),
        col("group_by_type").alias("groupByType"),
    )
    return counts.select(message.alias("value"))


def bank_counts(messages: DataFrame, run: RunConfig) -> DataFrame:
    """Return a stream of per-bank order counts for closed one-minute windows."""
    orders = parse_timestamped_orders(messages, ["bank_no", *_DETAIL_COLUMNS])
    return minute_counts(run.watermark(orders, "trade_time"), ["bank_no"])


def start_bank_monitor(messages: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Count all orders per minute, bank, terminal type and state."""
    return run.start(bank_counts(messages, run), sink)


def start_merchant_monitor(
    messages: DataFrame,
    load_merchants: Loader,
    sink: Sink,
    run: RunConfig,
    all_orders_keep_time: bool = False,
    stamp_period: int | None = None,
    encode: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> Running:
    """Count watched merchants' orders per minute, terminal type and state.

    Each batch reloads the watchlist from its source (a database table, files or a shared snapshot),
    so edits take effect without a restart. An order counts once per watched listing of its
    merchant. Orders are aggregated before the join to avoid key skew, and Spark chooses the join
    strategy for each batch.

    By default only watched orders advance the watermark, so clock skew at an unwatched merchant
    cannot close windows early. With ``all_orders_keep_time``, every order advances it, so windows
    close on time even when watched merchants are idle. With ``stamp_period``, ``closed_in`` holds
    the broker time of the batch that closed the window, floored to a period of that many seconds.
    """

    def format_output(counts: DataFrame, received_at: Column) -> DataFrame:
        closed_in_cols = (
            [floor_time(received_at, stamp_period).alias("closed_in")]
            if stamp_period
            else []
        )
        return encode(counts.filter("cnt > 0").select(*_COUNT_COLUMNS, *closed_in_cols))

    def process_batch(ctx: BatchContext) -> BatchResult:
        listings_by_merchant = filter_watched_listings(
            load_merchants(ctx.batch.sparkSession)
        ).groupBy(col("merchant_id").alias("group_by"))
        counts = (
            _batch_counts(ctx.batch, "merchant_id")
            .join(
                listings_by_merchant.count(),
                "group_by",
                "left" if all_orders_keep_time else "inner",
            )
            .withColumn("cnt", col("cnt") * zeroifnull("count"))
            .drop("count")
            .transform(ctx.cache)
        )
        closed_counts, open_counts, late_counts = close_windows(
            ctx, counts.drop("received"), run.lateness
        )
        received_at = counts.select(F.max("received")).scalar()
        late_counts = None if late_counts is None else late_counts.filter("cnt > 0")
        return BatchResult(
            format_output(closed_counts, received_at), open_counts, late_counts
        )

    def flush(ctx: BatchContext) -> DataFrame:
        return format_output(ctx.remembered, lit(None).cast("timestamp"))

    orders = parse_timestamped_orders(
        messages, ["merchant_id", *_DETAIL_COLUMNS], keep=["broker_time"]
    )
    return start_stateful_stream(orders, process_batch, sink, run, flush)


def start_reporting_monitor(
    messages: DataFrame, sink: Sink, run: RunConfig, report: Sink, period: int = HOUR
) -> Running:
    """Count orders like the bank monitor, and write per-batch message metrics to ``report``.

    Each batch produces one row, labeled with the ``period`` in which the broker received it. The
    row holds the number of messages read, ``skipped`` as invalid and ``dropped`` as late, the
    watermark, and the emitted and still-open group and event counts. Spark's built-in metrics
    cannot provide exact values because they are collected after map-side aggregation.
    """

    def process_batch(ctx: BatchContext) -> BatchResult:
        counts = ctx.cache(_batch_counts(ctx.batch, "bank_no"))
        valid_counts = counts.filter("window_end IS NOT NULL").drop("received")
        result = close_windows(ctx, valid_counts, run.lateness)
        report.write(
            _summarize_batch_outcomes(counts, result, period, run.lateness),
            ctx.batch_id,
        )
        return result._replace(output=result.output.select(*_COUNT_COLUMNS))

    run.claim(messages.sparkSession, report)
    orders = parse_order_fields(
        messages, ["trade_time", "bank_no", *_DETAIL_COLUMNS], keep=["broker_time"]
    )
    return start_stateful_stream(
        orders,
        process_batch,
        sink,
        run,
        lambda ctx: ctx.remembered.select(*_COUNT_COLUMNS),
    )


def _batch_counts(orders: DataFrame, key: str) -> DataFrame:
    window_start = floor_time("trade_time", MINUTE)
    return orders.groupBy(
        window_start.alias("window_start"),
        add_seconds(window_start, MINUTE).alias("window_end"),
        col(key).alias("group_by"),
        lit(key).alias("group_by_type"),
        *_DETAIL_COLUMNS,
    ).agg(
        count("*").alias("cnt"),
        F.max("trade_time").alias("newest"),
        F.max("broker_time").alias("received"),
    )


def _summarize_batch_outcomes(
    counts: DataFrame, result: BatchResult, period: int, lateness: int
) -> DataFrame:
    def count_events(condition: Column) -> Column:
        return F.sum(when(condition, col("cnt")).otherwise(0))

    status = col("fate")
    labeled_counts = counts.withColumn("fate", lit("read"))
    for label, df in zip(("emitted", "open", "late"), result):
        if df is not None:
            labeled_counts = labeled_counts.unionByName(
                df.withColumn("fate", lit(label)), True
            )
    return labeled_counts.agg(
        floor_time(F.max("received"), period).alias("batch_start"),
        count_events(status == "read").alias("messages"),
        count_events(col("window_end").isNull()).alias("skipped"),
        count_events(status == "late").alias("dropped"),
        add_seconds(F.max("newest"), -lateness).alias("mark"),
        count_if(status == "emitted").alias("emitted_groups"),
        count_events(status == "emitted").alias("emitted_events"),
        count_if(status == "open").alias("open_groups"),
        count_events(status == "open").alias("open_events"),
    ).filter("messages > 0")


def start_publishing(
    messages: DataFrame, load_merchants: Loader, sink: Sink, run: RunConfig
) -> Running:
    """Publish bank and merchant counts as JSON to a single sink.

    They run as separate queries because each needs its own watermark. The job ends when either
    query stops. ``RunConfig(every=60)`` publishes once a minute and is the default in a job file.
    """

    def start_bank_query(branch_sink: Sink, branch_run: RunConfig) -> Running:
        return branch_run.start(
            count_messages(bank_counts(messages, branch_run)), branch_sink
        )

    start_merchant_query = partial(
        start_merchant_monitor, messages, load_merchants, encode=count_messages
    )
    return run.start_branches(
        {"bank": start_bank_query, "merchant": start_merchant_query}, sink
    )


def start_key_counts(
    orders: DataFrame, sink: Sink, run: RunConfig, keys: Sequence[str] = ORDER_KEYS
) -> Running:
    """Count typed orders per minute for several grouping keys in one query."""
    return run.start(minute_counts(run.watermark(orders, "trade_time"), keys), sink)


def hourly_rollup(orders: DataFrame) -> DataFrame:
    """Roll up minute counts per bank and state to hours, including the earliest peak minute."""
    peak = F.min(struct(-col("cnt"), "window_start"))
    hourly_counts = window_aggregate(
        count_by_window(orders, "trade_time", MINUTE, ["bank_no", "state"]),
        "window_start",
        HOUR,
        ["bank_no", "state"],
        F.sum("cnt").alias("cnt"),
        count("*").alias("active_minutes"),
        F.max("cnt").alias("peak_cnt"),
        peak["window_start"].alias("peak_minute"),
    )
    return hourly_counts.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def start_hourly_rollup(orders: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Emit each hourly rollup when its window closes."""
    return run.start(hourly_rollup(run.watermark(orders, "trade_time")), sink)


def start_enrichment(
    messages: DataFrame, merchants: DataFrame, sink: Sink, run: RunConfig
) -> Running:
    """Join orders to all merchant listings, watched or not, and append one row per match.

    The merchant table is snapshotted at startup to avoid a database scan per batch. Because the
    snapshot's size is known, Spark broadcasts it if it is small and otherwise handles hot
    merchant keys with an adaptive skew join.
    """
    listings = merchants.select(
        col("org_type").cast("string").alias("org_type"),
        col("merchant_id").cast("string").alias("merchant_id"),
        col("id").cast("bigint").alias("filter_id"),
    )
    snapshot = SnapshotTable(f"{run.checkpoint}/listings").put(listings)
    joined = parse_order_objects(messages, keep=MESSAGE_POSITION).join(
        snapshot, "merchant_id"
    )
    return run.start(
        joined.select(*MESSAGE_POSITION, *ORDER_FIELDS, "org_type", "filter_id"), sink
    )

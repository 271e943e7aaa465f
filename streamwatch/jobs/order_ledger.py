"""Order ledger jobs: deduplication, latest status, reconciliation and amount aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    grouping,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
)

from streamwatch.functions.json_text import MONEY_DECIMAL_TYPE
from streamwatch.functions.times import utc_date
from streamwatch.jobs.order_rates import traffic_aggregates
from streamwatch.schemas import COMPLETION, ORDER_FIELDS, REQUEST
from streamwatch.streaming.marks import compute_watermark, is_at_or_after
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

# The size parameter of the KLL sketch; its rank error is about 0.0007 at 99 % confidence.
_QUANTILE_SKETCH_SIZE = 4096


def start_deduplication(orders: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Deduplicate order events that have a trade time, however often or late they are resent.

    Events older than the watermark are evicted from state. A new arrival that old could be a
    duplicate, so it is routed to the late output. Spark's streaming ``dropDuplicates`` follows the
    same rule, but drops late rows silently and shuffles every duplicate of an event to one task;
    here duplicates are partially aggregated before the shuffle.
    """

    def is_within_watermark(df: DataFrame | None) -> Column:
        return is_at_or_after(
            "trade_time", compute_watermark(df, F.max("trade_time"), run.lateness)
        )

    def process_batch(ctx: BatchContext) -> BatchResult:
        is_on_time = is_within_watermark(ctx.remembered)
        deduplicated = ctx.cache(
            ctx.with_remembered(
                ctx.batch.filter(is_on_time).withColumn("arrived", lit(True))
            )
            .groupBy(*ORDER_FIELDS)
            .agg(bool_and(col("arrived").isNotNull()).alias("is_new"))
        )
        return BatchResult(
            deduplicated.filter("is_new").drop("is_new"),
            deduplicated.filter(is_within_watermark(deduplicated)).drop("is_new"),
            None if ctx.remembered is None else ctx.batch.filter(~is_on_time),
        )

    events = orders.filter("trade_time IS NOT NULL").select(*ORDER_FIELDS)
    return start_stateful_stream(events, process_batch, sink, run)


def latest_status(statuses: DataFrame) -> DataFrame:
    """Return the latest status per order, breaking timestamp ties by value, not arrival order."""
    latest = F.max(struct("last_time", "state", "merchant_id", "money")).alias("latest")
    return (
        statuses.groupBy("id")
        .agg(latest, F.min("first_time").alias("first_time"))
        .select("*", "latest.*")
        .select("id", "state", "merchant_id", "money", "first_time", "last_time")
    )


def status_table(path: str) -> UpsertTable:
    """Return the upsert table of each order's latest state and its first and last event times."""
    return UpsertTable(path, latest_status)


def start_status_upserts(orders: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Upsert every event into a ``status_table``, regardless of lateness."""
    trade_time = col("trade_time")
    statuses = orders.dropna(subset=["id", "trade_time"]).select(
        "id",
        "state",
        "merchant_id",
        "money",
        trade_time.alias("first_time"),
        trade_time.alias("last_time"),
    )
    return run.start(statuses, sink)


def reconcile(orders: DataFrame) -> DataFrame:
    """Return orders whose requests and completions mismatch; ``finding`` is the first failed check."""

    def has_mismatch(field: str) -> Column:
        return F.min(field) != F.max(field)

    route_differs = (
        has_mismatch("bank_no") | has_mismatch("agent_id") | has_mismatch("merchant_id")
    )
    finding = (
        when(col("requests") == 0, "no_request")
        .when(col("completions") == 0, "no_completion")
        .when(col("completions") > 1, "many_completions")
        .when(col("money_differs"), "money_differs")
        .when(col("route_differs"), "route_differs")
    )
    return (
        orders.filter(col("id").isNotNull() & col("state").isin(REQUEST, COMPLETION))
        .select(*ORDER_FIELDS)
        .distinct()
        .groupBy("id")
        .agg(
            *traffic_aggregates(),
            has_mismatch("money").alias("money_differs"),
            route_differs.alias("route_differs"),
            F.max("trade_time").alias("last_time"),
        )
        .select("id", "requests", "completions", finding.alias("finding"), "last_time")
        .filter("finding IS NOT NULL")
    )


def turnover(orders: DataFrame) -> DataFrame:
    """Count and sum distinct completions per day by agent, group and merchant, with subtotals.

    The subtotals are rolled up from the merchant totals, so the events are aggregated only once.
    """
    levels = ["agent_id", "group_id", "merchant_id"]
    grain = (
        when(grouping("agent_id") == 1, "day")
        .when(grouping("group_id") == 1, "agent")
        .when(grouping("merchant_id") == 1, "group")
        .otherwise("merchant")
    )
    grouping_sets = [
        ["trade_date", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    return (
        orders.filter((col("state") == COMPLETION) & col("trade_time").isNotNull())
        .select(*ORDER_FIELDS)
        .distinct()
        .groupBy(utc_date("trade_time").alias("trade_date"), *levels)
        .agg(count("*").alias("completions"), F.sum("money").alias("money_sum"))
        .groupingSets(grouping_sets, "trade_date", *levels)
        .agg(
            grain.alias("grain"),
            F.sum("completions").alias("completions"),
            F.sum("money_sum").cast("decimal(28,2)").alias("money_sum"),
        )
        .select("trade_date", "grain", *levels, "completions", "money_sum")
    )


def money_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 request amounts per day, bank and terminal type.

    The sketch stores integer cents, so every estimate is an amount present in the input;
    ``percentile_approx`` would lose precision on large amounts by converting them to double.
    """
    cents = (col("money") * 100).cast("bigint")

    def quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (quantile_cents.cast("decimal(20,0)") / 100).cast(MONEY_DECIMAL_TYPE)

    return (
        orders.filter(col("state") == REQUEST)
        .dropna(subset=["trade_time", "money"])
        .groupBy(utc_date("trade_time").alias("trade_date"), "bank_no", "term_type")
        .agg(
            count("*").alias("requests"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                "p50_money": quantile(0.5),
                "p90_money": quantile(0.9),
                "p99_money": quantile(0.99),
            }
        )
        .drop("sketch")
    )

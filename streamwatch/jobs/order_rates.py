"""Order success rates and the alerts derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from streamwatch.functions.times import MINUTE, window_index
from streamwatch.operators.joins import join_null_safe
from streamwatch.operators.smoothing import compute_decayed_sums
from streamwatch.operators.windows import window_aggregate
from streamwatch.schemas import COMPLETION, REQUEST
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink

NEGLIGIBLE_RATE = 1e-6
DEFAULT_RATE = 0.5


def traffic_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``requests`` and ``completions``."""
    return [
        count_if(col("state") == REQUEST).alias("requests"),
        count_if(col("state") == COMPLETION).alias("completions"),
    ]


def _outcome_aggregates(success: str) -> list[Column]:
    return [
        count("*").alias("total"),
        count_if(col("state") == success).alias("successes"),
    ]


def _is_failing(least_requests: int, ratio: float) -> Column:
    requests = col("requests")
    return (requests >= least_requests) & (col("completions") < requests * ratio)


def success_rates(orders: DataFrame, success: str = COMPLETION) -> DataFrame:
    """Compute the fraction of order events in the ``success`` state per minute and merchant."""
    counts = window_aggregate(
        orders, "trade_time", MINUTE, ["merchant_id"], *_outcome_aggregates(success)
    )
    return counts.withColumn("success_rate", col("successes") / col("total"))


def start_success_rates(
    orders: DataFrame, sink: Sink, run: RunConfig, success: str = COMPLETION
) -> Running:
    """Emit each merchant's success rate as each one-minute window closes."""
    return run.start(success_rates(run.watermark(orders, "trade_time"), success), sink)


def sliding_alerts(
    orders: DataFrame, least_requests: int = 5, ratio: float = 0.5
) -> DataFrame:
    """Return five-minute windows, sliding every minute, with a completion ratio below ``ratio``."""
    counts = window_aggregate(
        orders,
        "trade_time",
        5 * MINUTE,
        ["bank_no"],
        *traffic_aggregates(),
        slide=MINUTE,
    )
    return counts.filter(_is_failing(least_requests, ratio)).withColumn(
        "completion_ratio", col("completions") / col("requests")
    )


def start_sliding_alerts(
    orders: DataFrame,
    sink: Sink,
    run: RunConfig,
    least_requests: int = 5,
    ratio: float = 0.5,
) -> Running:
    """Alert once for every failing five-minute window as it closes."""
    alerts = sliding_alerts(run.watermark(orders, "trade_time"), least_requests, ratio)
    return run.start(alerts, sink)


def outage_episodes(
    orders: DataFrame,
    width: int = 10 * MINUTE,
    least_requests: int = 5,
    ratio: float = 0.5,
) -> DataFrame:
    """Merge each bank's consecutive failing windows into outage episodes (gaps and islands)."""
    bank_orders = orders.filter("bank_no IS NOT NULL")
    row_num = row_number().over(Window.partitionBy("bank_no").orderBy("window_start"))
    return (
        window_aggregate(
            bank_orders, "trade_time", width, ["bank_no"], *traffic_aggregates()
        )
        .filter(_is_failing(least_requests, ratio))
        .withColumn("episode", window_index("window_start", width) - row_num)
        .groupBy("bank_no", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            count("*").alias("bad_windows"),
            F.sum("requests").alias("requests"),
            F.sum("completions").alias("completions"),
        )
        .drop("episode")
    )


def start_smoothed_rates(
    orders: DataFrame,
    sink: Sink,
    run: RunConfig,
    half_life: int = 10 * MINUTE,
    success: str = COMPLETION,
) -> Running:
    """Emit an exponentially weighted success rate per bank as each one-minute window closes.

    The watermark ensures windows are emitted complete and in order, so the state needs only one
    row per bank: its decayed counts as of its latest window.
    """
    decayed_cols = {"faded_total": col("total"), "faded_successes": col("successes")}

    def process_batch(ctx: BatchContext) -> BatchResult:
        counts = ctx.with_remembered(ctx.batch.withColumns(decayed_cols))
        decayed = ctx.cache(
            compute_decayed_sums(
                counts, ["bank_no"], "window_start", list(decayed_cols), half_life
            )
        )
        rate = col("faded_successes") / col("faded_total")
        smoothed_rate = (
            when(rate >= NEGLIGIBLE_RATE, rate).otherwise(0.0).alias("smoothed_rate")
        )
        latest = F.max(struct("window_start", *decayed_cols)).alias("latest")
        return BatchResult(
            decayed.filter("total IS NOT NULL").select(
                "bank_no", "window_start", "total", "successes", smoothed_rate
            ),
            decayed.groupBy("bank_no").agg(latest).select("bank_no", "latest.*"),
        )

    bank_orders = run.watermark(orders.filter("bank_no IS NOT NULL"), "trade_time")
    minute_counts = window_aggregate(
        bank_orders, "trade_time", MINUTE, ["bank_no"], *_outcome_aggregates(success)
    )
    return start_stateful_stream(minute_counts, process_batch, sink, run)


def learn_normal_rates(orders: DataFrame, success: str = COMPLETION) -> DataFrame:
    """Compute the baseline ``normal_rate`` per bank and terminal type, Laplace-smoothed to avoid 0 and 1."""
    grouped = orders.filter("trade_time IS NOT NULL").groupBy("bank_no", "term_type")
    rate = (col("successes") + 1) / (col("total") + 2)
    return grouped.agg(*_outcome_aggregates(success)).select(
        "bank_no", "term_type", rate.alias("normal_rate")
    )


def score_windows(
    counts: DataFrame, rates: DataFrame, z_limit: float = -3.0
) -> DataFrame:
    """Compute the z-score of each bank's successes per window, given its mix of terminal types."""
    rate = coalesce("normal_rate", lit(DEFAULT_RATE))
    expected = F.sum(col("total") * rate)
    stddev = sqrt(F.sum(col("total") * rate * (1 - rate)))
    return (
        join_null_safe(counts, rates, ["bank_no", "term_type"], "left")
        .groupBy("window_start", "bank_no")
        .agg(
            F.sum("total").alias("total"),
            F.sum("successes").alias("successes"),
            expected.alias("expected"),
            ((F.sum("successes") - expected) / stddev).alias("z_score"),
        )
        .withColumn("is_anomaly", col("z_score") < z_limit)
    )


def start_anomaly_scoring(
    orders: DataFrame,
    rates: DataFrame,
    sink: Sink,
    run: RunConfig,
    z_limit: float = -3.0,
    success: str = COMPLETION,
) -> Running:
    """Score each closed ten-minute window against the stored baseline rates.

    Orders are aggregated before being joined to the rates, so the join is small and has no hot key.
    """
    counts = window_aggregate(
        run.watermark(orders, "trade_time"),
        "trade_time",
        10 * MINUTE,
        ["bank_no", "term_type"],
        *_outcome_aggregates(success),
    )
    return run.start_batches(
        counts,
        lambda batch_df, batch_id: sink.write(
            score_windows(batch_df, rates, z_limit), batch_id
        ),
        sink,
    )

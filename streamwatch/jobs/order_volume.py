"""Order volume: time series, comparisons, baselines, forecasts and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from streamwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    hour_of_day,
    add_seconds,
    window_index,
)
from streamwatch.jobs.order_rates import traffic_aggregates
from streamwatch.operators.clipping import compute_clipped_moments
from streamwatch.operators.windows import collect_time_literal, window_aggregate
from streamwatch.schemas import REQUEST
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.workspace import materialize

# HyperLogLog with 2**13 registers: 8 KB per sketch and a standard error of 1.2 %.
_SKETCH_BITS = 13

# Days of history at which a bank's own daily profile gets the same weight as the global profile.
_SEASONALITY_PRIOR_DAYS = 14


def last_arrival_day(orders: DataFrame) -> Column:
    """Return the start of the latest arrival's UTC day as a literal, marking the end of history."""
    return collect_time_literal(orders, floor_time(F.max("arrival_time"), DAY))


def minute_series(orders: DataFrame) -> DataFrame:
    """Return all 1,440 minutes of each day on which a bank has traffic, with day-to-date totals.

    Gaps are filled by exploding each active minute into the empty minutes that follow it, which
    avoids a join with a calendar table.
    """
    minutes_per_day = DAY // MINUTE
    active_minute = col("busy")
    day_start = col("day") * minutes_per_day
    day_window = Window.partitionBy("bank_no", "day").orderBy(active_minute)
    counts = (
        orders.dropna(subset=["trade_time", "bank_no"])
        .groupBy(
            "bank_no",
            window_index("trade_time", DAY).alias("day"),
            window_index("trade_time", MINUTE).alias("busy"),
        )
        .agg(*traffic_aggregates())
        .withColumns(
            {
                "day_requests": F.sum("requests").over(day_window),
                "day_completions": F.sum("completions").over(day_window),
                "first": when(
                    lag(active_minute).over(day_window).isNull(), day_start
                ).otherwise(active_minute),
                "last": coalesce(
                    lead(active_minute).over(day_window), day_start + minutes_per_day
                )
                - 1,
            }
        )
    )

    def zero_unless(condition: Column, *names: str) -> list[Column]:
        return [when(condition, col(name)).otherwise(0).alias(name) for name in names]

    minute = col("minute")
    return counts.withColumn("minute", explode(sequence("first", "last"))).select(
        "bank_no",
        timestamp_seconds(minute * MINUTE).alias("window_start"),
        *zero_unless(minute == active_minute, "requests", "completions"),
        *zero_unless(minute >= active_minute, "day_requests", "day_completions"),
    )


def day_over_day(orders: DataFrame) -> DataFrame:
    """Compare each merchant's hourly requests with the previous day's, including drops to zero."""
    requests = orders.filter(col("state") == REQUEST).dropna(
        subset=["trade_time", "merchant_id"]
    )
    last_hour = requests.select(floor_time(F.max("trade_time"), HOUR)).scalar()

    def count_at_lag(lag_seconds: int) -> Column:
        return F.sum(when(col("delay") == lag_seconds, col("count")).otherwise(0))

    return (
        requests.groupBy(floor_time("trade_time", HOUR).alias("hour"), "merchant_id")
        .count()
        .withColumn("delay", explode(lit([0, DAY])))
        .groupBy(add_seconds("hour", col("delay")).alias("hour_start"), "merchant_id")
        .agg(
            count_at_lag(0).alias("requests"),
            count_at_lag(DAY).alias("prior_requests"),
            try_divide(count_at_lag(0) - count_at_lag(DAY), count_at_lag(DAY)).alias(
                "relative_change"
            ),
        )
        .filter(col("hour_start") <= last_hour)
    )


def clipped_baseline(orders: DataFrame) -> DataFrame:
    """Compute each merchant's baseline event count per active hour, excluding outlier hours."""
    hourly_counts = (
        orders.dropna(subset=["trade_time", "merchant_id"])
        .groupBy("merchant_id", window_index("trade_time", HOUR))
        .count()
    )
    return compute_clipped_moments(hourly_counts, "merchant_id", "count").toDF(
        "merchant_id", "active_hours", "kept_hours", "mean_cnt", "stddev_cnt", "rounds"
    )


def forecast_bank_volume(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Return each bank's ``forecast`` and ``actual`` arrivals for the 24 hours from midnight ``cutoff``.

    The forecast is the bank's daily volume times an hour-of-day profile. Both are medians over the
    days before the cutoff, which makes them robust to one-off spikes. The profile starts as the
    global profile across all banks and shifts towards the bank's own as its history grows.
    """
    hourly_counts = materialize(
        orders.filter("bank_no IS NOT NULL")
        .groupBy("bank_no", floor_time("arrival_time", HOUR).alias("hour_start"))
        .count(),
        "bank-hours",
    )
    history = hourly_counts.filter(col("hour_start") < cutoff)
    global_profile = sorted(_build_daily_profile(history).collect())
    global_share = lit([row.share for row in global_profile]).cast("array<double>")[
        col("hour")
    ]
    bank_weight = col("days") / (col("days") + _SEASONALITY_PRIOR_DAYS)
    active_day_ratio = col("days") / max(
        (row.days for row in global_profile), default=1
    )
    forecast = (
        active_day_ratio
        * col("total")
        * (bank_weight * col("share") + (1 - bank_weight) * global_share)
    )
    return (
        _build_daily_profile(history, "bank_no")
        .withColumn("hour_start", add_seconds(cutoff, col("hour") * HOUR))
        .join(hourly_counts, ["bank_no", "hour_start"], "left")
        .withColumns({"actual": zeroifnull("count"), "forecast": forecast})
        .select("bank_no", "hour_start", "actual", "forecast")
    )


def _build_daily_profile(hourly_counts: DataFrame, *keys: str) -> DataFrame:
    """Return 24 rows per key with its active ``days``, median daily ``total`` and hourly ``share``."""
    day = window_index("hour_start", DAY).alias("day")
    hour = hour_of_day("hour_start").alias("hour")
    share = zeroifnull(try_element_at("by_hour", "hour")) / col("total")
    return (
        hourly_counts.groupBy(*keys, day, hour)
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys, "day")
        .agg(
            F.sum("count").alias("total"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .groupBy(*keys, "hour")
        .agg(
            count("*").alias("days"),
            median("total").alias("total"),
            median(share).alias("share"),
        )
    )


def _distinct_count_sketch(field: str) -> Column:
    """Build an HLL sketch of a string column, hashing first so that empty strings are counted."""
    return hll_sketch_agg(when(col(field).isNotNull(), xxhash64(field)), _SKETCH_BITS)


def merchant_summaries(orders: DataFrame) -> DataFrame:
    """Compute the event count and a bounded-size, mergeable merchant sketch per bank and hour."""
    return (
        orders.dropna(subset=["trade_time", "merchant_id"])
        .groupBy(floor_time("trade_time", HOUR).alias("hour_start"), "bank_no")
        .agg(
            count("*").alias("events"),
            _distinct_count_sketch("merchant_id").alias("merchants"),
        )
    )


def active_merchants(summaries: DataFrame) -> DataFrame:
    """Estimate distinct merchants per bank by hour, by day and overall from the hourly sketches."""
    period_starts = {
        "hour": col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "bank_no")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("merchants")).alias("merchants_estimate"),
        )
    )


def distinct_orders(orders: DataFrame, width: int = 10 * MINUTE) -> DataFrame:
    """Count events and estimate distinct order ids per window and terminal type."""
    return window_aggregate(
        orders,
        "trade_time",
        width,
        ["term_type"],
        count("*").alias("events"),
        hll_sketch_estimate(_distinct_count_sketch("id")).alias("orders_estimate"),
    )


def start_distinct_orders(orders: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Emit ``distinct_orders`` as windows close; state is one sketch per open window and key."""
    return run.start(distinct_orders(run.watermark(orders, "trade_time")), sink)

"""Batch reports on request completion and latency over historical orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streamwatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    floor_time,
    seconds_between,
    add_seconds,
    window_index,
    utc_date,
)
from streamwatch.jobs.merchant_table import filter_by_watched_merchants
from streamwatch.jobs.order_pairs import (
    PAIRING_TIMEOUT_SECONDS,
    completions_within,
    requests_and_completions,
)
from streamwatch.jobs.order_rates import outage_episodes
from streamwatch.operators.effects import fit_additive_effects
from streamwatch.operators.ranking import compute_exact_percentiles, get_top_n_per_key
from streamwatch.workspace import materialize


def request_outcomes(
    orders: DataFrame, *fields: str, within: int = PAIRING_TIMEOUT_SECONDS
) -> DataFrame:
    """Return distinct requests (id, time and ``fields``) with ``answered_at``, null if unmatched."""
    events = requests_and_completions(orders, *fields).distinct()
    return completions_within(within).first_answers(events).drop("state")


def latency_by_bank(orders: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of each bank's response latency, in seconds."""
    latencies = (
        request_outcomes(orders, "bank_no")
        .filter("answered_at IS NOT NULL")
        .select(
            utc_date("trade_time").alias("trade_date"),
            "bank_no",
            seconds_between("trade_time", "answered_at").alias("wait"),
        )
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
    summary = compute_exact_percentiles(
        latencies, ["trade_date", "bank_no"], "wait", percentiles
    )
    return summary.withColumnsRenamed({"size": "answered", "mean": "mean_seconds"})


def requests_in_flight(
    orders: DataFrame, within: int = PAIRING_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute peak and mean in-flight requests per bank and minute, and the first peak's time.

    A request is in flight until its first completion, or for at most ``within`` seconds. Intervals
    are split at minute boundaries, so each minute is processed independently and no running count
    spans a bank's full history.
    """
    minute_micros = MINUTE * MICROS_PER_SECOND
    start = col("start")
    end = col("end")
    window_start = col("slot") * minute_micros
    window_indices = sequence(
        floor_div(start, minute_micros), floor_div(end - 1, minute_micros)
    )
    endpoints = array(
        struct(
            greatest(start - window_start, lit(0)).alias("tick"), lit(1).alias("change")
        ),
        struct(
            least(end - window_start, lit(minute_micros)).alias("tick"),
            lit(-1).alias("change"),
        ),
    )
    deltas = (
        request_outcomes(orders, "bank_no", within=within)
        .select(
            "bank_no",
            unix_micros("trade_time").alias("start"),
            unix_micros(
                coalesce("answered_at", add_seconds("trade_time", within))
            ).alias("end"),
        )
        .filter(start < end)
        .withColumn("slot", explode(window_indices))
        .select("bank_no", "slot", inline(endpoints))
        .groupBy("bank_no", "slot", "tick")
        .agg(F.sum("change").alias("change"))
    )
    in_flight = F.sum("change").over(
        Window.partitionBy("bank_no", "slot").orderBy("tick")
    )
    peak_offset = min_by("tick", struct(-col("waiting"), "tick"))
    return (
        deltas.withColumn("waiting", in_flight)
        .groupBy("bank_no", "slot")
        .agg(
            timestamp_micros(window_start).alias("window_start"),
            F.max("waiting").alias("peak_waiting"),
            timestamp_micros(window_start + peak_offset).alias("peak_at"),
            (-F.sum(col("change") * col("tick")) / minute_micros).alias("mean_waiting"),
        )
        .drop("slot")
    )


def hourly_completion(orders: DataFrame) -> DataFrame:
    """Count total ``requests`` and ``completed`` requests per hour and merchant."""
    return (
        request_outcomes(orders, "merchant_id")
        .filter("merchant_id IS NOT NULL")
        .groupBy(floor_time("trade_time", HOUR).alias("hour_start"), "merchant_id")
        .agg(count("*").alias("requests"), count("answered_at").alias("completed"))
    )


def watched_completion_rates(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the hourly completion rate of each watched merchant.

    The watchlist filter is applied last: a completion from any merchant can match a request, and
    after hourly aggregation the join has no hot key.
    """
    watched = filter_by_watched_merchants(hourly_completion(orders), merchants)
    return watched.withColumn("completion_rate", col("completed") / col("requests"))


def worst_merchants(orders: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` merchants by unanswered requests for each hour."""
    failing = (
        hourly_completion(orders)
        .withColumn("unanswered", col("requests") - col("completed"))
        .filter("unanswered > 0")
    )
    ranked = get_top_n_per_key(
        failing, ["hour_start"], [desc("unanswered"), asc("merchant_id")], size
    )
    return ranked.select("hour_start", "place", "merchant_id", "unanswered", "requests")


def outage_impact(orders: DataFrame, width: int = 10 * MINUTE) -> DataFrame:
    """Count unanswered requests and sum their amounts per outage episode and affected merchant.

    Episodes consist of whole windows. Only orders in or just after those windows are matched, and
    their per-window totals are joined to the episodes with an equi-join rather than a range join.
    """
    window_indices = sequence(
        window_index("episode_start", width), window_index("episode_end", width) - 1
    )
    episode_keys = ("bank_no", "episode_start", "episode_end")
    outage_windows = outage_episodes(orders, width).select(
        *episode_keys, explode(window_indices).alias("slot")
    )
    outage_windows = materialize(outage_windows, "failing-windows")
    lookahead_indices = sequence(
        "slot", col("slot") + math.ceil(PAIRING_TIMEOUT_SECONDS / width)
    )
    required_windows = outage_windows.select(
        explode(lookahead_indices).alias("slot")
    ).distinct()
    candidates = orders.join(
        required_windows, window_index("trade_time", width) == col("slot"), "left_semi"
    )
    is_unanswered = col("answered_at").isNull()
    window_totals = (
        request_outcomes(candidates, "bank_no", "merchant_id", "money")
        .groupBy(
            "bank_no", window_index("trade_time", width).alias("slot"), "merchant_id"
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_unanswered).alias("unanswered"),
            F.sum(when(is_unanswered, col("money"))).alias("money"),
        )
    )
    return (
        window_totals.join(outage_windows, ["bank_no", "slot"])
        .groupBy(*episode_keys, "merchant_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("unanswered").alias("unanswered"),
            F.sum("money").cast("decimal(28,2)").alias("money_at_stake"),
        )
        .filter("unanswered > 0")
    )


def attribute_completion(orders: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Estimate completion rates by bank, merchant and terminal type, controlling for the other two.

    ``penalty`` acts as a pseudo-count of average requests, shrinking low-volume merchants towards
    the mean.
    """
    requests = request_outcomes(orders, "bank_no", "merchant_id", "term_type")
    completed = col("answered_at").isNotNull().cast("int")
    effects = fit_additive_effects(
        requests,
        completed,
        wide="merchant_id",
        narrow=["bank_no", "term_type"],
        penalty=penalty,
    )
    return effects.toDF(
        "factor", "factor_value", "requests", "raw_rate", "adjusted_rate"
    )

"""Queries on order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamwatch.jobs import order_volume
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table


def bank_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled, per-minute time series for each bank, with day-to-date totals.

    Without gap filling, a chart would interpolate across missing minutes and hide an outage.
    """
    return order_volume.minute_series(read_table(spark, data_dir, "order_events"))


def day_over_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's hourly request count with the same hour on the previous day.

    Hours where traffic dropped to zero are included, since that is the most important change.
    """
    return order_volume.day_over_day(read_table(spark, data_dir, "order_events"))


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's baseline hourly volume, excluding outlier hours.

    Otherwise a single sales promotion would permanently widen the merchant's alert thresholds.
    """
    return order_volume.clipped_baseline(read_table(spark, data_dir, "order_events"))


def bank_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's hourly arrivals on the last day with a forecast from previous days.

    Detecting low volume requires an expected count for that hour of the day.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.read("order_events")
    forecasts = order_volume.forecast_bank_volume(
        orders, order_volume.last_arrival_day(orders)
    )
    return replay.store("bank-forecasts", forecasts)


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active merchants per bank by hour, by day and overall from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so longer periods need no rescan.
    """
    replay = ReplayContext(spark, data_dir)
    sketches = order_volume.merchant_summaries(replay.read("order_events"))
    return order_volume.active_merchants(replay.store("merchant-summaries", sketches))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per finalized ten-minute window and terminal type.

    Each order emits several events, so event counts overstate order volume.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_volume.start_distinct_orders, replay.stream("order_events"))

"""Queries that compute order counts and rates over event-time (trade time) windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from streamwatch.functions.times import DAY, HOUR
from streamwatch.jobs import order_counts, order_lateness, order_rates, order_volume
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table
from streamwatch.streaming.runs import RunConfig, Running, StopCondition
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable


def merchant_order_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watched merchants' order messages per finalized minute, terminal type and state.

    This is the main monitor: comparing requests with completions shows whether a watched
    merchant's payments are succeeding.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.order_topic()
    load_merchants = replay.loader("merchant_filter")
    return replay.run(order_counts.start_merchant_monitor, messages, load_merchants)


def bank_order_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all order messages per finalized minute, bank, terminal type and state.

    Completions falling behind requests indicate a problem at the bank.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_counts.start_bank_monitor, replay.order_topic())


def order_counts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bank and merchant counts as JSON messages for the output topic.

    Dashboards subscribe to the topic instead of recomputing the counts. This replay writes to a
    directory in place of the topic.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.order_topic()
    load_merchants = replay.loader("merchant_filter")
    return replay.run(
        order_counts.start_publishing,
        messages,
        load_merchants,
        branches=["bank", "merchant"],
    )


def order_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery by restarting the bank monitor halfway through the topic.

    ``run_no`` identifies the run that finalized each minute. The two runs share only the checkpoint
    and the output directory.
    """
    replay = ReplayContext(spark, data_dir)
    time_us = unix_micros("broker_time")
    min_plus_max = (
        replay.read("order_messages").agg(F.min(time_us) + F.max(time_us)).first()[0]
    )
    is_first_half = time_us * 2 < lit(min_plus_max)

    def start_monitor(
        messages: DataFrame, sink: Sink, run: RunConfig, run_no: int
    ) -> Running:
        counts = order_counts.bank_counts(messages, run)
        return run.start(counts.withColumn("run_no", lit(run_no)), sink)

    for run_no, run_filter in enumerate([is_first_half, ~is_first_half], start=1):
        payloads = (
            replay.read("order_messages", spread=True)
            .filter(run_filter)
            .select("msg_value")
        )
        payloads.write.mode("append").parquet(replay.path("topic"))
        messages = spark.readStream.schema(payloads.schema).parquet(
            replay.path("topic")
        )
        output = replay.run(start_monitor, messages, run_no=run_no)
    return output.withColumnRenamed("group_by", "bank_no").drop("group_by_type")


def monitor_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bank monitor's hourly message counts by outcome: skipped, late, emitted or open.

    The totals reconcile exactly, so any undercount can be traced to its cause.
    """
    replay = ReplayContext(spark, data_dir)
    report = AppendTable(replay.path("progress"))
    messages = replay.deliveries("order_messages", "broker_time", HOUR)
    replay.run(order_counts.start_reporting_monitor, messages, report=report)
    return report.read(spark)


def order_merchant_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order message to every matching row of the merchant table.

    Consumers receive enriched orders and need no database access of their own.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.order_topic()
    merchants = replay.read("merchant_filter")
    return replay.run(order_counts.start_enrichment, messages, merchants)


def order_counts_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finalized minute counts for each dimension: bank, agent, merchant and group.

    A single pass over the orders serves every dashboard, whichever dimension it groups by.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.stream("order_events", fan_out=len(order_counts.ORDER_KEYS))
    return replay.run(order_counts.start_key_counts, orders)


def minute_counts_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute counts into finalized hours per bank and state, including the peak minute.

    Hourly aggregates are cheap to retain, and the peak drives capacity planning.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_counts.start_hourly_rollup, replay.stream("order_events"))


def order_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completions as a fraction of each merchant's events per finalized minute.

    A successful order sends one request and one completion, so a healthy rate is close to 0.5.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_rates.start_success_rates, replay.stream("order_events"))


def sliding_success_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized five-minute windows in which a bank completed under half of its requests.

    The window slides every minute, so outages are detected quickly without a single low-volume
    minute triggering an alert.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_rates.start_sliding_alerts, replay.stream("order_events"))


def smoothed_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's exponentially smoothed success rate per minute (ten-minute half-life).

    Minutes are weighted by volume, which keeps the rate stable when traffic is low.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.stream("order_events")
    return replay.run(
        order_rates.start_smoothed_rates, orders, until=StopCondition.END_OF_INPUT
    )


def bank_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bank's consecutive failing ten-minute windows into outage episodes.

    Each outage is reported as a single incident with a duration and a size.
    """
    return order_rates.outage_episodes(read_table(spark, data_dir, "order_events"))


def success_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bank's windows on the last day against baseline rates from previous days.

    No fixed threshold fits every bank, so the score accounts for the bank's baseline rate and the
    terminal mix in the window.
    """
    replay = ReplayContext(spark, data_dir)
    history = replay.read("order_events")
    is_past = col("arrival_time") < order_volume.last_arrival_day(history)
    rates = replay.store(
        "normal-rates", order_rates.learn_normal_rates(history.filter(is_past))
    )
    last_day_orders = replay.stream("order_events").filter(~is_past)
    return replay.run(
        order_rates.start_anomaly_scoring,
        last_day_orders,
        rates,
        until=StopCondition.END_OF_INPUT,
    )


def late_drop_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped orders per finalized minute and bank, replaying daily batches.

    A watermark drops late orders silently. This query measures the resulting undercount in each
    published window and stores the dropped orders.
    """
    replay = ReplayContext(spark, data_dir)
    counts = replay.run(
        order_lateness.start_late_drop,
        replay.deliveries("order_events", "arrival_time", DAY),
        into=order_lateness.tally_table,
        until=StopCondition.END_OF_INPUT,
        dropped=AppendTable(replay.path("dropped-orders")),
    )
    return order_lateness.closed_tallies(counts)


def lateness_allowance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each candidate watermark delay would drop, per terminal type.

    This quantifies the trade-off between count completeness and alert latency.
    """
    return order_lateness.allowance_profile(read_table(spark, data_dir, "order_events"))


def terminal_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant terminals whose clocks run ahead or lag far behind.

    A single fast clock advances the watermark and closes windows early for all merchants.
    """
    return order_lateness.clock_skew(read_table(spark, data_dir, "order_events"))


def order_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late orders into the stored on-time counts and return the corrections.

    Alerts cannot wait for late data, but historical counts should include it.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.read("order_events")
    counts_table = order_lateness.repairable_counts_table(replay.path("minute-counts"))
    order_lateness.store_on_time_counts(orders, counts_table)
    return order_lateness.repair_counts(orders, counts_table)

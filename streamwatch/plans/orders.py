"""Order-level queries: request-completion pairs, timeouts, outcomes, status and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamwatch.jobs import (
    order_intake,
    order_ledger,
    order_outcomes,
    order_pairs,
    order_risk,
)
from streamwatch.jobs.order_volume import last_arrival_day
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.workspace import materialize


def request_completion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to every completion of the same order within two minutes.

    Either event may arrive first. Each pair gives the latency seen by the customer.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_pairs.start_pairing, replay.stream("order_events"))


def paired_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request-completion pair counts and latencies per minute and bank.

    Rising latency is an early warning of a bank outage.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.stream("order_events")
    return replay.run(
        order_pairs.start_pair_counts, orders, until=StopCondition.END_OF_INPUT
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that timed out after two minutes without a completion.

    Each is a payment with an unknown outcome that needs follow-up. Requests that may still
    complete are not emitted yet.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_pairs.start_timeouts, replay.stream("order_events"))


def watched_merchant_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watched merchant's hourly request completion rate from raw messages.

    Unlike the monitor's counts, this tracks individual orders, so resent events and duplicate
    merchant rows do not distort it.
    """
    messages = read_table(spark, data_dir, "order_messages", spread=True)
    orders = order_intake.parse_timestamped_orders(
        messages, ["id", "state", "merchant_id"]
    )
    merchants = read_table(spark, data_dir, "merchant_filter")
    return order_outcomes.watched_completion_rates(orders, merchants)


def completion_latency_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of completion latency per bank.

    SLAs are defined in percentiles, and approximate values would be open to dispute.
    """
    return order_outcomes.latency_by_bank(read_table(spark, data_dir, "order_events"))


def bank_requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and mean number of in-flight requests per bank and minute.

    This reveals a growing backlog before any request times out.
    """
    return order_outcomes.requests_in_flight(
        read_table(spark, data_dir, "order_events")
    )


def worst_merchants_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the most unanswered requests in each hour.

    The support team contacts these merchants first.
    """
    return order_outcomes.worst_merchants(read_table(spark, data_dir, "order_events"))


def outage_merchant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unanswered requests and their amounts per merchant and bank outage.

    This identifies which merchants to notify after an outage and the amount at risk.
    """
    return order_outcomes.outage_impact(read_table(spark, data_dir, "order_events"))


def completion_rate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and adjusted completion rates for each bank, merchant and terminal type.

    The adjusted rate controls for the other two dimensions, so a bank's failures are not
    attributed to its merchants.
    """
    return order_outcomes.attribute_completion(
        read_table(spark, data_dir, "order_events")
    )


def unanswered_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last day's requests with a risk model trained on the previous days.

    High-risk requests can be rerouted. ``unanswered`` is the ground-truth label for evaluating
    the model.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.read("order_events")
    is_training = col("request_time") < last_arrival_day(orders)
    requests = materialize(order_risk.labelled_requests(orders), "labelled-requests")
    model_path = replay.path("risk-model")
    order_risk.train_risk_model(requests.filter(is_training), model_path)
    predictions = order_risk.score_requests(requests.filter(~is_training), model_path)
    return predictions.select("id", "request_time", "unanswered", "risk")


def order_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of timestamped order events.

    Terminals retry when delivery is uncertain, which would inflate all downstream counts.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(order_ledger.start_deduplication, replay.stream("order_events"))


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the events in three micro-batches and return the latest state of each order.

    The result does not depend on the order in which events arrive.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.stream("order_events", batches=3)
    return replay.run(
        order_ledger.start_status_upserts, orders, into=order_ledger.status_table
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose requests and completions do not reconcile.

    These need back-office review: a missing request or completion, duplicate completions, or
    mismatched amounts or routes.
    """
    return order_ledger.reconcile(read_table(spark, data_dir, "order_events"))


def order_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily completions and amounts by agent, group and merchant, with subtotals.

    Resent events are deduplicated, so the totals can be used for settlement.
    """
    return order_ledger.turnover(read_table(spark, data_dir, "order_events"))


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of request amounts per day, bank and terminal type.

    These provide a basis for outlier thresholds without requiring a full sort.
    """
    return order_ledger.money_quantiles(read_table(spark, data_dir, "order_events"))

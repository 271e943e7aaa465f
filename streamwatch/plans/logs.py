"""Queries on the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamwatch.functions.times import HOUR, floor_time
from streamwatch.jobs import log_errors, log_filters, log_templates, topics
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import AppendTable

CONSUMER_GROUP = "test"


def error_log_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and text of every message that contains ``ERROR``.

    This is the simplest alert feed: stateless, with no latency beyond the micro-batch.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(log_filters.start_filter, replay.stream("log_messages"))


def error_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message contains lower-case ``error``.

    No message is dropped, so consumers can compute rates as well as counts.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(log_filters.start_flagging, replay.stream("log_messages"))


def log_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages containing ``error``, resuming from the consumer group's committed offsets.

    This lets the job take over from another consumer without gaps or duplicates.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(
        log_filters.start_resumed_flagging,
        replay.stream("log_messages"),
        replay.read("log_commits"),
        new_commits=AppendTable(replay.path("log-commits")),
        group=CONSUMER_GROUP,
        backlog=replay.read("log_messages"),
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in messages for each consumer group and partition.

    A lagging monitor looks healthy but alerts too late.
    """
    messages = read_table(spark, data_dir, "log_messages")
    return topics.consumer_lag(messages, read_table(spark, data_dir, "log_commits"))


def message_name_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``name`` field and topic position of every JSON message.

    Structured log events have no common schema; the position locates the full message.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.stream("log_messages")
    return replay.run(log_filters.start_member_extraction, messages)


def log_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per message and matching rule.

    Rules are stored in a table, so adding one does not require a release.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.stream("log_messages", spread=True)
    return replay.run(
        log_filters.start_rule_alerts, messages, replay.loader("log_rules")
    )


def error_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per source and closed one-minute window.

    The rate distinguishes a failing instance from one that is just busy.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(log_errors.start_error_rates, replay.stream("log_messages"))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's errors into bursts.

    Each burst is reported as one incident and ends after a minute without errors.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.stream("log_messages")
    return replay.run(
        log_errors.start_bursts, messages, until=StopCondition.END_OF_INPUT
    )


def error_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit at most one alert per source every five minutes, with the number of errors it covers.

    The on-call engineer is notified promptly without being flooded with duplicate alerts.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(
        log_errors.start_throttled_alerts,
        replay.stream("log_messages"),
        into=log_errors.alert_outbox,
        until=StopCondition.END_OF_INPUT,
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by their normalized first line.

    Masking numbers shows which failures are common, widespread or new.
    """
    return log_errors.signatures(read_table(spark, data_dir, "log_messages"))


def error_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each error that references a recent order with that order's merchant and bank.

    Log lines contain only the order ID; the join identifies who was affected.
    """
    replay = ReplayContext(spark, data_dir)
    logs = replay.stream("log_messages")
    return replay.run(log_errors.start_order_matching, logs, replay.order_topic())


def log_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from all log lines; ``is_new`` marks those first seen in the log's last hour.

    New templates reveal previously unseen failures that no rule covers yet.
    """
    messages = read_table(spark, data_dir, "log_messages", spread=True)
    last_hour_expr = floor_time(F.max("broker_time"), HOUR)
    last_hour = (
        read_table(spark, data_dir, "log_messages").select(last_hour_expr).scalar()
    )
    patterns = log_templates.extract_line_patterns(
        messages, is_new=col("broker_time") >= last_hour
    )
    return log_templates.learn_templates(patterns)

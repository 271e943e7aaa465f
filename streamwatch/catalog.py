"""Registry of the jobs, reports, sources and queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from streamwatch.functions.times import MINUTE
from streamwatch.jobs import (
    log_errors,
    log_filters,
    log_templates,
    merchant_groups,
    merchant_table,
    merchant_watch,
    order_counts,
    order_intake,
    order_lateness,
    order_ledger,
    order_outcomes,
    order_pairs,
    order_rates,
    order_volume,
    pages,
    people,
    topics,
    words,
)
from streamwatch.plans import intake, logs, merchants, monitors, orders, texts, volume
from streamwatch.sources import jdbc, kafka, lines, tables
from streamwatch.streaming.runs import Running
from streamwatch.streaming.tables import AppendTable, SnapshotTable, StoredTable


class Job(NamedTuple):
    """A streaming job's start function, output table factory and default trigger interval."""

    start: Callable[..., Running]
    table: Callable[[str], StoredTable] = AppendTable
    every: int | None = None


JOBS = {
    "merchant_monitor": Job(order_counts.start_merchant_monitor),
    "bank_monitor": Job(order_counts.start_bank_monitor),
    "reporting_monitor": Job(order_counts.start_reporting_monitor),
    "publish_counts": Job(order_counts.start_publishing, every=MINUTE),
    "key_counts": Job(order_counts.start_key_counts),
    "hourly_rollup": Job(order_counts.start_hourly_rollup),
    "enrich_orders": Job(order_counts.start_enrichment),
    "validate_orders": Job(order_intake.start_validation, order_intake.routed_table),
    "archive_orders": Job(order_intake.start_archive, order_intake.archive_table),
    "success_rates": Job(order_rates.start_success_rates),
    "sliding_alerts": Job(order_rates.start_sliding_alerts),
    "smoothed_rates": Job(order_rates.start_smoothed_rates),
    "score_anomalies": Job(order_rates.start_anomaly_scoring),
    "pair_orders": Job(order_pairs.start_pairing),
    "pair_counts": Job(order_pairs.start_pair_counts),
    "request_timeouts": Job(order_pairs.start_timeouts),
    "deduplicate_orders": Job(order_ledger.start_deduplication),
    "order_status": Job(order_ledger.start_status_upserts, order_ledger.status_table),
    "late_orders": Job(order_lateness.start_late_drop, order_lateness.tally_table),
    "distinct_orders": Job(order_volume.start_distinct_orders),
    "replicate_merchants": Job(
        merchant_table.start_replication, merchant_table.replica_table
    ),
    "live_monitor": Job(
        merchant_watch.start_live_monitor, merchant_watch.live_counts_table
    ),
    "silences": Job(merchant_watch.start_silence_watch, merchant_watch.silence_table),
    "health_board": Job(topics.start_health_counts, topics.health_table),
    "filter_logs": Job(log_filters.start_filter),
    "flag_logs": Job(log_filters.start_flagging),
    "resume_flagging": Job(log_filters.start_resumed_flagging),
    "extract_member": Job(log_filters.start_member_extraction),
    "rule_alerts": Job(log_filters.start_rule_alerts),
    "error_rates": Job(log_errors.start_error_rates),
    "bursts": Job(log_errors.start_bursts),
    "throttled_alerts": Job(log_errors.start_throttled_alerts, log_errors.alert_outbox),
    "match_errors": Job(log_errors.start_order_matching),
    "new_templates": Job(log_templates.start_template_watch),
    "name_counts": Job(people.start_name_counts, SnapshotTable),
    "window_words": Job(words.start_window_counts),
    "wall_clock_words": Job(words.start_wall_clock_counts),
    "word_totals": Job(words.start_running_totals, words.totals_table),
    "top_words": Job(words.start_top_words, words.ranking_table),
    "frequent_words": Job(words.start_frequent_words, SnapshotTable),
    "page_alerts": Job(
        pages.start_keyword_alerts, pages.keyword_outbox, pages.POLL_SECONDS
    ),
    "page_changes": Job(pages.start_change_alerts, every=pages.POLL_SECONDS),
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "snapshot_merchants": merchant_table.watched_listings,
    "watch_periods": merchant_table.watch_periods,
    "audit_merchants": merchant_table.audit,
    "networks": merchant_groups.networks,
    "decode_orders": order_intake.decode_orders,
    "schema_drift": order_intake.schema_drift,
    "outage_episodes": order_rates.outage_episodes,
    "outage_impact": order_outcomes.outage_impact,
    "normal_rates": order_rates.learn_normal_rates,
    "allowance_profile": order_lateness.allowance_profile,
    "clock_skew": order_lateness.clock_skew,
    "completion_rates": order_outcomes.watched_completion_rates,
    "bank_latency": order_outcomes.latency_by_bank,
    "requests_in_flight": order_outcomes.requests_in_flight,
    "worst_merchants": order_outcomes.worst_merchants,
    "attribute_completion": order_outcomes.attribute_completion,
    "reconcile": order_ledger.reconcile,
    "turnover": order_ledger.turnover,
    "money_quantiles": order_ledger.money_quantiles,
    "minute_series": order_volume.minute_series,
    "day_over_day": order_volume.day_over_day,
    "volume_baseline": order_volume.clipped_baseline,
    "merchant_summaries": order_volume.merchant_summaries,
    "active_merchants": order_volume.active_merchants,
    "consumer_lag": topics.consumer_lag,
    "signatures": log_errors.signatures,
    "phrase_sightings": pages.phrase_sightings,
    "poll_health": pages.poll_health,
}

SOURCES: dict[str, Callable[..., DataFrame]] = {
    "topic": kafka.stream_topic,
    "topic_from_commits": topics.stream_from_commits,
    "database_table": jdbc.read_database_table,
    "database_query": jdbc.read_database_query,
    "socket": lines.stream_socket,
    "text_folder": lines.stream_text_folder,
    "people_folder": lines.stream_people_folder,
    "table": tables.read_table,
    "table_stream": tables.stream_table,
    "parquet": lambda spark, path: spark.read.parquet(path),
    "snapshot": lambda spark, path: SnapshotTable(path).read(spark),
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (monitors, intake, orders, volume, merchants, logs, texts)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

"""Queries on the merchant table and merchant activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from streamwatch.functions.times import HOUR
from streamwatch.jobs import (
    merchant_groups,
    merchant_table,
    merchant_watch,
    order_counts,
)
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import SnapshotTable


def watched_merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the watched merchant rows and read it back.

    Multiple monitors can share the snapshot, so the database is read only once.
    """
    replay = ReplayContext(spark, data_dir)
    watched_merchants = merchant_table.watched_listings(replay.read("merchant_filter"))
    return replay.store("watched-merchants", watched_merchants)


def merchant_filter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit stream into a replica of the merchant table and return its current rows.

    The replica stays current without a full reload, even with duplicate or out-of-order edits.
    """
    replay = ReplayContext(spark, data_dir)
    replica = replay.run(
        merchant_table.start_replication,
        replay.read("merchant_filter"),
        replay.stream("merchant_filter_edits"),
        into=merchant_table.replica_table,
    )
    return merchant_table.current_rows(replica)


def merchant_watch_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the periods during which each merchant was on the watchlist.

    This history explains why a merchant's counts start or stop with no change in its traffic.
    """
    replay = ReplayContext(spark, data_dir)
    merchants = replay.read("merchant_filter")
    edits = replay.read("merchant_filter_edits")
    return replay.store("watch-periods", merchant_table.watch_periods(merchants, edits))


def merchant_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the monitor counts each merchant's orders once, duplicates or drops them.

    A duplicate merchant row or a misspelled ID silently distorts the counts.
    """
    orders = read_table(spark, data_dir, "order_events")
    return merchant_table.audit(orders, read_table(spark, data_dir, "merchant_filter"))


def merchant_monitor_live_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watched merchants' messages per minute, using the watchlist as of each hourly batch.

    A merchant can be added to the watchlist during an incident without restarting the job or
    changing past counts.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(
        merchant_watch.start_live_monitor,
        replay.deliveries("order_messages", "broker_time", HOUR),
        replay.loader("merchant_filter"),
        load_edits=replay.loader("merchant_filter_edits"),
        into=merchant_watch.live_counts_table,
    )


def merchant_monitor_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main monitor's finalized minute counts, refreshing its merchant snapshot hourly.

    This simulates running alongside a database export job: the monitor picks up each new snapshot
    without a restart. ``closed_in`` is the hour whose messages closed the minute window.
    """
    replay = ReplayContext(spark, data_dir)
    snapshot = SnapshotTable(replay.path("watched-merchants"))

    def refresh_snapshot(hour_end: Column) -> None:
        edits = replay.read("merchant_filter_edits").filter(col("edited_at") < hour_end)
        merchants = merchant_table.apply_edits(replay.read("merchant_filter"), edits)
        snapshot.put(merchant_table.watched_listings(merchants))

    messages = replay.deliveries(
        "order_messages", "broker_time", HOUR, before=refresh_snapshot
    )
    counts = replay.run(
        order_counts.start_merchant_monitor, messages, snapshot.read, stamp_period=HOUR
    )
    return counts.withColumnRenamed("group_by", "merchant_id").drop("group_by_type")


def merchant_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a watched merchant was inactive for more than 30 minutes.

    A merchant that is down sends no events, so the outage never appears in counts or rates.
    """
    replay = ReplayContext(spark, data_dir)
    return replay.run(
        merchant_watch.start_silence_watch,
        replay.stream("order_events"),
        replay.loader("merchant_filter"),
        into=merchant_watch.silence_table,
        until=StopCondition.END_OF_INPUT,
    )


def merchant_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of merchants connected by shared agents and groups.

    Alerts within a network are likely to share a root cause and can be grouped.
    """
    return merchant_groups.networks(read_table(spark, data_dir, "order_events"))


def merchant_traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into four segments by daily traffic pattern.

    Expected traffic varies: overnight inactivity is normal for a bakery but anomalous for a bar.
    """
    replay = ReplayContext(spark, data_dir)
    centroids = SnapshotTable(replay.path("segment-profiles"))
    return merchant_groups.cluster_merchants_by_traffic(
        replay.read("order_events"), centroids
    )

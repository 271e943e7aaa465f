"""Ingestion queries that decode, validate, archive and check the raw topics and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamwatch.jobs import order_intake, people, topics
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.lines import stream_people_folder
from streamwatch.sources.tables import read_table
from streamwatch.streaming.tables import SnapshotTable


def order_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each order message into nine typed fields.

    An invalid value nulls only that field; the rest of the order is preserved.
    """
    return order_intake.decode_orders(
        read_table(spark, data_dir, "order_messages", spread=True)
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined order messages with their validation failure reasons.

    The monitors would silently skip or misread these messages. Raw payloads are retained so they
    can be repaired and resent.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.order_topic()
    routed = replay.run(
        order_intake.start_validation, messages, into=order_intake.routed_table
    )
    return order_intake.quarantine_report(routed)


def order_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order topic by trade date and return its control totals.

    The archive keeps data beyond the broker's retention period, and the totals verify completeness.
    """
    replay = ReplayContext(spark, data_dir)
    messages = replay.order_topic()
    archive = replay.run(
        order_intake.start_archive, messages, into=order_intake.archive_table
    )
    return order_intake.control_totals(archive)


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types sent by producers per hour.

    This exposes schema drift, such as renamed fields or quoted numbers, before it corrupts counts.
    """
    return order_intake.schema_drift(
        read_table(spark, data_dir, "order_messages", spread=True)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the order and log topics.

    The monitors do not fail on data loss, so a drop in their counts may be caused by the broker.
    """
    return topics.offset_gaps(
        {
            "orders": read_table(spark, data_dir, "order_messages"),
            "logs": read_table(spark, data_dir, "log_messages"),
        }
    )


def minute_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order traffic, success rate and log errors per minute.

    This is the starting point for incident triage: it shows whether log errors or order failures
    came first.
    """
    replay = ReplayContext(spark, data_dir)
    orders = replay.order_topic()
    logs = replay.stream("log_messages")
    counts = replay.run(
        topics.start_health_counts, orders, logs, into=topics.health_table
    )
    return topics.health_board(counts)


def people_csv_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV records by name in ten-minute windows, for everyone and for people over 20.

    The stored lines are written to a directory that two streaming queries read. Each query emits
    its complete result after every micro-batch.
    """
    replay = ReplayContext(spark, data_dir)
    csv_dir = replay.path("people-csv")
    replay.read("people_csv_lines").select("line_text").write.text(csv_dir)
    records = stream_people_folder(spark, csv_dir)
    return replay.run(
        people.start_name_counts, records, into=SnapshotTable, branches=people.SCOPES
    )


def people_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines into a typed table, flagging each row's parse errors.

    Partially parsed rows remain usable, and previously loaded files are skipped.
    """
    replay = ReplayContext(spark, data_dir)
    table = people.people_table(replay.path("people"))
    loaded = people.load_new_files(replay.read("people_csv_lines", spread=True), table)
    return loaded.drop("raw_text", "quarantined")

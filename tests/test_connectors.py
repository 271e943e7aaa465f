"""Test sources and sinks. JDBC tests use Derby embedded in the test JVM, so no port is opened."""

import json
import time
import uuid

import pytest

from streamwatch.jobs import log_filters, merchant_table, order_counts, people, topics
from streamwatch.schemas import MESSAGE_SCHEMA, MESSAGE_POSITION
from streamwatch.sources import jdbc, kafka, lines, tables
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.sinks import ConsoleSink, KafkaSink
from tests.support import (
    RecordingSink,
    at,
    eventually,
    as_multiset,
    make_df,
    write_file_atomically,
    message,
    make_order_message,
    get_physical_plan,
    rows,
)


class MerchantDatabase:
    """An in-memory Derby database for a merchant table that tests can modify."""

    def __init__(self, spark):
        self.spark = spark
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        connection = spark._jvm.java.sql.DriverManager.getConnection(self.url)
        self.execute = connection.createStatement().execute

    def table(self, **options):
        return jdbc.read_database_table(self.spark, self.url, "listings", **options)


@pytest.fixture
def database(spark):
    db = MerchantDatabase(spark)
    db.execute(
        "CREATE TABLE listings (id INT, org_type VARCHAR(8), merchant_id VARCHAR(64))"
    )
    db.execute(
        "INSERT INTO listings VALUES (1, '1', 'm1'), (5, '0', 'm2'), (9, '1', NULL)"
    )
    return db


def test_partitioned_jdbc_read_includes_rows_outside_bounds(database):
    listings_df = database.table(split_by="ID", connections=4)
    database.execute("INSERT INTO listings VALUES (-7, '1', 'low'), (700, '1', 'high')")
    assert listings_df.rdd.getNumPartitions() == 4
    assert rows(listings_df, "id") == as_multiset((-7,), (1,), (5,), (9,), (700,))


def test_predicate_pushdown_preserves_exact_string_equality(database):
    database.execute("INSERT INTO listings VALUES (11, '1 ', 'padded')")
    watched_df = merchant_table.watched_listings(database.table())
    assert "EqualTo(ORG_TYPE,1)" in get_physical_plan(watched_df)
    assert rows(watched_df) == as_multiset((1, "1", "m1"), (9, "1", None))


def test_monitor_picks_up_database_updates_without_restart(rig, database):
    topic = rig.feed("order_messages")
    sink = RecordingSink("window_start", "group_by", "cnt")
    run_config = rig.run(StopCondition.STOPPED)
    job = order_counts.start_merchant_monitor(
        topic.stream(), lambda _: database.table(), sink, run_config
    )
    topic.send(
        make_order_message("a", "1", 0),
        make_order_message("b", "1", 1, merchant_id="m2"),
    )
    job.catch_up()
    database.execute("UPDATE listings SET org_type = '1' WHERE id = 5")
    topic.send(
        make_order_message("c", "1", 2, merchant_id="m2"),
        make_order_message("d", "1", 900),
    )
    job.catch_up()
    assert sink.news() == as_multiset((0, "m1", 1), (0, "m2", 1))


def test_enrichment_reads_query_once_with_declared_types(spark, rig, database):
    query = "SELECT org_type, merchant_id, id FROM listings"
    merchants_df = jdbc.read_database_query(
        spark, database.url, query, types="id bigint"
    )
    assert dict(merchants_df.dtypes)["ID"] == "bigint"
    topic = rig.feed("order_messages")
    sink = RecordingSink("id", "org_type", "filter_id")
    job = order_counts.start_enrichment(
        topic.stream(), merchants_df, sink, rig.run(StopCondition.STOPPED)
    )
    database.execute("UPDATE listings SET org_type = '1' WHERE id = 5")
    topic.send(make_order_message("a", "1", 0, merchant_id="m2"))
    job.catch_up()
    assert sink.news() == as_multiset(("a", "0", 5))


def test_topic_options_set_starting_offsets_and_tolerate_data_loss():
    assert kafka.build_topic_options(
        "broker.test:9092", "orders", options={"minPartitions": "9"}
    ) == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "9",
    }
    starting_offsets = kafka.build_starting_offsets(
        "logs", {1: 2**33}, partitions=[0, 1]
    )
    offsets_json = kafka.build_topic_options(
        "broker.test:9092", "logs", starting_offsets
    )["startingOffsets"]
    assert json.loads(offsets_json) == {"logs": {"0": -1, "1": 2**33}}


def test_kafka_rows_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int"
    )
    messages_df = kafka.to_messages(
        make_df(spark, kafka_schema, [(None, b"v", "logs", 3, 7, at(1), 0)])
    )
    assert messages_df.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert rows(messages_df) == as_multiset((7, 3, "logs", None, b"v", 1, 0))


def test_kafka_sink_serializes_rows_as_json_unless_already_encoded(spark):
    sink = KafkaSink("broker.test:9092", "alerts")
    encoded_df = sink.encode(
        make_df(spark, "time timestamp, source string", [(at(1), None)])
    )
    assert rows(sink.encode(encoded_df)) == as_multiset(
        ('{"time":"2024-03-10T00:00:01.000Z"}',)
    )
    assert sink.options == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "topic": "alerts",
    }


def test_socket_source_streams_timestamped_lines(spark):
    stream = lines.stream_socket(spark, "lines.test", 9999)
    assert stream.isStreaming
    assert stream.dtypes == [("received_at", "timestamp"), ("line_text", "string")]


def parse_printed_batches(capsys):
    """Parse captured console output into rows grouped by heading."""
    batches = {}
    for line in capsys.readouterr().out.splitlines():
        if line.startswith("-- "):
            batch_rows = batches.setdefault(line.removeprefix("-- "), [])
        elif line:
            batch_rows.append(json.loads(line))
    return batches


def test_console_sink_prints_all_rows_unless_preview_is_set(rig, capsys):
    topic = rig.feed("log_messages").send(
        *(message("error", offset=n) for n in range(50))
    )
    log_filters.start_flagging(topic.stream(), ConsoleSink(), rig.run()).wait()
    assert [
        row["msg_offset"] for row in parse_printed_batches(capsys)["batch 0"]
    ] == list(range(50))
    ConsoleSink(preview=3).put(topic.read())
    assert {
        heading: len(batch_rows)
        for heading, batch_rows in parse_printed_batches(capsys).items()
    } == {
        "batch 0": 3,
        "and 47 more": 0,
    }


def test_console_sink_prints_complete_results_after_each_batch(spark, rig, capsys):
    for name in ("amy", "bob"):
        write_file_atomically(
            rig.folder / "people",
            f"{name},30,2024-03-10 00:01:00\namy,9,2024-03-10 00:02:00\n",
        )
        people_df = lines.stream_people_folder(spark, rig.path("people"))
        people.start_name_counts(people_df, ConsoleSink(), rig.run()).wait()
    counts = {
        heading: {row["name"]: row["cnt"] for row in batch_rows}
        for heading, batch_rows in parse_printed_batches(capsys).items()
    }
    assert counts == {
        "all batch 0": {"amy": 2},
        "all batch 1": {"amy": 3, "bob": 1},
        "age_over_20 batch 0": {"amy": 1},
        "age_over_20 batch 1": {"amy": 1, "bob": 1},
    }


def test_topic_stream_starts_from_consumer_group_committed_offsets(
    spark, rig, monkeypatch
):
    commit_history = ("g", 1, 9, at(0)), ("g", 1, 4, at(1)), ("h", 0, 7, at(2))
    commits = rig.feed("log_commits").send(*commit_history)
    monkeypatch.setattr(
        kafka, "stream_topic", lambda _, *args: kafka.build_topic_options(*args)
    )
    options = topics.stream_from_commits(
        spark, "broker.test", "logs", 2, str(commits.folder), "g"
    )
    assert json.loads(options["startingOffsets"]) == {"logs": {"0": -1, "1": 4}}


def test_trigger_interval_delays_next_batch(rig):
    topic = rig.feed("log_messages").send(message("first"))
    sink = RecordingSink("msg_offset")
    job = log_filters.start_flagging(
        topic.stream(), sink, rig.run(StopCondition.STOPPED, every=10**9)
    )
    assert eventually(lambda: job.queries[0].lastProgress)
    topic.send(message("second", offset=1))
    time.sleep(1.5)
    assert sink.news() == as_multiset((0,))


def test_stored_table_streams_in_multiple_batches(spark, rig, awkward_dir):
    stream = tables.stream_table(spark, awkward_dir, "order_events", batches=3)
    sink = RecordingSink()
    job = rig.run().start(stream, sink)
    job.wait()
    assert job.queries[0].lastProgress.batchId == 2
    assert sink.news() == rows(tables.read_table(spark, awkward_dir, "order_events"))


def test_single_file_is_repartitioned_and_folder_streams_without_shuffle(
    spark, rig, data_root
):
    repartitioned_df = tables.read_table(
        spark, str(data_root / "sf0.1"), "order_messages", spread=True
    )
    cores = spark.sparkContext.defaultParallelism
    assert repartitioned_df.rdd.getNumPartitions() == (cores if cores > 2 else 1)
    repartitioned_df.write.parquet(
        tables.get_table_path(rig.path("data"), "order_messages")
    )
    stream = tables.stream_table(spark, rig.path("data"), "order_messages", spread=True)
    assert "Exchange" not in get_physical_plan(stream)
    sink = RecordingSink(*MESSAGE_POSITION)
    rig.run().start(stream, sink).wait()
    assert sink.news() == rows(repartitioned_df, *MESSAGE_POSITION)

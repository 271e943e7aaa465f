"""Tests for table storage, the shared folder, and recovery from mid-batch failures."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from streamwatch.jobs import log_errors, log_filters, order_counts, words
from streamwatch.session import fallback_settings
from streamwatch.streaming.runs import RunConfig, StopCondition
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable, SnapshotTable
from streamwatch.workspace import materialize, shared_folder
from tests.support import as_multiset, make_df, message, make_order_message, rows


def make_word_count_df(spark, word, count=1):
    return make_df(spark, "word string, cnt bigint", [(word, count)])


class CrashAfterWriteSink(Sink):
    """Simulate a job that crashes after writing its output but before committing the batch."""

    def __init__(self, sink):
        self.sink = sink

    def write(self, batch_df, batch_id):
        self.sink.write(batch_df, batch_id)
        raise RuntimeError("crashed on purpose")


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (AppendTable, [("a", 1), ("a", 2)]),
        (SnapshotTable, [("a", 2)]),
        (words.totals_table, [("a", 3)]),
    ],
)
def test_batch_writes_are_idempotent(spark, rig, kind, expected):
    for batch_id in (0, 0, 1, 1):
        kind(rig.path("table")).write(
            make_word_count_df(spark, "a", batch_id + 1), batch_id
        )
    assert rows(kind(rig.path("table")).read(spark)) == as_multiset(*expected)


def test_merged_table_compacts_batches(spark, rig):
    table = words.totals_table(rig.path("totals"))
    expected = Counter()
    table.FAN_IN = 3
    for batch_id in range(-1, 13):
        word = [None, "a", "b"][batch_id % 3]
        table.write(make_word_count_df(spark, word, 2 ** (batch_id + 1)), batch_id)
        expected[word] += 2 ** (batch_id + 1)
        assert rows(table.read(spark)) == as_multiset(*expected.items())
    assert table.batches(spark) == [-1, 8, 11, 12]


def test_writer_deletes_only_its_own_snapshot_versions(spark, rig):
    SnapshotTable(rig.path("snapshot")).put(make_word_count_df(spark, "earlier run"))
    table = SnapshotTable(rig.path("snapshot"))
    for word in "abcd":
        assert rows(table.put(make_word_count_df(spark, word))) == as_multiset(
            (word, 1)
        )
    assert table.batches(spark) == [0, 3, 4]


def test_failed_write_is_not_visible_to_readers(spark, rig):
    table = AppendTable(rig.path("table"))
    table.put(make_word_count_df(spark, "a"))
    with pytest.raises(Exception, match="on purpose"):
        table.put(
            make_word_count_df(spark, "b").filter(
                raise_error(lit("on purpose")).isNull()
            )
        )
    assert rows(table.put(make_word_count_df(spark, "c")), "word") == as_multiset(
        ("a",), ("c",)
    )


def test_output_is_exactly_once_after_crash_between_write_and_commit(spark, rig):
    feed = rig.feed("log_messages")
    outbox = log_errors.alert_outbox(rig.path("outbox"))

    def run_job(sink, *messages):
        stream = feed.send(*messages).stream()
        log_errors.start_throttled_alerts(stream, sink, rig.run(lateness=0)).wait()

    run_job(outbox, message("ERROR", 0))
    with pytest.raises(StreamingQueryException, match="on purpose"):
        run_job(CrashAfterWriteSink(outbox), message("ERROR", 1), message("ERROR", 400))
    run_job(outbox, message("ERROR", 401))
    assert rows(outbox.read(spark)) == as_multiset((None, 0, 2), (None, 400, 2))


def test_window_state_survives_batch_replay(spark, rig):
    feed = rig.feed("order_messages")
    table = AppendTable(rig.path("counts"))
    feed.send(make_order_message("a", "1", 0), make_order_message("b", "1", 1))
    with pytest.raises(StreamingQueryException, match="on purpose"):
        order_counts.start_bank_monitor(
            feed.stream(), CrashAfterWriteSink(table), rig.run()
        ).wait()
    counts = order_counts.bank_counts(
        feed.send(make_order_message("c", "1", 900)).stream(), rig.run()
    )
    rig.run().start_batches(counts, table.write).wait()
    assert rows(table.read(spark), "window_start", "cnt") == as_multiset((0, 2))


@pytest.mark.parametrize("fault", ["raise_error('on purpose') IS NULL", "`on purpose`"])
def test_runtime_or_startup_failure_stops_sibling_query(spark, rig, fault):
    logs = rig.feed("log_messages").send(message("x")).stream()
    branches = {
        "healthy": lambda sink, run: run.start(logs, sink),
        "doomed": lambda sink, run: run.start(logs.filter(fault), sink),
    }
    with pytest.raises(PySparkException, match="on purpose"):
        rig.run(StopCondition.STOPPED).start_branches(
            branches, AppendTable(rig.path("out"))
        ).wait()
    assert not spark.streams.active


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable, words.totals_table])
def test_table_rejects_batches_from_new_checkpoint(spark, rig, kind):
    for batch_id in (0, 1):
        kind(rig.path("table")).write(make_word_count_df(spark, "a"), batch_id)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        kind(rig.path("table")).write(make_word_count_df(spark, "b"), 0)


@pytest.mark.parametrize(
    "start", [log_filters.start_flagging, log_errors.start_throttled_alerts]
)
def test_table_with_single_batch_rejects_new_checkpoint(rig, start):
    stream = rig.feed("log_messages").send(message("ERROR")).stream()
    start(stream, AppendTable(rig.path("table")), rig.run()).wait()
    with pytest.raises(RuntimeError, match="another checkpoint"):
        start(
            stream,
            AppendTable(rig.path("table")),
            RunConfig(rig.path("other checkpoint")),
        )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(make_word_count_df(spark, "a"), "words").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_fallback_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None

"""Tests for out-of-order, duplicate and late rows, and for lookup tables that change mid-run."""

import random
import time
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, when

from streamwatch.jobs import (
    log_errors,
    log_filters,
    merchant_watch,
    order_counts,
    order_lateness,
    order_ledger,
    order_pairs,
    pages,
)
from streamwatch.streaming.memory import get_late_rows_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import SnapshotTable
from tests.support import (
    RecordingSink,
    at,
    as_multiset,
    make_df,
    message,
    order,
    make_order_message,
    rows,
)

END = StopCondition.END_OF_INPUT


def read_late_rows(harness, *columns):
    return rows(get_late_rows_table(harness.run()).read(harness.spark), *columns)


def test_merchant_monitor_picks_up_snapshot_updates(spark, rig):
    feed = rig.feed("order_messages")
    sink = RecordingSink("window_start", "group_by", "cnt")
    snapshot = SnapshotTable(rig.path("watched"))
    merchant_ids = ["m0", "m1", "m2", "m3"]
    job = order_counts.start_merchant_monitor(
        feed.stream(), snapshot.read, sink, rig.run(END)
    )
    for hour, monitored_id in enumerate(merchant_ids):
        snapshot.put(make_df(spark, "merchant_filter", [(1, "1", monitored_id)]))
        feed.send(
            *(
                make_order_message("o", "1", 3600 * hour, merchant_id=merchant_id)
                for merchant_id in merchant_ids
            )
        )
        job.catch_up()
    job.wait()
    assert sink.news() == as_multiset(
        *(
            (3600 * hour, merchant_id, 1)
            for hour, merchant_id in enumerate(merchant_ids)
        )
    )


def test_rule_added_mid_run_triggers_alert(rig):
    feed = rig.feed("log_messages")
    sink = RecordingSink("msg_offset", "rule_id")
    rules = rig.feed("log_rules").send((1, "contains", "disk"))
    job = log_filters.start_rule_alerts(
        feed.stream(), rules.read, sink, rig.run(StopCondition.STOPPED)
    )
    for offset in range(2):
        feed.send(message("disk full", offset=offset))
        job.catch_up()
        rules.send((2, "like", "%full"))
    assert sink.news() == as_multiset((0, 1), (1, 1), (1, 2))


def test_duplicates_behind_watermark_are_stored_and_counted_as_late(rig, caplog):
    step = rig.stepper("order_events", order_ledger.start_deduplication, "id")
    event = order("resent", "1", 0)
    assert step(event, order("ahead", "1", 600)) == as_multiset(("resent",), ("ahead",))
    assert step(event) + step(event, event) == as_multiset()
    assert read_late_rows(rig, "id") == as_multiset(*[("resent",)] * 3)
    assert "batch 2 set 2 late rows aside" in caplog.text


def test_out_of_order_polls_are_deduplicated_across_days(rig):
    polls = [
        (n, 1, "https://pages.test/", at(3601 * n), 200, "news" * (n % 2))
        for n in range(90)
    ]
    shuffled_polls = random.Random(0).sample(polls * 2, 2 * len(polls))
    start = partial(pages.start_keyword_alerts, phrase="news", subject="It is out")
    step = rig.stepper("page_polls", start, "poll_id")
    output = (
        step()
        + step(*shuffled_polls[:60])
        + step(*shuffled_polls[60:120])
        + step(*shuffled_polls[120:])
    )
    assert output == as_multiset(*((n,) for n in range(90)))


def test_out_of_order_event_prevents_false_inactivity_alert(rig):
    merchants = rig.feed("merchant_filter").send((1, "1", "m1"))

    def start(orders, sink, run):
        return merchant_watch.start_silence_watch(orders, merchants.read, sink, run)

    step = rig.stepper("order_events", start)
    assert step(order("a", "1", 0), order("b", "1", 1810)) == as_multiset()
    assert step(order("c", "1", 1795), order("d", "1", 2000)) == as_multiset()
    assert step(order("e", "1", 5), until=END) == as_multiset()
    assert read_late_rows(rig) == as_multiset(("m1", 5))


def test_out_of_order_error_starts_cooldown(rig):
    step = rig.stepper("log_messages", log_errors.start_throttled_alerts)
    assert step(message("ERROR", 20)) == as_multiset()
    assert step(message("ERROR", 0), message("ERROR", 310)) == as_multiset((None, 0, 2))
    assert step(message("fine", 341)) == as_multiset((None, 310, 1))


def test_splitting_day_across_batches_preserves_finalized_counts(spark, rig):
    feed = rig.feed("order_events")
    table = order_lateness.tally_table(rig.path("tallies"))

    def run_and_read_counts(*orders):
        stream = feed.send(*orders).stream()
        order_lateness.start_late_drop(stream, table, rig.run(), RecordingSink()).wait()
        finalized_df = order_lateness.closed_tallies(table.read(spark))
        return rows(finalized_df, "window_start", "cnt", "dropped")

    assert (
        run_and_read_counts(order("a", "1", 10), order("b", "1", 900)) == as_multiset()
    )
    assert run_and_read_counts(
        order("c", "1", 20), order("next day", "1", 86_400)
    ) == as_multiset((0, 2, 0))
    assert run_and_read_counts(order("straggler", "1", 30)) == as_multiset((0, 2, 1))


def test_progress_report_accounts_for_every_message(rig):
    report_sink = RecordingSink()
    start = partial(order_counts.start_reporting_monitor, report=report_sink)
    step = rig.stepper("order_messages", start, "window_start", "cnt")
    assert step(message("no order")) == as_multiset()
    assert report_sink.news() == as_multiset((0, 1, 1, 0, None, 0, 0, 0, 0))
    assert step(
        *(make_order_message("o", "1", seconds) for seconds in (1, 2, 90))
    ) == as_multiset((0, 2))
    assert report_sink.news() == as_multiset((0, 3, 0, 0, 60, 1, 2, 1, 1))
    assert (
        step(make_order_message("late", "1", 59), make_order_message("o", "2", 60))
        == as_multiset()
    )
    assert report_sink.news() == as_multiset((0, 2, 0, 1, 60, 0, 0, 2, 2))


@pytest.mark.parametrize("spacing_micros", [0, 1000])
def test_pairing_hot_key_without_matches_finishes_within_time_limit(
    spark, rig, spacing_micros
):
    feed = rig.feed("order_events")
    sink = RecordingSink()
    is_request = col("id") < 50_000
    micros = col("id") % 50_000 * spacing_micros + when(
        is_request, 60_000_000
    ).otherwise(0)
    skewed_df = spark.range(100_000).select(
        lit("hot").alias("id"),
        when(is_request, "1").otherwise("2").alias("state"),
        timestamp_micros(micros + 600_000_000).alias("trade_time"),
        col("id").cast("string").alias("merchant_id"),
    )
    skewed_df.write.mode("append").parquet(str(feed.folder))
    start_time = time.monotonic()
    order_pairs.start_pairing(feed.stream(), sink, rig.run()).wait()
    assert sink.news() == as_multiset()
    assert time.monotonic() - start_time < 30

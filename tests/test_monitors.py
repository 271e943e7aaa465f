"""Test the order monitors per micro-batch: window finalization, late data and state retention."""

import json
from decimal import Decimal

import pytest

from streamwatch.jobs import (
    merchant_watch,
    order_counts,
    order_intake,
    order_lateness,
    order_ledger,
    order_pairs,
    order_rates,
    topics,
)
from streamwatch.streaming.memory import get_late_rows_table
from streamwatch.streaming.progress import ProgressLogger
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import SnapshotTable
from tests.awkward import make_edge_case_tables
from tests.support import (
    RecordingSink,
    at,
    eventually,
    as_multiset,
    make_df,
    message,
    order,
    make_order_message,
    rows,
)

COUNT_COLUMNS = ("window_start", "group_by", "state", "cnt")

BATCHES = [
    [
        make_order_message("o1", "1", 10),
        make_order_message("o1", "2", 40),
        make_order_message("o2", "1", 59, merchant_id="m2"),
        message(""),
    ],
    [
        make_order_message("o2", "2", 60, merchant_id="m2"),
        make_order_message("o3", "1", 300, bank_no="b2"),
    ],
    [
        make_order_message("o3", "2", 20, bank_no="b2"),
        make_order_message("o4", "1", 250, merchant_id="m3"),
        message("not json"),
    ],
    [make_order_message("o9", "1", 600)],
]


@pytest.fixture
def merchants():
    filter_rows = [
        (1, "1", "m1"),
        (2, "1", "m1"),
        (3, "0", "m2"),
        (4, "1", "m3"),
        (5, "1", None),
    ]
    return lambda session: make_df(session, "merchant_filter", filter_rows)


def test_order_is_late_only_after_its_window_closes(rig):
    step = rig.stepper(
        "order_messages", order_counts.start_bank_monitor, *COUNT_COLUMNS
    )
    assert step(*BATCHES[0]) == as_multiset()
    assert step(*BATCHES[1]) == as_multiset(
        (0, "b1", "1", 2), (0, "b1", "2", 1), (60, "b1", "2", 1)
    )
    assert step(*BATCHES[2]) == as_multiset()
    assert step(*BATCHES[3]) == as_multiset((240, "b1", "1", 1), (300, "b2", "1", 1))
    assert step(until=StopCondition.END_OF_INPUT) == as_multiset((600, "b1", "1", 1))
    for stop_condition in StopCondition:
        with pytest.raises(RuntimeError, match="finished"):
            step(make_order_message("o10", "1", 900), until=stop_condition)


def test_dropping_late_orders_is_logged(spark, rig, caplog):
    step = rig.stepper("order_messages", order_counts.start_bank_monitor)
    listener = ProgressLogger()
    step(make_order_message("new", "1", 900))
    spark.streams.addListener(listener)
    try:
        step(make_order_message("old", "1", 0))
        assert eventually(lambda: "dropped at least 1 late rows" in caplog.text)
    finally:
        spark.streams.removeListener(listener)


def test_duplicate_merchant_entry_doubles_counts_and_closed_windows_are_evicted(
    rig, merchants
):
    source = rig.feed("order_messages")
    sink = RecordingSink(*COUNT_COLUMNS)
    run = rig.run(StopCondition.STOPPED)
    job = order_counts.start_merchant_monitor(source.stream(), merchants, sink, run)
    for batch in BATCHES:
        source.send(*batch)
        job.catch_up()
    assert sink.news() == as_multiset(
        (0, "m1", "1", 2), (0, "m1", "2", 2), (240, "m3", "1", 1), (300, "m1", "1", 2)
    )
    assert rows(
        get_late_rows_table(run).read(rig.spark), *COUNT_COLUMNS
    ) == as_multiset((0, "m1", "2", 2))
    assert rows(rig.remembered(), *COUNT_COLUMNS) == as_multiset((600, "m1", "1", 2))


@pytest.mark.parametrize(
    ("all_orders", "closed"), [(False, []), (True, [(0, "m3", "1", 1)])]
)
def test_unmonitored_orders_advance_watermark_only_when_enabled(
    rig, merchants, all_orders, closed
):
    def start_job(messages_df, sink, run):
        return order_counts.start_merchant_monitor(
            messages_df, merchants, sink, run, all_orders
        )

    step = rig.stepper("order_messages", start_job, *COUNT_COLUMNS)
    monitored_order = make_order_message("o1", "1", 10, merchant_id="m3")
    emitted_rows = step(
        monitored_order, make_order_message("o2", "1", 900, merchant_id="m2")
    )
    assert emitted_rows == as_multiset(*closed)
    flushed_rows = step(
        make_order_message("o3", "1", 900, merchant_id="m3"),
        until=StopCondition.END_OF_INPUT,
    )
    assert emitted_rows + flushed_rows == as_multiset(
        (0, "m3", "1", 1), (900, "m3", "1", 1)
    )


def test_published_counts_resume_without_loss_or_duplicates(rig, merchants):
    def start_job(messages_df, sink, run):
        return order_counts.start_publishing(messages_df, merchants, sink, run)

    step = rig.stepper("order_messages", start_job)
    assert step(make_order_message("o1", None, 10, term_type="网页")) == as_multiset()
    window_prefix = '{"window":{"start":"2024-03-10T00:00:00.000Z","end":"2024-03-10T00:01:00.000Z"}'
    assert step(make_order_message("o2", "1", 90)) == as_multiset(
        (
            window_prefix
            + ',"groupBy":"b1","term_type":"网页","count":1,"groupByType":"bank_no"}',
        ),
        (
            window_prefix
            + ',"groupBy":"m1","term_type":"网页","count":2,"groupByType":"merchant_id"}',
        ),
    )
    [(payload,)] = step(make_order_message("o3", "1", 900, merchant_id="m2")).elements()
    assert json.loads(payload)["groupByType"] == "bank_no"


def test_success_code_and_alert_thresholds_are_configurable(spark):
    orders_df = make_df(
        spark, "order_events", [order("o", state, 5) for state in [*"1127", None]]
    )
    assert rows(
        order_rates.success_rates(orders_df, "1"), "success_rate"
    ) == as_multiset((0.4,))
    assert order_rates.sliding_alerts(orders_df).isEmpty()
    alerts_df = order_rates.sliding_alerts(orders_df, least_requests=2, ratio=0.6)
    assert rows(alerts_df, "window_start") == as_multiset(
        (-240,), (-180,), (-120,), (-60,), (0,)
    )


def test_pairing_handles_out_of_order_events_and_evicts_expired_state(rig):
    source = rig.feed("order_events")
    sink = RecordingSink("id", "wait_seconds")
    run = rig.run(StopCondition.STOPPED)
    job = order_pairs.start_pairing(source.stream(), sink, run)
    source.send(order("a", "1", 0), order("b", "2", 20), order("c", "1", 0))
    job.catch_up()
    source.send(order("a", "2", 120), order("b", "1", 20), order("c", "2", 120.000001))
    job.catch_up()
    source.send(order("d", "1", 9000), order("e", "2", 9000))
    job.catch_up()
    assert sink.news() == as_multiset(("a", 120), ("b", 0))
    assert rows(rig.remembered(), "id") == as_multiset(("d",), ("e",))
    source.send(order("d", "2", 9001), order("e", "1", 8969))
    job.catch_up()
    assert sink.news() == as_multiset(("d", 1))
    assert rows(get_late_rows_table(run).read(rig.spark), "id") == as_multiset(("e",))


def test_timeout_is_emitted_only_after_both_watermarks_pass_deadline(rig):
    step = rig.stepper("order_events", order_pairs.start_timeouts, "id", "deadline")
    assert (
        step(order("a", "1", 0), order("a", "1", 0), order("b", "1", 0))
        == as_multiset()
    )
    assert (
        step(order("c", "1", 500), order("x", "2", 150), order("a", "3", 5))
        == as_multiset()
    )
    assert step(order("b", "2", 120), order("y", "2", 151)) == as_multiset(
        ("a", 120), ("a", 120)
    )
    assert step(order("z", "2", 900), order("too late", "1", 0)) == as_multiset()


def test_pair_counts_are_emitted_once_per_window(rig):
    columns = ("window_start", "pairs", "mean_wait_seconds", "max_wait_seconds")
    step = rig.stepper("order_events", order_pairs.start_pair_counts, *columns)
    assert (
        step(order("a", "1", 0), order("a", "1", 30), order("a", "2", 40))
        == as_multiset()
    )
    assert step(order("b", "1", 95), order("a", "2", 130)) == as_multiset(
        (0, 2, 25, 40)
    )
    assert step(order("a", "2", 50), until=StopCondition.END_OF_INPUT) == as_multiset(
        (120, 1, 100, 100)
    )


def test_deduplication_drops_resent_events_and_retains_state_within_watermark(rig):
    step = rig.stepper("order_events", order_ledger.start_deduplication, "id")
    old_event = order("old", "1", 69)
    recent_event = order(None, None, 70, money=Decimal(1))
    assert step(
        old_event, old_event, recent_event, order("new", "1", 100)
    ) == as_multiset(("old",), (None,), ("new",))
    assert step(old_event, {**recent_event, "arrival_time": at(999)}) == as_multiset()
    assert rows(rig.remembered(), "id") == as_multiset((None,), ("new",))


def test_late_orders_go_to_side_output_without_changing_finalized_counts(rig):
    dropped_sink = RecordingSink("id")

    def start_job(orders_df, sink, run):
        return order_lateness.start_late_drop(orders_df, sink, run, dropped_sink)

    step = rig.stepper("order_events", start_job, "window_start", "cnt", "dropped")
    assert step(order("a", "1", 10), order("b", "1", 100)) == as_multiset(
        (0, 1, 0), (60, 1, 0)
    )
    next_day_arrivals = [
        order(order_id, "1", 60 - i, arrival_time=at(86_400))
        for i, order_id in enumerate("cd")
    ]
    assert step(*next_day_arrivals) == as_multiset((0, 0, 1), (60, 1, 0))
    assert dropped_sink.news() == as_multiset(("d",))


def test_repair_backfills_late_counts_and_is_idempotent(spark, rig):
    timestamps = [(0, 89), (0, 90), (60, 60), (120, 9000)]
    events = [
        order("o", None, event_time, arrival_time=at(arrival_time))
        for event_time, arrival_time in timestamps
    ]
    orders_df = make_df(spark, "order_events", events)
    table = order_lateness.repairable_counts_table(rig.path("counts"))
    order_lateness.store_on_time_counts(orders_df, table)
    for _ in range(2):
        corrections_df = order_lateness.repair_counts(orders_df, table)
        assert rows(
            corrections_df, "window_start", "old_cnt", "new_cnt", "change_kind"
        ) == as_multiset((0, 1, 2, "update"), (120, 0, 1, "insert"))
    stored_rows = rows(table.read(spark), "window_start", "on_time", "late")
    assert stored_rows == as_multiset((0, 1, 1), (60, 1, 0), (120, 0, 1))


def test_running_monitor_applies_filter_edits_without_changing_earlier_counts(
    spark, rig
):
    order_source = rig.feed("order_messages")
    edit_source = rig.feed("merchant_filter_edits")
    filter_source = rig.feed("merchant_filter").send((1, "1", "m1"))
    table = merchant_watch.live_counts_table(rig.path("counts"))
    job = merchant_watch.start_live_monitor(
        order_source.stream(),
        filter_source.read,
        table,
        rig.run(StopCondition.STOPPED),
        edit_source.read,
    )
    messages = [
        make_order_message("o", "1", 5, merchant_id=merchant)
        for merchant in ("m1", "m2")
    ]
    order_source.send(*messages)
    job.catch_up()
    edit_source.send(
        (1, at(3700), "update", 1, "1", "m2"), (2, at(3800), "insert", 2, "1", "m2")
    )
    order_source.send(*({**msg, "broker_time": at(3900)} for msg in messages))
    job.catch_up()
    assert rows(table.read(spark), "merchant_id", "cnt") == as_multiset(
        ("m1", 1), ("m2", 2)
    )


def test_running_monitor_reloads_replaced_snapshot(spark, rig):
    source = rig.feed("order_messages")
    sink = RecordingSink("merchant_id", "cnt")
    snapshot = SnapshotTable(rig.path("watched"))
    run = rig.run(StopCondition.STOPPED)
    job = merchant_watch.start_live_monitor(source.stream(), snapshot.read, sink, run)
    for monitored_merchant in ("m1", "m2"):
        snapshot.put(make_df(spark, "merchant_filter", [(1, "1", monitored_merchant)]))
        source.send(
            *(
                make_order_message("o", "1", 5, merchant_id=merchant)
                for merchant in ("m1", "m2")
            )
        )
        job.catch_up()
        assert sink.news() == as_multiset((monitored_merchant, 1))


def test_validation_routes_each_message_once_and_preserves_raw_bytes(rig):
    step = rig.stepper(
        "order_messages", order_intake.start_validation, "msg_value", "route"
    )
    valid_message = make_order_message("o", "1", 0)
    # The second payload is deliberately corrupt.
    assert step(valid_message, message(b"\xff{"), message(None)) == as_multiset(
        (valid_message["msg_value"], "valid"),
        (b"\xff{", "quarantine"),
        (None, "quarantine"),
    )


def test_streaming_decode_matches_batch_decode(rig):
    source = rig.feed("order_messages").send(*make_edge_case_tables()["order_messages"])
    sink = RecordingSink()
    rig.run().start(order_intake.decode_orders(source.stream()), sink).wait()
    assert sink.news() == rows(order_intake.decode_orders(source.read()))


def test_health_board_updates_while_one_topic_is_idle(spark, rig):
    order_source = rig.feed("order_messages")
    log_source = rig.feed("log_messages")
    table = topics.health_table(rig.path("health"))
    for error_count in (1, 2):
        log_source.send(message("ERROR", error_count))
        topics.start_health_counts(
            order_source.stream(), log_source.stream(), table, rig.run()
        ).wait()
        health_df = topics.health_board(table.read(spark))
        assert rows(health_df) == as_multiset(
            (0, 0, 0, 0, None, error_count, error_count)
        )


def test_inactivity_alert_is_emitted_before_merchant_activity_resumes(rig, merchants):
    def start_job(orders_df, sink, run):
        return merchant_watch.start_silence_watch(orders_df, merchants, sink, run)

    step = rig.stepper("order_events", start_job)
    assert (
        step(order("a", "1", 0), order("b", "1", 1830, merchant_id=None))
        == as_multiset()
    )
    assert step(order("c", "1", 1831, merchant_id="m2")) == as_multiset(("m1", 0, None))
    assert (
        step(order("d", "1", 5000, merchant_id="m2"), order("a", "1", 0))
        == as_multiset()
    )
    assert step(order("e", "1", 5001)) == as_multiset()
    assert step(order("f", "1", 5032)) == as_multiset(("m1", 0, 5001))

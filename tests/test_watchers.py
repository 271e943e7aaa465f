"""Batch-by-batch tests for the log, text, CSV and page jobs. All log lines are synthetic."""

import json
import time
from collections import Counter
from functools import partial

import pytest

from streamwatch import folders
from streamwatch.jobs import (
    log_errors,
    log_filters,
    log_templates,
    pages,
    people,
    words,
)
from streamwatch.sources.lines import stream_people_folder, stream_text_folder
from streamwatch.streaming.memory import get_late_rows_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import SnapshotTable
from streamwatch.workspace import shared_folder
from tests.support import (
    RecordingSink,
    at,
    eventually,
    as_multiset,
    make_df,
    write_file_atomically,
    message,
    rows,
)


def test_filter_uses_custom_pattern(rig):
    step = rig.stepper(
        "log_messages", partial(log_filters.start_filter, pattern="WARN%")
    )
    output = step(message(b"WARN \xff", key="web"), message("no WARN"), message(None))
    assert output == as_multiset(("web", "WARN \ufffd"))


def test_extracts_json_field_from_message_key(rig):
    start = partial(log_filters.start_member_extraction, member="a.b", part="msg_key")
    step = rig.stepper("log_messages", start)
    output = step(
        message("plain", offset=4, key='{"a.b":1.50}'), message('{"a.b":2}', key="web")
    )
    assert output == as_multiset(("events", 0, 4, "1.50"))


def test_consumer_group_resumes_from_latest_commit_and_commits_new_offsets(spark, rig):
    commit_history = [("g", 0, 9, at(0)), ("g", 0, 4, at(1)), ("other", 1, 0, at(2))]
    commits = make_df(spark, "log_commits", commit_history)
    offsets_sink = RecordingSink("consumer_group", "partition_id", "next_offset")
    feed = rig.feed("log_messages")
    sink = RecordingSink()

    def step(*messages):
        stream = feed.send(*messages).stream()
        start = partial(
            log_filters.start_resumed_flagging, group="g", backlog=feed.read()
        )
        start(stream, commits, sink, rig.run(), offsets_sink).wait()
        return sink.news()

    backlog = [
        message("error", offset=3),
        message("errors", offset=5),
        message("x", partition=1),
    ]
    assert step(*backlog) == as_multiset((0, 5, True))
    assert offsets_sink.news() == as_multiset(("g", 0, 6))
    new_messages = [
        message(None, offset=6, partition=partition) for partition in range(3)
    ]
    assert step(*new_messages) == as_multiset((0, 6, None), (1, 6, None), (2, 6, None))
    assert offsets_sink.news() == as_multiset(("g", 0, 7), ("g", 1, 7), ("g", 2, 7))


def test_non_error_messages_advance_watermark_and_close_burst(rig):
    step = rig.stepper("log_messages", log_errors.start_bursts)
    assert step(message("ERROR", 0)) == as_multiset()
    assert step(message("ERROR", 60), message("fine", 140, key="web")) == as_multiset()
    assert step(message("fine", 160, key="web")) == as_multiset((None, 0, 60, 2))


def test_alert_cooldown_survives_restart(rig):
    step = rig.stepper("log_messages", log_errors.start_throttled_alerts)
    first = step(
        message("ERROR", 10), message("ERROR", 20, key="web"), message("fine", 51)
    )
    assert first == as_multiset((None, 10, 1), ("web", 20, 1))
    second = step(message("ERROR", 309), message("ERROR", 5), message("fine", 340))
    assert second == as_multiset((None, 10, 2))
    assert rows(get_late_rows_table(rig.run()).read(rig.spark)) == as_multiset(
        (None, 5, 1)
    )
    assert step(message("ERROR", 310), until=StopCondition.END_OF_INPUT) == as_multiset(
        (None, 310, 1)
    )


def test_emits_only_new_templates(spark, rig):
    def process_lines(*lines):
        return step(*map(message, lines))

    step = rig.stepper(
        "log_messages", log_templates.start_template_watch, "template", "lines"
    )
    names = ["ann", "bob", "cy", "dee", "eve"]
    initial_entries = set(folders.list_names(spark, shared_folder(spark)))
    assert process_lines(
        *(f"INFO user {name} paid {n}.50 at 10:0{n}" for n, name in enumerate(names)),
        *(
            f"{level} disk full"
            for level in ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
        ),
        None,
        " \n",
    ) == as_multiset(
        ("INFO user <*> paid <*> at <*>", 5),
        *(
            (f"{level} disk full", 1)
            for level in ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
        ),
    )
    new_templates = process_lines(
        "INFO user zed paid 7 at 11:30",
        "ERROR disk full",
        '{"retry":3}',
        "node x9 gone",
    )
    assert new_templates == as_multiset(("retry: <*>", 1), ("node <*> gone", 1))
    assert set(folders.list_names(spark, shared_folder(spark))) == initial_entries


def test_rare_line_reuses_variable_fields_learned_from_common_lines(rig):
    step = rig.stepper(
        "log_messages", log_templates.start_template_watch, "template", "lines"
    )
    common_messages = [
        message(f"WARN [{service}] slow mode=safe") for service in "abcde"
    ]
    assert step(*common_messages, message("WARN [a] out of ink")) == as_multiset(
        ("WARN [<*>] slow mode=safe", 5), ("WARN [<*>] out of ink", 1)
    )
    assert step(
        message("WARN [f] out of ink"), message("WARN [g] on fire")
    ) == as_multiset(("WARN [<*>] on fire", 1))


def test_detects_new_template_and_ignores_variants_of_known_templates(rig):
    step = rig.stepper(
        "log_messages", log_templates.start_template_watch, "template", "lines"
    )
    names = ["ann", "bob", "cy", "dee", "eve", "fay"]
    text_lines = [f"ERROR deadlock on table {name}" for name in names]
    json_lines = [
        json.dumps(
            {
                "level": "WARN",
                "ctx": {"name": name},
                "msg": f"volume {name} is nearly full",
            }
        )
        for name in names
    ]
    assert step(*map(message, text_lines + json_lines)) == as_multiset(
        ("ERROR deadlock on table <*>", 6), ("WARN volume <*> is nearly full", 6)
    )
    variants = [
        b"ERROR deadlock on table gus \xff\xfe",
        "ERROR deadlock on ta",
        "WARN volume 7 is",
    ]
    variants.append(
        "2024-03-10 00:00:01.250 WARN [store] volume 7 is nearly full again"
    )
    unseen_line = "ERROR certificate of gus has expired"
    assert step(*map(message, [*variants, unseen_line])) == as_multiset(
        (unseen_line, 1)
    )


@pytest.mark.parametrize("early", [False, True])
def test_processing_time_window_fires_without_new_input(spark, rig, early):
    write_file_atomically(rig.folder / "lines", "a b a\n\n")
    lines = stream_text_folder(spark, rig.path("lines"))
    sink = RecordingSink()
    words.start_wall_clock_counts(
        lines, sink, rig.run(StopCondition.STOPPED), 3600 if early else 1, early
    )
    assert eventually(lambda: sink.delivered)
    time.sleep(2.5)
    emitted_rows = list(sink.news().elements())
    assert Counter(row[2:] for row in emitted_rows) == as_multiset(
        ("a", 2), ("b", 1), ("", 1)
    )
    assert early or at(emitted_rows[0][1]).timestamp() <= time.time()


def test_top_words_are_recomputed_when_window_receives_more_rows(rig):
    start = partial(words.start_top_words, size=2)
    step = rig.stepper("text_lines", start, "window_start", "place", "word", "cnt")
    first = step((1, at(0), "x"), (1, at(60), "b b a c"))
    assert first == as_multiset((0, 1, "x", 1), (60, 1, "b", 2), (60, 2, "a", 1))
    assert step((1, at(61), "c  c")) == as_multiset((60, 1, "c", 3), (60, 2, "b", 2))


def test_detects_emerging_heavy_hitter_with_bounded_state(rig):
    step = rig.stepper("text_lines", partial(words.start_frequent_words, one_in=5))
    rare_word_lines = [
        " ".join(f"w{batch}-{n}" for n in range(100)) for batch in range(3)
    ]
    assert [
        word for word, _, _ in step((1, at(0), rare_word_lines[0] + " early" * 30))
    ] == ["early"]
    assert step((1, at(1), rare_word_lines[1] + " late")) == as_multiset()
    [(word, estimate, total)] = step((1, at(2), rare_word_lines[2] + " late" * 89))
    assert (word, total) == ("late", 420) and 0 <= 90 - estimate <= total / 20
    assert rig.remembered().count() <= 21


def test_name_counts_for_both_scopes_are_complete_after_each_file(spark, rig):
    def read_counts(scope):
        return rows(table.branch(scope).read(spark), "window_start", "name", "cnt")

    folder = rig.folder / "people"
    table = SnapshotTable(rig.path("counts"))
    write_file_atomically(
        folder, "bob,30,2024-03-10 00:01:00\namy,bad,2024-03-10 09:10:00\nshort,40\n"
    )
    people_df = stream_people_folder(spark, str(folder))
    job = people.start_name_counts(people_df, table, rig.run(StopCondition.STOPPED))
    job.catch_up()
    assert read_counts("all") == as_multiset((0, "bob", 1), (33_000, "amy", 1))
    write_file_atomically(folder, "bob,20,2024-03-10 00:09:59\r\namy,21,notatime\r\n")
    job.catch_up()
    assert read_counts("all") == as_multiset((0, "bob", 2), (33_000, "amy", 1))
    assert read_counts("age_over_20") == as_multiset((0, "bob", 1))
    job.queries[0].stop()
    job.wait()
    assert not job.queries[1].isActive


def test_name_counts_use_custom_delimiter_and_filters(spark, rig):
    write_file_atomically(
        rig.folder / "people",
        "Lee, Al;9;2024-03-10 00:01:00\nbob;30;2024-03-10 00:01:00\n",
    )
    people_df = stream_people_folder(spark, rig.path("people"), ";")
    sink = RecordingSink("scope", "name")
    people.start_name_counts(
        people_df, sink, rig.run(), scopes={"children": "age < 18"}
    ).wait()
    assert sink.news() == as_multiset(("children", "Lee, Al"))


def test_loads_each_file_once_and_quarantines_malformed_lines(spark, rig):
    lines = [(1, 1, at(0), "bob,30,"), (1, 2, at(0), "oops"), (2, 1, at(0), "amy,,")]
    for num_lines in (2, 3, 3):
        raw_df = make_df(spark, "people_csv_lines", lines[:num_lines])
        loaded_df = people.load_new_files(
            raw_df, people.people_table(rig.path("people"))
        )
    assert rows(loaded_df, "name", "raw_text", "quarantined") == as_multiset(
        ("bob", None, False), ("oops", "oops", True), ("amy", None, False)
    )


def make_poll_row(poll_id, html, status=200):
    return poll_id, 1, "https://pages.test/", at(300 * poll_id), status, html


def test_each_poll_is_recorded_once_as_alert_or_no_match(rig):
    start = partial(pages.start_keyword_alerts, phrase="news", subject="It is out")
    step = rig.stepper("page_polls", start, "poll_id", "outcome", "subject")
    first = step(
        make_poll_row(1, "ne<b>ws"),
        make_poll_row(2, None, None),
        make_poll_row(3, "<!-- news -->", 500),
    )
    assert first == as_multiset(
        (1, "no_match", None), (2, "no_match", None), (3, "alert", "It is out")
    )
    second = step(make_poll_row(3, "<!-- news -->", 500), make_poll_row(4, "news"))
    assert second == as_multiset((4, "alert", "It is out"))


def test_failed_and_late_polls_do_not_trigger_change_alerts(rig):
    start = partial(pages.start_change_alerts, phrase="news")
    step = rig.stepper("page_polls", start, "poll_id", "change_kind")
    assert step(
        make_poll_row(1, ""), make_poll_row(3, "news"), make_poll_row(4, "news")
    ) == as_multiset((3, "appeared"))
    assert (
        step(
            make_poll_row(2, ""),
            make_poll_row(5, "", 500),
            make_poll_row(6, "more news"),
        )
        == as_multiset()
    )
    assert step(make_poll_row(7, ""), until=StopCondition.END_OF_INPUT) == as_multiset(
        (7, "vanished")
    )
    assert rows(
        get_late_rows_table(rig.run()).read(rig.spark), "poll_id"
    ) == as_multiset((2,))


def test_change_is_reported_immediately_with_zero_allowed_lateness(rig):
    feed = rig.feed("page_polls").send(make_poll_row(1, "news"))
    sink = RecordingSink("poll_id", "change_kind")
    pages.start_change_alerts(feed.stream(), sink, rig.run(lateness=0), "news").wait()
    assert sink.news() == as_multiset((1, "appeared"))


def test_poll_health_counts_across_blocks_minutes_and_failed_polls(spark):
    fetches = [(0, 1, "a"), (0, 2, "b"), (0, 5000, None), (0, 9000, "b"), (30, 3, "a")]
    fetches += [(629, 4, None), (1229, 5, "a"), (1229, 5, "a"), (2200, 0, "c")]
    schema = "fetched_at timestamp, poll_id bigint, html string, url string"
    records = [
        (at(seconds), poll, html, f"u{poll}", 7, 200) for seconds, poll, html in fetches
    ]
    polls = make_df(spark, f"{schema}, page_id bigint, http_status int", records)
    assert rows(pages.poll_health(polls)) == as_multiset((7, "u0", 8, 2, 3, 3))

"""A job restarted between batches produces the same result as a single run over all the input."""

import random
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

import pytest

from streamwatch.catalog import JOBS
from streamwatch.jobs import merchant_table, order_intake, order_lateness, topics
from streamwatch.plans.replay import ReplayContext
from streamwatch.plans.statements import load_statements
from streamwatch.plans.texts import ALERT_SUBJECT, WATCHED_PHRASE
from streamwatch.streaming.runs import ALLOWED_LATENESS_SECONDS, StopCondition
from streamwatch.streaming.sinks import FormatSink
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_same_table, connect_duckdb
from tests.support import MIDNIGHT, StreamHarness, make_arrow_table, run_concurrently

NUM_RUNS = 3


@dataclass(frozen=True)
class RestartScenario:
    """A job, its streaming and static input tables by parameter name, and a view of its output.

    Records arrive ordered by the ``time`` column plus a random delay of up to ``overtaking``
    seconds (the allowed lateness by default). Without a time column they arrive unsorted.
    """

    job: str
    streams: dict[str, str]
    time: str | None = None
    reads: dict[str, str] = field(default_factory=dict)
    options: dict[str, object] = field(default_factory=dict)
    until: StopCondition = StopCondition.CAUGHT_UP
    view: Callable = lambda df: df
    overtaking: int = ALLOWED_LATENESS_SECONDS


ORDER_INPUTS = {"orders": "order_events"}
ORDER_TOPIC_INPUTS = {"messages": "order_messages"}
LOG_TOPIC_INPUTS = {"messages": "log_messages"}
BOTH_TOPIC_INPUTS = {"orders": "order_messages", "logs": "log_messages"}
LINE_INPUTS = {"lines": "text_lines"}
POLL_INPUTS = {"polls": "page_polls"}
MERCHANT_INPUTS = {"merchants": "merchant_filter"}
END = StopCondition.END_OF_INPUT

RESTART_SCENARIOS = {
    "order_counts_all_dimensions": RestartScenario(
        "key_counts", ORDER_INPUTS, "trade_time"
    ),
    "minute_counts_hourly_rollup": RestartScenario(
        "hourly_rollup", ORDER_INPUTS, "trade_time"
    ),
    "order_success_rate": RestartScenario("success_rates", ORDER_INPUTS, "trade_time"),
    "sliding_success_alerts": RestartScenario(
        "sliding_alerts", ORDER_INPUTS, "trade_time"
    ),
    "smoothed_success_rate": RestartScenario(
        "smoothed_rates", ORDER_INPUTS, "trade_time", until=END
    ),
    "request_completion_pairs": RestartScenario(
        "pair_orders", ORDER_INPUTS, "trade_time"
    ),
    "paired_window_counts": RestartScenario(
        "pair_counts", ORDER_INPUTS, "trade_time", until=END
    ),
    "unanswered_requests": RestartScenario(
        "request_timeouts", ORDER_INPUTS, "trade_time"
    ),
    "order_dedup_stream": RestartScenario(
        "deduplicate_orders", ORDER_INPUTS, "trade_time"
    ),
    "order_status_upsert": RestartScenario("order_status", ORDER_INPUTS),
    "merchant_silences": RestartScenario(
        "silences",
        ORDER_INPUTS,
        "trade_time",
        {"load_merchants": "merchant_filter"},
        until=END,
    ),
    "late_drop_window_counts": RestartScenario(
        "late_orders",
        ORDER_INPUTS,
        "arrival_time",
        options={"dropped": FormatSink("noop")},
        until=END,
        view=order_lateness.closed_tallies,
        overtaking=0,
    ),
    "order_merchant_join": RestartScenario(
        "enrich_orders", ORDER_TOPIC_INPUTS, reads=MERCHANT_INPUTS
    ),
    "order_quarantine": RestartScenario(
        "validate_orders", ORDER_TOPIC_INPUTS, view=order_intake.quarantine_report
    ),
    "order_topic_archive": RestartScenario(
        "archive_orders", ORDER_TOPIC_INPUTS, view=order_intake.control_totals
    ),
    "minute_health_board": RestartScenario(
        "health_board", BOTH_TOPIC_INPUTS, view=topics.health_board
    ),
    "error_order_matches": RestartScenario(
        "match_errors", BOTH_TOPIC_INPUTS, "broker_time"
    ),
    "merchant_filter_merge": RestartScenario(
        "replicate_merchants",
        {"edits": "merchant_filter_edits"},
        reads=MERCHANT_INPUTS,
        view=merchant_table.current_rows,
    ),
    "error_flag_stream": RestartScenario("flag_logs", LOG_TOPIC_INPUTS),
    "log_rule_alerts": RestartScenario(
        "rule_alerts", LOG_TOPIC_INPUTS, reads={"load_rules": "log_rules"}
    ),
    "error_rate_by_source": RestartScenario(
        "error_rates", LOG_TOPIC_INPUTS, "broker_time"
    ),
    "error_bursts": RestartScenario(
        "bursts", LOG_TOPIC_INPUTS, "broker_time", until=END
    ),
    "error_alert_cooldown": RestartScenario(
        "throttled_alerts", LOG_TOPIC_INPUTS, "broker_time", until=END
    ),
    "window_word_count": RestartScenario(
        "window_words", LINE_INPUTS, "received_at", until=END
    ),
    "top_words_per_minute": RestartScenario(
        "top_words", LINE_INPUTS, view=lambda df: df.drop("revision")
    ),
    "running_word_count": RestartScenario("word_totals", {"texts": "documents"}),
    "page_alert_changes": RestartScenario(
        "page_changes",
        POLL_INPUTS,
        "fetched_at",
        options={"phrase": WATCHED_PHRASE},
        until=END,
    ),
    "page_keyword_alert": RestartScenario(
        "page_alerts",
        POLL_INPUTS,
        options={"phrase": WATCHED_PHRASE, "subject": ALERT_SUBJECT},
        view=lambda outbox: outbox.filter("outcome = 'alert'").drop("outcome"),
    ),
}


def deliveries(table_name, drill):
    """Split the table's records into one batch per run. Duplicates may span batch boundaries."""
    records = make_arrow_table(
        table_name, make_edge_case_tables()[table_name]
    ).to_pylist()
    rng = random.Random(0)

    def sample_arrival_time(record):
        delay = timedelta(seconds=rng.random() * drill.overtaking)
        return (record[drill.time] or MIDNIGHT) + delay

    if drill.time:
        records.sort(key=sample_arrival_time)
    boundaries = [
        len(records) * run_index // NUM_RUNS for run_index in range(NUM_RUNS + 1)
    ]
    return [records[start:end] for start, end in zip(boundaries, boundaries[1:])]


def run_drill(drill, folder, data_dir, spark):
    job = JOBS[drill.job]
    harness = StreamHarness(spark, folder)
    feeds = {name: harness.feed(table) for name, table in drill.streams.items()}
    batches = {name: deliveries(table, drill) for name, table in drill.streams.items()}
    loaders = {
        name: ReplayContext(spark, data_dir).loader(table)
        for name, table in drill.reads.items()
    }
    static_inputs = {
        name: load if "load_" in name else load(spark) for name, load in loaders.items()
    }
    for run_index in range(NUM_RUNS):
        streams = {
            name: feed.send(*batches[name][run_index]).stream()
            for name, feed in feeds.items()
        }
        run = harness.run(
            drill.until if run_index == NUM_RUNS - 1 else StopCondition.CAUGHT_UP
        )
        sink = job.table(harness.path("output"))
        job.start(
            **streams, **static_inputs, sink=sink, run=run, **drill.options
        ).wait()
    return drill.view(job.table(harness.path("output")).read(spark)).toArrow()


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    tasks = {
        name: partial(run_drill, scenario, tmp_path_factory.mktemp(name), awkward_dir)
        for name, scenario in RESTART_SCENARIOS.items()
    }
    return run_concurrently(spark, tasks)


@pytest.mark.parametrize("name", RESTART_SCENARIOS)
def test_output_after_restarts_matches_reference_query(awkward_dir, results, name):
    expected = connect_duckdb(awkward_dir).sql(load_statements()[name]).to_arrow_table()
    assert_same_table(results[name].result(), expected)

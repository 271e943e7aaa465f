"""Test the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest

from streamwatch.catalog import QUERIES, REPORTS
from streamwatch.jobs import log_filters, order_intake, pages, topics
from streamwatch.sources.tables import read_table
from tests.support import get_physical_plan

INPUT_TABLES = {
    "orders": "order_events",
    "messages": "order_messages",
    "merchants": "merchant_filter",
    "edits": "merchant_filter_edits",
    "commits": "log_commits",
    "polls": "page_polls",
    "phrases": "watch_phrases",
}
TABLE_REPORTS = {
    name: report
    for name, report in REPORTS.items()
    if INPUT_TABLES.keys() & inspect.signature(report).parameters.keys()
}


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.mark.parametrize("name", TABLE_REPORTS)
def test_reports_avoid_cross_joins_and_row_at_a_time_udfs(table, name):
    table_params = (
        INPUT_TABLES.keys() & inspect.signature(REPORTS[name]).parameters.keys()
    )
    plan = get_physical_plan(
        REPORTS[name](**{param: table(INPUT_TABLES[param]) for param in table_params})
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["approx_money_quantiles"](spark, awkward_dir))
    assert "EqualTo(state,1)" in plan
    assert "merchant_id" not in plan


def test_committed_offset_filter_is_pushed_down(table):
    plan = get_physical_plan(
        table("log_messages").filter(topics.is_unread([(0, 7), (1, 2**33), (2, 9)]))
    )
    assert (
        f"Or(Not(EqualTo(partition_id,1)),GreaterThanOrEqual(msg_offset,{2**33}))"
        in plan
    )


def test_filters_on_decoded_fields_do_not_reparse_json(table):
    orders_df = order_intake.parse_timestamped_orders(table("order_messages"))
    filtered_df = orders_df.filter(
        "state = '1' AND money > 0 AND merchant_id IS NOT NULL"
    )
    assert (
        get_physical_plan(filtered_df).count("from_json(")
        == get_physical_plan(orders_df).count("from_json(")
        == 2
    )


def test_per_message_checks_do_not_shuffle(table):
    for check in (
        log_filters.matching_messages,
        log_filters.member_values,
        order_intake.validate,
    ):
        assert "Exchange" not in get_physical_plan(check(table("log_messages")))


def test_phrase_matching_does_not_shuffle_html(table):
    plan = get_physical_plan(
        pages.phrase_sightings(table("page_polls"), table("watch_phrases"))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "html" in columns
    ]


def test_poll_health_scans_once_and_does_not_shuffle_html(table):
    plan = get_physical_plan(pages.poll_health(table("page_polls")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(re.findall(r"\) Scan parquet", plan)) == 1
    assert len(shuffle_inputs) == 4 and not [
        columns for columns in shuffle_inputs if "html" in columns
    ]


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["worst_merchants_per_hour"](spark, awkward_dir))
    assert "row_number(), 10, Partial" in plan

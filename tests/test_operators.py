"""Test the operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero

from streamwatch.functions.times import floor_div
from streamwatch.operators.clipping import compute_clipped_moments
from streamwatch.operators.components import connected_components
from streamwatch.operators.copies import fold_copies, explode_copies
from streamwatch.operators.effects import fit_additive_effects
from streamwatch.operators.follow_ups import FollowUpJoin
from streamwatch.operators.joins import join_null_safe
from streamwatch.operators.ranking import (
    compute_exact_percentiles,
    summarize_frequent_items,
)
from streamwatch.operators.rules import match_rules
from streamwatch.operators.sequences import (
    SequenceSpec,
    with_earlier_max,
    with_previous,
    with_running_sum,
)
from streamwatch.operators.smoothing import compute_decayed_sums
from streamwatch.operators.throttle import throttle
from streamwatch.operators.windows import window_aggregate
from streamwatch.session import fallback_settings
from tests.support import at, as_multiset, make_df, get_physical_plan, rows

KEYS = ["hot", "hot", "hot", "b", "", None]


@pytest.fixture
def draw():
    return random.Random(11)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    events_df = make_df(
        spark, "time timestamp", [(at(0),), (at(59.999999),), (at(60),), (None,)]
    )
    tumbling_df = window_aggregate(events_df, "time", 60, [], F.count("*"))
    sliding_df = window_aggregate(events_df, "time", 120, [], F.count("*"), slide=60)
    assert rows(tumbling_df) == as_multiset((0, 60, 2), (60, 120, 1))
    assert rows(sliding_df) == as_multiset((-60, 60, 2), (0, 120, 3), (60, 180, 1))


@pytest.mark.parametrize("widths", [[16], [256, 32, 8]])
def test_lag_and_running_sum_span_bucket_boundaries(spark, draw, widths):
    ticks = draw.sample(range(-400, 400), 200)
    records = [(draw.choice(KEYS), tick, draw.randint(-5, 5)) for tick in ticks]
    df = make_df(spark, "key string, tick bigint, value bigint", records)
    spec = SequenceSpec(
        ["key"], ["tick"], [floor_div(col("tick"), width) for width in widths]
    )
    expected_lags, expected_sums = [], []
    for points in group_by_key(
        (key, (tick, value)) for key, tick, value in records
    ).values():
        group_ticks, values = zip(*sorted(points))
        expected_lags += zip(group_ticks, [None, *(value or None for value in values)])
        expected_sums += zip(group_ticks, accumulate(values))
    lagged_df = with_previous(df, spec, "found", nullifzero("value"))
    summed_df = with_running_sum(df, spec, "found", col("value"))
    assert rows(lagged_df, "tick", "found") == as_multiset(*expected_lags)
    assert rows(summed_df, "tick", "found") == as_multiset(*expected_sums)


@pytest.mark.parametrize("widths", [[7], [20, 3]])
def test_earlier_max_excludes_ties(spark, draw, widths):
    records = [
        (tick := draw.randrange(60), tick + draw.randint(-9, 9)) for _ in range(150)
    ]
    df = make_df(spark, "tick bigint, value bigint", records)
    spec = SequenceSpec(
        [], ["tick"], [floor_div(col("tick"), width) for width in widths]
    )
    expected = [
        (
            tick,
            value,
            max(
                (
                    other_value
                    for other_tick, other_value in records
                    if other_tick < tick
                ),
                default=None,
            ),
        )
        for tick, value in records
    ]
    assert rows(with_earlier_max(df, spec, "front", col("value"))) == as_multiset(
        *expected
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    right_df = make_df(spark, "key string, value int", [(None, 1), ("", 2)])
    assert rows(join_null_safe(left_df, right_df, ["key"], "left")) == as_multiset(
        (None, 1), ("", 2), ("a", None)
    )


def test_fold_and_explode_copies_round_trip(spark, draw):
    df = make_df(spark, "key string", [(draw.choice(KEYS),) for _ in range(100)])
    assert rows(explode_copies(fold_copies(fold_copies(df)), chunk=7)) == rows(df)


@pytest.fixture
def dialogue(draw):
    """Return requests and responses as (key, is_answer, group, seconds), with one heavily duplicated request."""
    events = [("hot", False, "b", 600)] * 150
    for _ in range(300):
        is_response = draw.random() < 0.4
        group = None if is_response else draw.choice(KEYS)
        events.append(
            (
                draw.choice(["hot", "b", ""]),
                is_response,
                group,
                draw.randint(-60, 60) * 20,
            )
        )
    return events


def make_request_response_df(spark, events):
    records = [(*fields, at(seconds)) for *fields, seconds in events]
    return make_df(
        spark, "key string, is_answer boolean, group string, time timestamp", records
    )


def find_expected_pairs(events):
    return [
        (key, group, request_time, response_time)
        for key, is_response, group, request_time in events
        for other_key, other_is_response, _, response_time in events
        if not is_response
        and other_is_response
        and key == other_key
        and 0 <= response_time - request_time <= 120
    ]


def collect_pairs(events_df, is_new=None):
    pairs_df = FollowUpJoin("key", "time", col("is_answer"), 120).pairs(
        fold_copies(events_df), is_new
    )
    columns = [
        "question.key",
        "question.group",
        "question.time",
        col("answer.time").alias("end"),
    ]
    return rows(explode_copies(pairs_df.select(*columns, "copies")))


def test_pairs_match_across_time_buckets_and_response_blocks(spark, dialogue):
    dialogue += [("hot", True, None, 550 + i / 2) for i in range(300)]
    assert collect_pairs(make_request_response_df(spark, dialogue)) == Counter(
        find_expected_pairs(dialogue)
    )


def test_incremental_join_excludes_pairs_of_two_old_events(spark, dialogue):
    old_df, new_df = (
        make_request_response_df(spark, dialogue[offset::2]).withColumn(
            "is_new", lit(bool(offset))
        )
        for offset in (0, 1)
    )
    expected = Counter(find_expected_pairs(dialogue)) - Counter(
        find_expected_pairs(dialogue[::2])
    )
    assert collect_pairs(old_df.union(new_df), col("is_new")) == expected


def test_each_request_matches_its_earliest_response(spark, dialogue):
    follow_up_join = FollowUpJoin("key", "time", col("is_answer"), 120)
    actual_df = follow_up_join.first_answers(
        make_request_response_df(spark, dialogue).distinct()
    ).drop("is_answer")
    response_times = group_by_key(
        (pair[:3], pair[3]) for pair in find_expected_pairs(dialogue)
    )
    requests = {
        (key, group, time)
        for key, is_response, group, time in dialogue
        if not is_response
    }
    assert rows(actual_df) == Counter(
        (*request, min(response_times[request], default=None)) for request in requests
    )


def test_pair_totals_match_aggregates_of_materialized_pairs(spark, dialogue):
    follow_up_join = FollowUpJoin("key", "time", col("is_answer"), 120)
    totals_df = (
        follow_up_join.pair_totals(
            fold_copies(make_request_response_df(spark, dialogue)), "group"
        )
        .groupBy("time", "group")
        .agg(F.sum("pairs"), F.sum("total_wait"), F.max("max_wait"))
    )
    waits_by_key = group_by_key(
        ((end, group), end - start)
        for _, group, start, end in find_expected_pairs(dialogue)
    )
    assert rows(totals_df) == Counter(
        (*key, len(waits), sum(waits), max(waits))
        for key, waits in waits_by_key.items()
    )


@pytest.mark.parametrize("spread", [200, 4000])
def test_suppressed_events_do_not_extend_throttle_cooldown(spark, draw, spread):
    times = [draw.randint(-spread, spread) / 4 for _ in range(500)]
    events = [(draw.choice(KEYS), time, draw.randint(1, 3)) for time in times]
    expected = Counter()
    for key, group_events in group_by_key(
        (key, (time, weight)) for key, time, weight in events
    ).items():
        cooldown_start = -math.inf
        for time, weight in sorted(group_events):
            cooldown_start = time if time >= cooldown_start + 7 else cooldown_start
            expected[key, cooldown_start] += weight
    records = [(key, at(time), weight) for key, time, weight in events]
    df = make_df(spark, "key string, time timestamp, weight bigint", records)
    with fallback_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        alerts = rows(throttle(df, "key", "time", "weight", pause=7))
    assert alerts == Counter((*alert, weight) for alert, weight in expected.items())


def test_decayed_sums_span_blocks_and_long_gaps(spark, draw):
    times = [*draw.sample(range(-600, 600), 300), 10**8]
    points = [(draw.choice(KEYS), time, draw.randint(1, 1000)) for time in times]
    records = [(key, at(time), value) for key, time, value in points]
    df = make_df(spark, "key string, time timestamp, value bigint", records)
    decayed_sums = rows(
        compute_decayed_sums(df, ["key"], "time", ["value"], half_life=2)
    )
    assert decayed_sums.total() == len(points)
    for key, as_of, actual in decayed_sums:
        history = [
            (time, value)
            for point_key, time, value in points
            if point_key == key and time <= as_of
        ]
        assert actual == pytest.approx(
            sum(v * 0.5 ** ((as_of - t) / 2) for t, v in history), rel=1e-12
        )


def test_sigma_clipping_iterates_until_convergence(spark, draw):
    series = {
        "flat": [4] * 9,
        "single": [7],
        "on the limit": [1] * 9 + [11],
        "stairs": [1] * 40 + [3**power for power in range(1, 20)],
        None: [draw.choice([5, 6, 7, 8] * 8 + [90]) for _ in range(200)],
    }
    records = [(key, value) for key, values in series.items() for value in values]
    actual = rows(
        compute_clipped_moments(
            make_df(spark, "key string, n bigint", records), "key", "n"
        )
    )
    assert actual.total() == len(series)
    for key, *moments in actual:
        inliers, previous_inliers, passes = series[key], [], -1
        while inliers != previous_inliers:
            exact_values = list(map(Fraction, inliers))
            mean, variance = statistics.mean(exact_values), statistics.pvariance(
                exact_values
            )
            previous_inliers, passes = inliers, passes + 1
            inliers = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
        expected = [
            len(series[key]),
            len(inliers),
            float(mean),
            math.sqrt(variance),
            passes,
        ]
        assert moments == pytest.approx(expected, abs=0)


def test_exact_percentiles_use_nearest_rank_method(spark, draw):
    records = [(draw.choice(KEYS), draw.randrange(40) / 4) for _ in range(300)] + [
        ("one", 2.5)
    ]
    df = make_df(spark, "key string, wait double", records)
    actual_df = compute_exact_percentiles(df, ["key"], "wait", {"p50": 50, "p99": 99})
    assert rows(actual_df) == Counter(
        (
            key,
            len(waits),
            sum(waits) / len(waits),
            *np.percentile(waits, [50, 99], method="inverted_cdf"),
        )
        for key, waits in group_by_key(records).items()
    )


def test_frequent_items_error_bound_holds_after_repeated_merges(spark, draw):
    exact_counts, summary, capacity = Counter(), [], 9
    for _ in range(6):
        batch_counts = Counter(str(int(draw.paretovariate(0.6))) for _ in range(300))
        exact_counts += batch_counts
        counts_df = make_df(
            spark,
            "item string, n bigint",
            [*summary, *batch_counts.items(), (None, 300)],
        )
        summary = list(rows(summarize_frequent_items(counts_df, "item", "n", capacity)))
    estimates = Counter(dict(summary))
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) <= capacity < len(exact_counts)
    for item, count in exact_counts.items():
        assert 0 <= count - estimates[item] <= exact_counts.total() / (capacity + 1)


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark):
    components = [
        [(f"chain{n}", f"chain{n + 1}") for n in range(120)],
        [("hub", f"leaf{n}") for n in range(60)] * 2,
        [("loner", "loner")],
        [("", "pair")],
    ]
    edges_df = make_df(
        spark,
        "a string, b string",
        [edge for component in components for edge in component],
    )
    labels = rows(connected_components(edges_df), "component", "node")
    assert sorted(map(sorted, group_by_key(labels.elements()).values())) == sorted(
        sorted({node for edge in component for node in edge})
        for component in components
    )


@pytest.mark.parametrize("idle_rules", [0, 1500])
def test_rule_matching_uses_single_scan_regardless_of_rule_count(spark, idle_rules):
    texts_df = make_df(
        spark, "row int, text string", [(1, "50% ERROR"), (2, "fine"), (3, None)]
    )
    rules = [
        (1, "like", "%ERROR"),
        (2, "like", "%ERROR"),
        (3, "contains", "%"),
        (4, "like", "%"),
        (5, "contains", "error"),
        (6, "like", None),
        (7, "regex", ".*"),
        *((8 + i, "contains", f"code {i}") for i in range(idle_rules)),
    ]
    matches_df = match_rules(texts_df, "text", make_df(spark, "log_rules", rules))
    assert "Union" not in get_physical_plan(matches_df)
    assert rows(matches_df) == as_multiset((1, 1), (1, 2), (1, 3), (1, 4), (2, 4))


@pytest.mark.parametrize("more_kinds", [0, 900])
def test_additive_effects_match_constrained_ridge_solution(spark, draw, more_kinds):
    factors = ["shop", "bank", "kind"]
    penalty = 20.0
    records = []
    kinds = ["good", "web", *map(str, range(more_kinds))]
    for _ in range(240 + more_kinds):
        shop = draw.choice([*KEYS, *"pqrstu"])
        bank = "bad" if shop == "p" else draw.choice(["good", "bad", None])
        outcome = draw.random() < (0.4 if bank == "bad" else 0.9)
        records.append((shop, bank, draw.choice(kinds), int(outcome)))
    levels = list(
        {(factor, row[i]) for row in records for i, factor in enumerate(factors)}
    )
    design = np.array(
        [[level in zip(factors, row) for level in levels] for row in records], float
    )
    outcomes = np.array([row[-1] for row in records])
    level_counts = design.sum(axis=0)
    constraints = (
        np.array([[name == factor for name, _ in levels] for factor in factors])
        * level_counts
    )
    gram = design.T @ design + penalty * np.eye(len(levels))
    effects = np.linalg.solve(
        np.block([[gram, constraints.T], [constraints, np.zeros((3, 3))]]),
        [*design.T @ (outcomes - outcomes.mean()), 0, 0, 0],
    )
    df = make_df(spark, "shop string, bank string, kind string, outcome int", records)
    actual = rows(
        fit_additive_effects(df, col("outcome"), "shop", factors[1:], penalty)
    )
    assert actual.total() == len(levels)
    for factor, level, *metrics in actual:
        i = levels.index((factor, level))
        expected = [
            level_counts[i],
            design[:, i] @ outcomes / level_counts[i],
            outcomes.mean() + effects[i],
        ]
        assert metrics == pytest.approx(expected, abs=1e-9)

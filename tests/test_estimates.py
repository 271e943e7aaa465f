"""Test approximate queries: sketches against exact counts, and models against held-out days."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence, timestamp_seconds

from streamwatch.catalog import QUERIES
from streamwatch.jobs import order_ledger, order_risk, order_volume
from streamwatch.plans.statements import load_statements
from streamwatch.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.support import at, make_df, order, submit_queries, rows

ESTIMATED_QUERIES = sorted(QUERIES.keys() - load_statements().keys())

OUTCOMES_SQL = """
    SELECT DISTINCT id, trade_time, bank_no, merchant_id, term_type, EXISTS (
        FROM order_events later
        WHERE later.id = asked.id AND later.state = '2'
            AND later.trade_time BETWEEN asked.trade_time AND asked.trade_time + INTERVAL 2 MINUTE
    ) AS completed
    FROM order_events asked
    WHERE state = '1' AND id IS NOT NULL AND trade_time IS NOT NULL
"""
CUTOFF_SQL = "(SELECT date_trunc('day', max(arrival_time)) FROM order_events)"


@pytest.fixture(scope="module", params=["stored_dir", "awkward_dir"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def sql(spark, request, tables):
    """Return a DuckDB SQL runner with the inputs and each query's result registered as tables."""
    data_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(data_dir)
    for name, future in submit_queries(spark, data_dir, ESTIMATED_QUERIES).items():
        connection.register(name, future.result())
    return lambda statement: connection.sql(statement).fetchall()


def index_by_key(records, size):
    """Index records by their first ``size`` values, which must form a unique key."""
    records_by_key = {record[:size]: record[size:] for record in records}
    assert len(records_by_key) == len(records) > 0
    return records_by_key


def assert_distinct_counts_close(approx, exact):
    assert approx.keys() == exact.keys()
    assert all(approx[key][0] == event_count for key, (event_count, _) in exact.items())
    errors = [
        (abs(approx[key][1] - distinct), distinct)
        for key, (_, distinct) in exact.items()
    ]
    assert all(error <= max(2, 0.1 * distinct) for error, distinct in errors)
    assert (
        np.mean([error <= max(1, 0.05 * distinct) for error, distinct in errors])
        >= 0.95
    )


def test_active_merchants_are_close_to_exact_counts(sql):
    exact = sql("""
        SELECT grain, period_start, bank_no, count(*), count(DISTINCT merchant_id)
        FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest(
                [date_trunc('hour', trade_time), date_trunc('day', trade_time), NULL]
            ) AS period_start
            FROM order_events
            WHERE trade_time IS NOT NULL AND merchant_id IS NOT NULL
        )
        GROUP BY ALL
    """)
    assert_distinct_counts_close(
        index_by_key(sql("FROM approx_active_merchants"), 3), index_by_key(exact, 3)
    )


def test_distinct_orders_are_close_to_exact_counts(sql):
    exact = sql("""
        SELECT
            time_bucket(INTERVAL 10 MINUTE, trade_time) AS opens,
            opens + INTERVAL 10 MINUTE AS closes, term_type, count(*), count(DISTINCT id)
        FROM order_events
        GROUP BY opens, term_type
        HAVING closes <= (SELECT max(trade_time) - INTERVAL 30 SECOND FROM order_events)
    """)
    assert_distinct_counts_close(
        index_by_key(sql("FROM approx_distinct_orders"), 3), index_by_key(exact, 3)
    )


def test_merchant_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    orders_df = spark.range(400_000).select(
        timestamp_seconds(col("id") % 2 * 3600).alias("trade_time"),
        lit("b1").alias("bank_no"),
        floor(col("id") / 2).cast("string").alias("merchant_id"),
    )
    sketches_df = order_volume.merchant_summaries(orders_df)
    num_registers, header_bytes = 2**13, 40
    assert all(
        len(sketch) <= num_registers + header_bytes
        for (sketch,) in rows(sketches_df, "merchants")
    )
    for (estimate,) in rows(
        order_volume.active_merchants(sketches_df), "merchants_estimate"
    ):
        assert estimate == pytest.approx(200_000, rel=0.05)


def test_money_quantiles_are_observed_values_within_rank_tolerance(sql):
    exact = sql("""
        SELECT trade_time::DATE, bank_no, term_type, list(money) FROM order_events
        WHERE state = '1' AND trade_time IS NOT NULL AND money IS NOT NULL
        GROUP BY ALL
    """)
    actual = index_by_key(sql("FROM approx_money_quantiles"), 3)
    amounts_by_key = index_by_key(exact, 3)
    assert actual.keys() == amounts_by_key.keys()
    for key, (amounts,) in amounts_by_key.items():
        size, *estimates = actual[key]
        assert size == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * size + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * size
            )


def test_money_quantiles_stay_within_rank_tolerance_for_large_group(spark):
    amount_col = (col("n") * 7919 % 1_000_000).cast("decimal(18,2)")
    orders_df = (
        make_df(spark, "order_events", [order("o", "1", 0)])
        .withColumn("n", explode(sequence(lit(0).cast("bigint"), lit(999_999))))
        .withColumn("money", amount_col)
        .repartition(8)
    )
    [actual] = rows(
        order_ledger.money_quantiles(orders_df), "p50_money", "p90_money", "p99_money"
    )
    assert list(map(float, actual)) == pytest.approx(
        [500_000, 900_000, 990_000], abs=5000
    )


def test_frequent_words_include_all_heavy_hitters_and_exclude_rare_words(sql):
    exact_counts = dict(sql("""
            SELECT word, count(*)
            FROM (SELECT unnest(string_split(line_text, ' ')) AS word FROM text_lines)
            WHERE word <> ''
            GROUP BY ALL
        """))
    actual = index_by_key(sql("FROM approx_frequent_words"), 1)
    total = sum(exact_counts.values())
    assert all(
        (word,) in actual
        for word, count in exact_counts.items()
        if count >= total / 1000
    )
    for (word,), (estimate, total_words) in actual.items():
        assert total_words == total
        assert abs(estimate - exact_counts[word]) <= total / 2000 <= exact_counts[word]


def test_processing_time_windows_count_each_word_occurrence_once(sql):
    def sum_counts_by_word(counts_sql):
        return dict(sql(f"SELECT word, sum(cnt) FROM ({counts_sql}) GROUP BY ALL"))

    assert sum_counts_by_word("FROM wall_clock_word_count") == sum_counts_by_word(
        load_statements()["window_word_count"]
    )
    windows = sql(
        "SELECT epoch(window_start), word, epoch(window_end) FROM wall_clock_word_count"
    )
    for (start, _), (end,) in index_by_key(windows, 2).items():
        assert start % 5 == 0 and end == start + 5


def test_attribution_satisfies_optimality_conditions(sql):
    factors = ["bank_no", "merchant_id", "term_type"]
    actual = index_by_key(sql("FROM completion_rate_attribution"), 2)
    requests = [(list(zip(factors, row[2:5])), row[5]) for row in sql(OUTCOMES_SQL)]
    mean = np.mean([completed for _, completed in requests])
    effects = {
        level: adjusted_rate - mean for level, (_, _, adjusted_rate) in actual.items()
    }
    sums = {level: np.zeros(3) for level in actual}
    for levels, completed in requests:
        for level in levels:
            sums[level] += (
                1,
                completed,
                completed - mean - sum(map(effects.get, levels)),
            )
    for level, (size, completed, _) in sums.items():
        assert actual[level][:2] == pytest.approx((size, completed / size))
    for factor in factors:
        level_stats = [
            (effects[level], *sums[level]) for level in actual if level[0] == factor
        ]
        assert sum(
            effect * size for effect, size, _, _ in level_stats
        ) == pytest.approx(0, abs=1e-8)
        assert (
            np.ptp(
                [
                    (residual - 20 * effect) / size
                    for effect, size, _, residual in level_stats
                ]
            )
            < 1e-9
        )


def test_risk_model_ranks_failures_higher_on_holdout_day(sql, tables):
    labels_sql = (
        f"SELECT DISTINCT id, trade_time, NOT completed AS failed FROM ({OUTCOMES_SQL})"
    )
    actual = index_by_key(sql("FROM unanswered_request_risk"), 3)
    assert actual.keys() == set(sql(f"{labels_sql} WHERE trade_time >= {CUTOFF_SQL}"))
    risks = np.array(list(actual.values()))[:, 0]
    failed = np.array([key[2] for key in actual])
    assert ((0 < risks) & (risks < 1)).all()
    if tables == "stored_dir":
        [(base_rate,)] = sql(
            f"SELECT avg(failed::INT) FROM ({labels_sql}) WHERE trade_time < {CUTOFF_SQL}"
        )
        auc = (np.sign(risks[failed, None] - risks[~failed]).mean() + 1) / 2
        assert auc >= 0.62 and risks.mean() == pytest.approx(base_rate, abs=0.05)


def test_saved_risk_model_scores_unseen_categories_without_label_leakage(spark, rig):
    schema = "bank_no string, term_type string, money decimal(18,2), unanswered boolean"
    training_rows = [("bad", "pos", None, n % 10 < 8) for n in range(200)]
    training_rows += [("good", "pos", None, n % 10 < 1) for n in range(200)]
    order_risk.train_risk_model(
        make_df(spark, schema, training_rows), rig.path("model")
    )
    scoring_rows = product(["bad", "good", "new", None], ["pos"], [None], [True, False])
    scored_df = order_risk.score_requests(
        make_df(spark, schema, scoring_rows), rig.path("model")
    )
    risk_by_bank = index_by_key(list(rows(scored_df, "bank_no", "risk")), 1)
    assert (
        risk_by_bank["good",]
        < risk_by_bank["new",]
        == risk_by_bank[None,]
        < risk_by_bank["bad",]
    )


def test_forecast_outperforms_mean_baseline(sql):
    history_sql = (
        f"(FROM order_events WHERE bank_no IS NOT NULL AND arrival_time < {CUTOFF_SQL})"
    )
    baseline_rows = sql(f"""
        SELECT bank_no, hour_start, coalesce(actual, 0), flat
        FROM (
            SELECT
                bank_no, {CUTOFF_SQL} + to_hours(unnest(range(24))) AS hour_start,
                count(*) / 24 / (SELECT count(DISTINCT arrival_time::DATE) FROM {history_sql}) AS flat
            FROM {history_sql}
            GROUP BY bank_no
        )
        LEFT JOIN (
            SELECT bank_no, date_trunc('hour', arrival_time) AS hour_start, count(*) AS actual
            FROM order_events
            GROUP BY ALL
        ) USING (bank_no, hour_start)
    """)
    forecasts = index_by_key(sql("FROM bank_volume_forecast"), 3)
    baseline = index_by_key(baseline_rows, 3)
    assert forecasts.keys() == baseline.keys()
    assert all(0 <= forecast < np.inf for (forecast,) in forecasts.values())
    forecast_error, baseline_error = (
        sum(abs(forecast - key[2]) for key, (forecast,) in model.items())
        for model in (forecasts, baseline)
    )
    assert forecast_error <= 0.9 * baseline_error


def test_forecast_ignores_holdout_day_data(spark, awkward_dir):
    orders_df = read_table(spark, awkward_dir, "order_events")
    cutoff = lit(at(2 * 86_400))
    with_holdout, without_holdout = (
        rows(order_volume.forecast_bank_volume(input_df, cutoff).drop("actual"))
        for input_df in (orders_df, orders_df.filter(col("arrival_time") < cutoff))
    )
    assert with_holdout == without_holdout


def test_segments_are_compact_and_report_distance_to_centroid(sql):
    merchant_hours = sql("""
        SELECT merchant_id, list(hour(trade_time)) FROM order_events
        WHERE merchant_id IS NOT NULL AND trade_time IS NOT NULL
        GROUP BY ALL
    """)
    actual = index_by_key(sql("FROM merchant_traffic_segments"), 2)
    assert actual.keys() == {
        (merchant, len(hours)) for merchant, hours in merchant_hours
    }
    assert all(
        (event_count < 50) == (assignment == (None, None))
        for (_, event_count), assignment in actual.items()
    )
    clustered = [
        (hours, *actual[merchant, len(hours)])
        for merchant, hours in merchant_hours
        if len(hours) >= 50
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours, _, _ in clustered]
    )
    segments, distances = (np.array([row[i] for row in clustered]) for i in (1, 2))
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(distance_matrix[range(len(clustered)), segments])
    assert np.mean(distance_matrix.argmin(axis=1) == segments) >= 0.95
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_log_templates_group_many_lines_and_contain_no_digits(sql):
    actual = index_by_key(
        sql("SELECT template, lines, first_seen, is_new FROM log_template_discovery"), 1
    )
    [(last_hour,)] = sql(
        "SELECT date_trunc('hour', max(broker_time)) FROM log_messages"
    )
    assert len(actual) * 10 < sum(line_count for line_count, _, _ in actual.values())
    assert not [template for (template,) in actual if set(template) & set("0123456789")]
    assert all(
        is_new == (first_seen >= last_hour) for _, first_seen, is_new in actual.values()
    )

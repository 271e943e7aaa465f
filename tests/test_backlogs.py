"""Test that parallelism scales with backlog size without changing the result."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from streamwatch import workspace
from streamwatch.jobs.order_counts import ORDER_KEYS
from streamwatch.plans.monitors import order_counts_all_dimensions
from streamwatch.session import at_least_partitions
from streamwatch.sources.tables import repartition_large_files
from tests.support import make_arrow_table, order, rows, write_tables

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MEBIBYTE = 1024 * 1024


def test_key_count_state_partitions_scale_with_backlog_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    # Long synthetic IDs produce a large file from only a few rows.
    orders = [
        order(rng.randbytes(100_000).hex(), "1", second, merchant_id=f"m{second % 7}")
        for second in range(200)
    ]
    data_dir = write_tables(tmp_path, {"order_events": orders})
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, "2")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))

    counts_df = order_counts_all_dimensions(session, data_dir)

    file_size = (tmp_path / "order_events.parquet").stat().st_size
    state_stores = list(tmp_path.glob("shared/*/checkpoint/progress/state/0/[0-9]*"))
    assert len(state_stores) == math.ceil(file_size / (4 * MEBIBYTE)) > 2
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "2"
    closed_window_counts = Counter(
        (second // 60 * 60, key, orders[second].get(key))
        for second in range(120)
        for key in ORDER_KEYS
    )
    expected = Counter((*group, count) for group, count in closed_window_counts.items())
    assert (
        rows(counts_df, "window_start", "group_by_type", "group_by", "cnt") == expected
    )


@pytest.mark.parametrize(
    ("sizes", "is_dealt"), [([5000, 1, 1], True), ([50] * 3, False)]
)
def test_repartitions_only_files_too_large_for_one_task(
    spark, tmp_path, sizes, is_dealt
):
    for file_index, size in enumerate(sizes):
        table = make_arrow_table("n bigint", [(n,) for n in range(size)])
        pq.write_table(table, tmp_path / f"{file_index}.parquet")
    source_df = spark.read.parquet(str(tmp_path))
    result_df = repartition_large_files(source_df, str(tmp_path), tasks=5)
    assert result_df.rdd.getNumPartitions() == (
        5 if is_dealt else source_df.rdd.getNumPartitions()
    )
    assert rows(result_df) == rows(source_df)


def test_shuffle_partitions_never_decrease_and_unset_config_is_restored(spark):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    for min_partitions, expected in [(3, "200"), (300, "300")]:
        with at_least_partitions(session, min_partitions):
            assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == expected
        assert session.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None

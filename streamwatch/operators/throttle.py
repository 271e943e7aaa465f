"""Rate-limit events to one per key in each fixed cooldown period."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, timestamp_micros, unix_micros, when

from streamwatch.functions.times import MICROS_PER_SECOND, floor_div
from streamwatch.operators.joins import join_null_safe


def throttle(
    events: DataFrame, key_col: str, time_col: str, weight_col: str, pause: int
) -> DataFrame:
    """Return the events that start a cooldown, each with the total weight of that period.

    The first event for a string key starts a cooldown of ``pause`` seconds, and the first event at
    or after its end starts the next. This is sequential, but an event after a gap of at least
    ``pause`` seconds always starts a cooldown. Events are therefore sessionized at those gaps, and
    the sessions are processed in parallel.

    The scan streams over weights pre-aggregated by timestamp, with one binary search per cooldown.
    """
    if pause <= 0:
        raise ValueError("the pause must be at least one second")
    cooldown_micros = pause * MICROS_PER_SECOND

    def sum_by_cooldown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooldown_start = 0
        for batch in batches:
            timestamps = batch["tick"].to_numpy()
            session_starts = batch["spell"].to_numpy()
            start_indices, cooldown_starts = [], []
            for start, end in pairwise(
                [0, *np.flatnonzero(timestamps == session_starts), len(timestamps)]
            ):
                while start < end:
                    if (
                        timestamps[start] == session_starts[start]
                        or timestamps[start] >= cooldown_start + cooldown_micros
                    ):
                        cooldown_start = timestamps[start]
                    start_indices.append(start)
                    cooldown_starts.append(cooldown_start)
                    start += np.searchsorted(
                        timestamps[start:end], cooldown_start + cooldown_micros
                    )
            partial_sums = np.add.reduceat(batch["weight"].to_numpy(), start_indices)
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(start_indices),
                    "opened": cooldown_starts,
                    "weight": partial_sums,
                }
            )

    weights_by_time = (
        events.groupBy(col(key_col).alias("owner"), unix_micros(time_col).alias("tick"))
        .agg(F.sum(weight_col).alias("weight"))
        .withColumn("slot", floor_div(col("tick"), cooldown_micros))
    )
    return (
        join_null_safe(
            weights_by_time,
            _find_session_starts(weights_by_time, cooldown_micros),
            ["owner", "slot"],
        )
        .repartition("owner", "spell")
        .sortWithinPartitions("owner", "tick")
        .mapInArrow(sum_by_cooldown, "owner string, opened bigint, weight bigint")
        .groupBy(
            col("owner").alias(key_col), timestamp_micros("opened").alias(time_col)
        )
        .agg(F.sum("weight").alias(weight_col))
    )


def _find_session_starts(weights_by_time: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the session start time for each bucket. A session gap cannot fit inside a bucket."""
    window = Window.partitionBy("owner").orderBy("slot")
    is_same_session = (
        col("first") - lag("last").over(window) < cooldown_micros
    ).eqNullSafe(True)
    return (
        weights_by_time.groupBy("owner", "slot")
        .agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
        .withColumn("begins", when(~is_same_session, col("first")))
        .select("owner", "slot", F.max("begins").over(window).alias("spell"))
    )

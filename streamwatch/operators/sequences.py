"""Lag and running aggregates over sequences that are too large for one task.

A plain window sends all rows of a key to one task. Here each sequence is split into buckets, such
as minutes or offset ranges. Each bucket is summarised with map-side aggregation, and only these
summaries, one row per bucket, are scanned per key. The result is added to its bucket as a seed
row that sorts before the data rows. The data rows are then sorted per key and bucket.

Buckets that may still be too large are subdivided in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, struct

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


@dataclass(frozen=True)
class SequenceSpec:
    """Partition keys, sort order and bucketing of a sequence.

    ``stretches`` lists bucket expressions from coarse to fine. Each must be non-decreasing in the
    sort order, and neither they nor the first ``order`` column may be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    stretches: Sequence[Column]


def with_previous(
    df: DataFrame, spec: SequenceSpec, output_col: str, value: Column
) -> DataFrame:
    """Add the previous row's ``value``, or null for the first row of a sequence."""
    return _prefix_scan(
        df.withColumn(output_col, value),
        spec,
        output_col,
        summary=max_by(output_col, _build_sort_key(spec)),
        seed=lambda window: lag(output_col).over(window),
        result=lambda window: lag(output_col).over(window),
    )


def with_running_sum(
    df: DataFrame, spec: SequenceSpec, output_col: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value`` over the sequence, including the current row."""
    return _prefix_scan(
        df.withColumn(output_col, value),
        spec,
        output_col,
        summary=F.sum(output_col),
        seed=lambda window: F.sum(output_col).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        result=lambda window: F.sum(output_col).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        ),
    )


def with_earlier_max(
    df: DataFrame, spec: SequenceSpec, output_col: str, value: Column
) -> DataFrame:
    """Add the maximum ``value`` over strictly earlier rows. Requires one integer order column."""
    return _prefix_scan(
        df.withColumn(output_col, value),
        spec,
        output_col,
        summary=F.max(output_col),
        seed=lambda window: F.max(output_col).over(
            window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
        ),
        result=lambda window: F.max(output_col).over(
            window.rangeBetween(_UNBOUNDED_PRECEDING, -1)
        ),
    )


def _build_sort_key(spec: SequenceSpec) -> Column:
    """Build one sort key; a single column is left unwrapped to allow hash aggregation."""
    return col(spec.order[0]) if len(spec.order) == 1 else struct(*spec.order)


def _prefix_scan(
    df: DataFrame,
    spec: SequenceSpec,
    output_col: str,
    summary: Column,
    seed: Callable[[WindowSpec], Column],
    result: Callable[[WindowSpec], Column],
) -> DataFrame:
    bucket_cols = {
        f"_stretch{depth}": bucket for depth, bucket in enumerate(spec.stretches)
    }
    data_rows = df.withColumns({**bucket_cols, "_real": lit(True)})
    partition_cols, seeds = list(spec.keys), None
    for bucket_col in bucket_cols:
        bucket_window = Window.partitionBy(*partition_cols).orderBy(bucket_col)
        partition_cols.append(bucket_col)
        summaries = data_rows.groupBy(*partition_cols).agg(summary.alias(output_col))
        if seeds is not None:
            summaries = summaries.unionByName(seeds, allowMissingColumns=True)
        seeds = summaries.withColumn(output_col, seed(bucket_window)).filter(
            col(bucket_col).isNotNull()
        )
    return (
        data_rows.unionByName(seeds, allowMissingColumns=True)
        .withColumn(
            output_col, result(Window.partitionBy(*partition_cols).orderBy(*spec.order))
        )
        .filter("_real")
        .drop(*bucket_cols, "_real")
    )

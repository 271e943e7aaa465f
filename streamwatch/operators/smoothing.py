"""Exponentially decayed sums over a time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros

from streamwatch.functions.times import MICROS_PER_SECOND, window_index

# After this many half-lives, a contribution is below double precision relative to any current
# count, while 2 raised to this power is still far from overflowing a double.
_HALF_LIVES_PER_BLOCK = 128


def compute_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    half_life: int,
) -> DataFrame:
    """Replace each value with its exponentially decayed running sum per key.

    A point's weight halves every ``half_life`` seconds. The recurrence is computed as a running
    sum with weights that grow from the start of each time block. Each point is also replicated to
    the next block, so blocks are independent and a long series is spread over many tasks.
    """
    block_seconds = _HALF_LIVES_PER_BLOCK * half_life
    block_idx = window_index(time_col, block_seconds)
    elapsed_micros = unix_micros(time_col) - col("_block") * (
        block_seconds * MICROS_PER_SECOND
    )
    weight = F.pow(lit(2.0), elapsed_micros / (half_life * MICROS_PER_SECOND))
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_block", explode(array(block_idx, block_idx + 1)))
        .withColumns(
            {
                name: F.sum(col(name) * weight).over(running_window) / weight
                for name in value_cols
            }
        )
        .filter(col("_block") == block_idx)
        .drop("_block")
    )

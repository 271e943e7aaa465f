"""Top-N ranking, percentiles and frequent items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, when

from streamwatch.operators.joins import join_null_safe
from streamwatch.operators.sequences import SequenceSpec, with_running_sum


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= size)


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row count (``size``), ``mean`` and each named nearest-rank percentile per key.

    Values are first aggregated into a histogram, whose cumulative count is computed in buckets of
    ``floor(value_col)``. This suits values with a modest range, such as wait times in seconds.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(count("*").alias("_weight"))
    totals_df = histogram_df.groupBy(*keys).agg(
        F.sum("_weight").alias("size"),
        (F.sum(col(value_col) * col("_weight")) / F.sum("_weight")).alias("mean"),
    )
    sequence_spec = SequenceSpec(keys, [value_col], [floor(value_col)])
    ranked_df = with_running_sum(histogram_df, sequence_spec, "_rank", col("_weight"))
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("size") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        join_null_safe(ranked_df, totals_df, keys)
        .groupBy(*keys, "size", "mean")
        .agg(*percentile_exprs)
    )


def summarize_frequent_items(
    counts_df: DataFrame, item_col: str, weight_col: str, capacity: int
) -> DataFrame:
    """Reduce weighted items to a Misra-Gries summary of at most ``capacity`` items.

    Keeps the top items by weight and subtracts the largest excluded weight from each. A summary can
    be merged with new counts any number of times: no item is ever undercounted by more
    than the total weight divided by ``capacity + 1`` (Agarwal et al., "Mergeable Summaries").

    The null item is a sentinel holding the total weight of all other items and is kept exact.
    """
    is_total = col(item_col).isNull()
    top_items_df = (
        counts_df.groupBy(item_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .orderBy(is_total.desc(), desc(weight_col), item_col)
        .limit(capacity + 2)
    )
    window = Window.partitionBy(is_total)
    decrement = when(
        count("*").over(window) > capacity, F.min(weight_col).over(window)
    ).otherwise(0)
    return top_items_df.withColumn(weight_col, col(weight_col) - decrement).filter(
        col(weight_col) > 0
    )

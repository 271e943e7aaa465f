"""Mean and standard deviation after iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    size,
    sqrt,
    struct,
    when,
)

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_clipped_moments(
    df: DataFrame, key_col: str, value_col: str, n_sigma: int = 3
) -> DataFrame:
    """Sigma-clip each key's values and return ``size``, ``kept``, ``mean``, ``stddev`` and ``passes``.

    Each pass drops the integer values that are strictly more than ``n_sigma`` population standard
    deviations from the mean of the remaining values. ``passes`` counts the passes that dropped at
    least one value.

    Each key is aggregated into a histogram and clipped within a single row, so extra passes need
    no additional shuffle. Counts that sum to n have fewer than sqrt(2n) distinct values, which
    bounds the histogram size. The outlier check uses exact integer arithmetic, so a value exactly
    at the threshold is kept.
    """
    histograms = (
        df.groupBy(key_col, col(value_col).alias("value"))
        .agg(count("*").alias("weight"))
        .groupBy(key_col)
        .agg(
            F.sum("weight").alias("size"),
            collect_list(struct("value", "weight")).alias("bins"),
        )
    )

    def apply_clip_pass(state: Column, _: Column) -> Column:
        bins = state["bins"]
        clipped = _build_clip_state(
            _drop_outlier_bins(bins, n_sigma), size(bins), state["passes"] + 1
        )
        return when(size(bins) == state["size_before"], state).otherwise(clipped)

    # One iteration per bin is enough: every pass but the last drops a bin, and one always remains.
    final_state = aggregate(
        "bins", _build_clip_state(col("bins"), lit(-1), lit(-1)), apply_clip_pass
    )
    sums = col("sums")
    return (
        histograms.select(key_col, "size", final_state.alias("final"))
        .select(
            "*", _with_histogram_sums(col("final.bins"), lambda acc: acc).alias("sums")
        )
        .select(
            key_col,
            "size",
            sums["n"].cast("bigint").alias("kept"),
            (sums["total"].cast("double") / sums["n"]).alias("mean"),
            (sqrt(_compute_scaled_variance(sums)) / sums["n"]).alias("stddev"),
            col("final.passes").alias("passes"),
        )
    )


def _build_clip_state(bins: Column, size_before: Column, passes: Column) -> Column:
    return struct(
        bins.alias("bins"), size_before.alias("size_before"), passes.alias("passes")
    )


def _build_sums_struct(n: Column, total: Column, sum_of_squares: Column) -> Column:
    return struct(
        n.cast(_EXACT_DECIMAL_TYPE).alias("n"),
        total.cast(_EXACT_DECIMAL_TYPE).alias("total"),
        sum_of_squares.cast(_EXACT_DECIMAL_TYPE).alias("squares"),
    )


def _with_histogram_sums(bins: Column, finish) -> Column:
    """Compute the count, sum and sum of squares of a histogram once and pass them to ``finish``."""

    def add_bin(acc: Column, entry: Column) -> Column:
        weighted_value = entry["value"].cast(_EXACT_DECIMAL_TYPE) * entry["weight"]
        return _build_sums_struct(
            acc["n"] + entry["weight"],
            acc["total"] + weighted_value,
            acc["squares"] + weighted_value * entry["value"],
        )

    return aggregate(bins, _build_sums_struct(lit(0), lit(0), lit(0)), add_bin, finish)


def _compute_scaled_variance(sums: Column) -> Column:
    """Return the population variance multiplied by the squared count."""
    return sums["n"] * sums["squares"] - sums["total"] * sums["total"]


def _drop_outlier_bins(bins: Column, n_sigma: int) -> Column:
    def is_inlier(entry: Column, sums: Column) -> Column:
        scaled_deviation = sums["n"] * entry["value"] - sums["total"]
        return (
            scaled_deviation * scaled_deviation
            <= _compute_scaled_variance(sums) * n_sigma**2
        )

    return _with_histogram_sums(
        bins, lambda sums: F.filter(bins, lambda entry: is_inlier(entry, sums))
    )

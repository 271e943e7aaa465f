"""Collapse duplicate rows into one row with a count, and expand them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

COPIES_COLUMN = "copies"


def fold_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``copies``, summing that column if it already exists."""
    weight = col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1)
    data_cols = [name for name in df.columns if name != COPIES_COLUMN]
    return df.groupBy(*data_cols).agg(F.sum(weight).alias(COPIES_COLUMN))


def explode_copies(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, repartitioning large counts in chunks to avoid skew."""
    data_cols = [name for name in df.columns if name != COPIES_COLUMN]
    chunk_starts = sequence(lit(0), col(COPIES_COLUMN) - 1, lit(chunk))
    repeat_count = least(col(COPIES_COLUMN) - col("_start"), lit(chunk)).cast("int")
    return (
        df.withColumn("_start", explode(chunk_starts))
        .repartition(*data_cols, "_start")
        .withColumn("_copy", explode(array_repeat(lit(True), repeat_count)))
        .select(*data_cols)
    )

"""Running Arrow code inside Spark tasks, on portions small enough to bound its memory.

Spark's default of 64 MB for an Arrow batch is held several times over, by the JVM and by every
worker. A session that leaves that setting alone therefore gets a smaller one here.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from streamwatch.llm.arrays import to_flat_bytes, run_offsets
from streamwatch.workspace import ship_library

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """A text column in which null is empty and bytes that are not UTF-8 are U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts, each holding at most ``size`` bytes before its last text."""
    _, bounds = to_flat_bytes(texts)
    return (
        slice(*pair) for pair in pairwise(run_offsets(bounds[:-1] // size).tolist())
    )


def map_text_chunks(
    work: Callable[..., pa.Array],
    returns: str,
    text: Column,
    *more: Column,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that ``work(texts, *more)`` computes, one value per row, portion by portion."""
    _configure_arrow_batch_size(SparkSession.active())

    def in_portions(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for part in iter_chunk_slices(columns[0], portion_bytes):
                yield work(*(column[part] for column in columns))
        _release_memory()

    in_portions.__name__ = getattr(work, "__name__", in_portions.__name__)
    return arrow_udf(in_portions, returns)(text, *more)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], returns: str
) -> DataFrame:
    """``mapInArrow`` for work that lives in this library."""
    _configure_arrow_batch_size(rows.sparkSession)

    def work_and_release(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    return rows.mapInArrow(work_and_release, returns)


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Each value of an integer column that the rows are sorted by, with a stream of its rows."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield int(keys[start]), batch[start:end]

    for value, parts in groupby(runs(), itemgetter(0)):
        yield value, map(itemgetter(1), parts)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)


def _release_memory() -> None:
    """A worker outlives its task, and its allocators would keep the task's peak for good."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)

"""Stateful streaming jobs that carry a small state table between micro-batches.

Spark's per-key state functions send every row of a key to one task and cannot pre-aggregate.
Here each batch runs as an ordinary DataFrame job instead, with map-side aggregation and adaptive
query execution, and only the state needed by later batches is persisted. A backlog therefore never
passes through a state store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable, SnapshotTable
from streamwatch.workspace import Store, scratch

Cache = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchContext:
    """A micro-batch and the previous batch's state (``remembered``, initially ``None``).

    ``store`` materializes and ``cache`` caches intermediate results until the batch completes.
    """

    batch: DataFrame
    batch_id: int
    remembered: DataFrame | None
    store: Store
    cache: Cache

    def with_remembered(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous state, filling missing columns with nulls."""
        if self.remembered is None:
            return df
        return df.unionByName(self.remembered, allowMissingColumns=True)


class BatchResult(NamedTuple):
    """A batch's output, the state for the next batch (``memory``) and any rejected late rows."""

    output: DataFrame
    memory: DataFrame
    late: DataFrame | None = None


@contextmanager
def caching() -> Iterator[Cache]:
    """Yield a function that caches DataFrames, and unpersist them on exit."""
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist()

        yield cache


def get_late_rows_table(config: RunConfig) -> AppendTable:
    """Return the table of late input rows, stored under the job's checkpoint directory."""
    return AppendTable(f"{config.checkpoint}/late")


def start_stateful_stream(
    stream: DataFrame,
    process_batch: Callable[[BatchContext], BatchResult],
    sink: Sink,
    config: RunConfig,
    flush: Callable[[BatchContext], DataFrame] | None = None,
) -> Running:
    """Apply ``process_batch`` to each batch, and write the result of ``flush`` at end of input.

    ``flush`` receives a context with an empty batch. Late rows are appended to the late rows table
    and their count is logged. State is versioned by batch under the checkpoint directory, so a
    replayed batch starts from the same state as its first attempt and produces the same output.
    """
    state_table = SnapshotTable(f"{config.checkpoint}/memory")

    @contextmanager
    def open_batch_context(
        batch_df: DataFrame, batch_id: int
    ) -> Iterator[BatchContext]:
        spark = batch_df.sparkSession
        with scratch(spark) as store, caching() as cache:
            yield BatchContext(
                batch_df,
                batch_id,
                state_table.read_before(spark, batch_id),
                store,
                cache,
            )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with open_batch_context(batch_df, batch_id) as ctx:
            output_df, state_df, late_df = process_batch(ctx)
            sink.write(output_df, batch_id)
            if late_df is not None and (late_count := late_df.count()):
                late_table = get_late_rows_table(config)
                late_table.write(late_df, batch_id)
                _log.warning(
                    "batch %d set %d late rows aside in %s",
                    batch_id,
                    late_count,
                    late_table.path,
                )
            state_table.write(state_df, batch_id)

    def flush_state() -> None:
        spark = stream.sparkSession
        if flush and (batch_ids := state_table.batches(spark)):
            empty_df = spark.createDataFrame([], stream.schema).limit(0)
            with open_batch_context(empty_df, batch_ids[-1] + 1) as ctx:
                sink.write(flush(ctx), ctx.batch_id)

    return config.start_batches(stream, handle_batch, sink).then(flush_state)

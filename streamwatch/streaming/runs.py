"""Start checkpointed streaming queries and await their termination."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamwatch import folders
from streamwatch.session import (
    WRITE_SETTINGS,
    at_least_partitions,
    fallback_settings,
    is_single_node,
)
from streamwatch.streaming.sinks import Sink

ALLOWED_LATENESS_SECONDS = 30

# Seconds since the epoch, beyond any four-digit year.
_MAX_EPOCH_SECONDS = 400_000_000_000
_POLL_SECONDS = 0.2

_STREAM_SETTINGS = {
    **WRITE_SETTINGS,
    # Merge sessions before the shuffle so that a hot key's rows do not all land in one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Compression is not worth the cost for data that is cached for a single batch.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep state on disk, upload only changelogs, and skip row counting, which adds a read per write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# State stores stay open while waiting for a core. To bound memory, each must flush its write buffer
# on commit, which changelog checkpointing prevents, and all must share one cache.
_MANY_STORES_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class StopCondition(Enum):
    """When a job stops running."""

    STOPPED = "stopped"
    """Keep waiting for input until explicitly stopped."""

    CAUGHT_UP = "caught-up"
    """Stop after the currently available input. Open windows carry over to the next run."""

    END_OF_INPUT = "end-of-input"
    """No more input will arrive: flush pending state and stop. This finalizes the checkpoint."""


@dataclass(frozen=True)
class Running:
    """The streaming queries of one job, which terminate together.

    At end of input, ``finishers`` process the remaining data and ``seals`` then record completion.
    """

    queries: Sequence[StreamingQuery]
    until: StopCondition
    finishers: Sequence[Callable[[], None]] = ()
    seals: Sequence[Callable[[], None]] = ()

    def then(self, callback: Callable[[], None]) -> Running:
        """Return a copy of this job with an additional end-of-input callback."""
        return replace(self, finishers=[*self.finishers, callback])

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        for query in self.queries:
            # The first call may return after a trigger that polled just before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until the job terminates. If a query fails or is stopped, the others stop too."""
        try:
            if self.until is StopCondition.END_OF_INPUT:
                for callback in (*self.finishers, *self.seals):
                    callback()
            else:
                is_done = any if self.until is StopCondition.STOPPED else all
                while not is_done(
                    [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
                ):
                    continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. Starting the job again with the same checkpoint resumes it."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class RunConfig:
    """Run configuration for a streaming job.

    ``checkpoint`` is a directory on shared storage for progress and state. ``every`` is the trigger
    interval in seconds; without it, batches run back to back. ``lateness`` is how many seconds an
    event may lag behind the latest one before it is considered late.

    A task holds all of a batch's groups for its state partition. ``min_partitions`` keeps those
    partitions small for a large backlog; the partition count cannot change after the first run.
    """

    checkpoint: str
    until: StopCondition = StopCondition.STOPPED
    every: float | None = None
    lateness: int = ALLOWED_LATENESS_SECONDS
    min_partitions: int = 1

    def watermark(self, events: DataFrame, time_col: str) -> DataFrame:
        """Add a watermark on ``time_col`` that also closes all windows at the end of the input.

        Spark has no notion of end of stream, so this adds a second, normally empty source whose
        single sentinel row advances the watermark past every window and is then dropped. Its other
        columns are null, so filter the events beforehand or behind ``evaluate_once``.
        """
        spark = events.sparkSession
        folders.make_folder(spark, self._end_folder)
        end_time = timestamp_seconds(lit(_MAX_EPOCH_SECONDS))
        sentinel_df = spark.readStream.text(self._end_folder).select(
            end_time.alias(time_col)
        )
        return (
            events.unionByName(sentinel_df, allowMissingColumns=True)
            .withWatermark(time_col, f"{self.lateness} seconds")
            .filter(col(time_col) < end_time)
        )

    def announce_end(self, spark: SparkSession) -> None:
        """Write the end-of-input marker, so that every window closes after the next batch."""
        if not self._has_ended(spark):
            folders.write_text_atomic(
                spark, self._end_folder, "notice", "no more input\n"
            )

    def start(self, stream: DataFrame, sink: Sink, mode: str = "append") -> Running:
        """Start writing a stream to a sink in ``append``, ``update`` or ``complete`` mode."""
        self.claim(stream.sparkSession, sink)
        return self._launch(stream.sparkSession, sink.attach(stream, mode))

    def start_branches(
        self, launchers: Mapping[str, Callable[[Sink, RunConfig], Running]], sink: Sink
    ) -> Running:
        """Start several named jobs as one, each with its own sink branch and checkpoint.

        If any job fails to start, those already started are stopped.
        """
        queries, finishers, seals = [], [], []
        with ExitStack() as on_failure:
            for name, launch in launchers.items():
                branch_config = replace(self, checkpoint=f"{self.checkpoint}/{name}")
                job = launch(sink.branch(name), branch_config)
                on_failure.callback(job.stop)
                queries += job.queries
                finishers += job.finishers
                seals += job.seals
            on_failure.pop_all()
        return Running(queries, self.until, finishers, seals)

    def start_batches(
        self,
        stream: DataFrame,
        handle_batch: Callable[[DataFrame, int], None],
        *sinks: Sink,
    ) -> Running:
        """Call ``handle_batch``, which writes to ``sinks``, with each micro-batch and its ID."""
        self.claim(stream.sparkSession, *sinks)
        return self._launch(
            stream.sparkSession, stream.writeStream.foreachBatch(handle_batch)
        )

    def claim(self, spark: SparkSession, *sinks: Sink) -> None:
        """Bind sinks to this checkpoint's ID; a new checkpoint at the same path gets a new ID."""
        identity_dir = f"{self.checkpoint}/identity"
        checkpoint_id = min(
            folders.list_names(spark, identity_dir), default=uuid.uuid4().hex
        )
        folders.make_folder(spark, f"{identity_dir}/{checkpoint_id}")
        for sink in sinks:
            sink.claim(spark, checkpoint_id)

    @property
    def _end_folder(self) -> str:
        return f"{self.checkpoint}/end-of-input"

    def _has_ended(self, spark: SparkSession) -> bool:
        return folders.exists(spark, f"{self._end_folder}/notice")

    def _launch(self, spark: SparkSession, writer: DataStreamWriter) -> Running:
        done_marker = f"{self.checkpoint}/finished"
        is_finishing = self.until is StopCondition.END_OF_INPUT and not folders.exists(
            spark, done_marker
        )
        if self._has_ended(spark) and not is_finishing:
            raise RuntimeError(
                f"{self.checkpoint} is finished: all further input would be late"
            )
        if self.until is StopCondition.CAUGHT_UP:
            writer = writer.trigger(availableNow=True)
        elif self.until is StopCondition.STOPPED and self.every:
            writer = writer.trigger(
                processingTime=f"{int(self.every * 1000)} milliseconds"
            )
        with (
            fallback_settings(spark, self._settings(spark)),
            at_least_partitions(spark, self.min_partitions),
        ):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint}/progress"
            ).start()
        job = Running(
            [query], self.until, seals=[lambda: folders.make_folder(spark, done_marker)]
        )
        return job.then(lambda: self._close_windows(spark, job))

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return default settings for the query. Explicit session settings take precedence."""
        settings = dict(_STREAM_SETTINGS)
        if is_single_node(spark):
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if self.min_partitions > spark.sparkContext.defaultParallelism:
            settings.update(_MANY_STORES_SETTINGS)
        if folders.is_on_local_disk(spark, self.checkpoint):
            settings.update(_LOCAL_DISK_SETTINGS)
        return settings

    def _close_windows(self, spark: SparkSession, job: Running) -> None:
        job.catch_up()
        self.announce_end(spark)
        job.catch_up()

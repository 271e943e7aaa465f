"""Replay jobs against a directory of stored tables and return their output."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds

from streamwatch import folders
from streamwatch.functions.times import window_index
from streamwatch.session import SHARED_CODE_SETTINGS, fallback_settings
from streamwatch.sources import Loader, tables
from streamwatch.streaming.runs import RunConfig, Running, StopCondition
from streamwatch.streaming.tables import AppendTable, SnapshotTable, StoredTable
from streamwatch.workspace import make_unique_path

# With nearly unique grouping keys, this much Parquet input builds a hash table of about 200 MB.
_BYTES_PER_TASK = 16 * 1024 * 1024


class ReplayContext:
    """Per-query access to the input tables and a new working directory on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._folder = make_unique_path(spark, "replay")
        self._in_one_batch = True
        self._tasks = 1
        self._deliver: Callable[[Running], None] | None = None

    def path(self, name: str) -> str:
        """Return a path under this query's working directory."""
        return f"{self._folder}/{name}"

    def read(self, table_name: str, spread: bool = False) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return tables.read_table(self.spark, self.data_dir, table_name, spread)

    def loader(self, table_name: str) -> Loader:
        """Return a loader for jobs that reload the table in every micro-batch."""
        return lambda spark: tables.read_table(spark, self.data_dir, table_name)

    def stream(
        self, table_name: str, batches: int = 1, spread: bool = False, fan_out: int = 1
    ) -> DataFrame:
        """Read a table as a stream, scaling the parallelism used by ``run`` to the table's size.

        ``fan_out`` is the number of rows the job generates per input row before aggregating.
        """
        self._in_one_batch &= batches == 1
        df = tables.stream_table(self.spark, self.data_dir, table_name, batches, spread)
        path = tables.get_table_path(self.data_dir, table_name)
        num_tasks = math.ceil(
            fan_out
            * folders.get_size_bytes(self.spark, path)
            / batches
            / _BYTES_PER_TASK
        )
        self._tasks = max(self._tasks, num_tasks)
        return (
            tables.repartition_large_files(df, path, num_tasks) if fan_out > 1 else df
        )

    def order_topic(self) -> DataFrame:
        """Read the order messages as a stream, repartitioned if needed for parallel parsing."""
        return self.stream("order_messages", spread=True)

    def deliveries(
        self,
        table_name: str,
        time_col: str,
        period: int,
        before: Callable[[Column], object] | None = None,
    ) -> DataFrame:
        """Return a stream that ``run`` feeds with one micro-batch per period of ``time_col``.

        While the job runs, ``before`` is called ahead of each batch with the period's end time.
        An empty table produces a single empty batch.
        """
        spark, df = self.spark, self.read(table_name)
        staging_dir = self.path("waiting")
        source_dir = self.path("arrived")
        tracker = folders.CreatedFolderTracker()
        tracker.write(
            df.withColumn("period", window_index(time_col, period)),
            staging_dir,
            ["period"],
        )
        name_parts = (
            name.partition("=") for name in folders.list_names(spark, staging_dir)
        )
        period_indices = sorted(
            int(value) for column, _, value in name_parts if column == "period"
        )
        if not period_indices:
            tracker.write(df, f"{staging_dir}/period=0")

        def feed_batches(job: Running) -> None:
            for index in period_indices or [0]:
                if before:
                    before(timestamp_seconds(lit((index + 1) * period)))
                folders.rename(
                    spark, f"{staging_dir}/period={index}", f"{source_dir}/{index}"
                )
                job.catch_up()

        self._deliver, self._in_one_batch = feed_batches, False
        folders.make_folder(spark, source_dir)
        return spark.readStream.schema(df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named snapshot table with ``df`` and return the stored data."""
        return SnapshotTable(self.path(name)).put(df)

    def run(
        self,
        start_job: Callable[..., Running],
        *inputs: object,
        into: Callable[[str], StoredTable] = AppendTable,
        until: StopCondition = StopCondition.CAUGHT_UP,
        branches: Iterable[str] = (),
        **options: object,
    ) -> DataFrame:
        """Run ``start_job(*inputs, sink, run, **options)`` to completion and read its sink.

        ``into`` builds the sink from a path; ``branches`` names the queries of a multi-query job.
        """
        if self._deliver and until is StopCondition.CAUGHT_UP:
            until = StopCondition.STOPPED
        sink = into(self.path("output"))
        run = RunConfig(self.path("checkpoint"), until, min_partitions=self._tasks)
        if until is StopCondition.END_OF_INPUT and self._in_one_batch:
            run.announce_end(self.spark)
        with fallback_settings(self.spark, self._settings()):
            job = start_job(*inputs, sink, run, **options)
            try:
                if self._deliver:
                    self._deliver(job)
                if until is not StopCondition.STOPPED:
                    job.wait()
            finally:
                job.stop()
        outputs = [sink.branch(name) for name in branches] or [sink]
        return reduce(
            DataFrame.unionByName, (output.read(self.spark) for output in outputs)
        )

    def _settings(self) -> dict[str, str]:
        """Return the session settings to apply during a run.

        File splits are determined by the reading session's config, not the streaming query's.
        """
        settings = dict(SHARED_CODE_SETTINGS)
        if self._tasks > self.spark.sparkContext.defaultParallelism:
            settings["spark.sql.files.minPartitionNum"] = str(self._tasks)
        return settings

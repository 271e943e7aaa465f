"""Parquet tables with exactly-once batch writes: append, snapshot and upsert.

A batch is written to a hidden directory and then renamed to ``batch=N``, so readers never see a
partial batch, and an existing batch is not rewritten. Like Spark's checkpoints, this requires a
file system with atomic renames. A table has a single writer and is bound to that writer's
checkpoint, because batch IDs restart with a new checkpoint.
"""

from __future__ import annotations

import copy
from abc import abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from streamwatch import folders
from streamwatch.streaming.sinks import Sink

INITIAL_BATCH = -1

_BATCH_DIR_PREFIX = "batch="


class StoredTable(Sink):
    """A table stored as a directory of numbered batches."""

    def __init__(
        self,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        self.partition_by = list(partition_by)
        self._open(path)
        self._schema = schema

    def _open(self, path: str) -> None:
        self.path = path
        self._schema: StructType | None = None
        self._own = folders.CreatedFolderTracker()
        self._branches: dict[str, StoredTable] = {}

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""

    def branch(self, name: str) -> StoredTable:
        if name not in self._branches:
            self._branches[name] = copy.copy(self)
            self._branches[name]._open(f"{self.path}/{name}")
        return self._branches[name]

    def claim(self, spark: SparkSession, checkpoint_id: str) -> None:
        owner_dir = f"{self.path}/_checkpoint"
        if folders.list_names(spark, owner_dir) not in ([], [checkpoint_id]):
            raise RuntimeError(f"{self.path} holds the batches of another checkpoint")
        folders.make_folder(spark, f"{owner_dir}/{checkpoint_id}")

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the IDs of the batches on disk, oldest first."""
        names = folders.list_names(spark, self.path)
        return sorted(
            int(name.removeprefix(_BATCH_DIR_PREFIX))
            for name in names
            if name.startswith(_BATCH_DIR_PREFIX)
        )

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch, outside a streaming query, and return the table."""
        spark = df.sparkSession
        self._add(df, max(self.batches(spark), default=INITIAL_BATCH) + 1)
        return self.read(spark)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_ids = self._batches_from(batch_df.sparkSession, batch_id)
        if not stored_ids:
            self._add(batch_df, batch_id)
        elif batch_id in (stored_ids[-1], INITIAL_BATCH):
            # A replayed batch must still run, or stateful operators upstream would not commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.path} is past batch {batch_id}: it has another checkpoint"
            )

    def _batches_from(self, spark: SparkSession, batch_id: int) -> list[int]:
        return [stored_id for stored_id in self.batches(spark) if stored_id >= batch_id]

    def _add(self, df: DataFrame, batch_id: int) -> None:
        self._own.write(df, self._folder(batch_id), self.partition_by)
        self._schema = df.schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_DIR_PREFIX}{batch_id}"

    def _read_paths(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        reader = spark.read.option("basePath", self.path)
        if self._schema is None:
            return reader.parquet(*paths).drop("batch")
        return reader.schema(self._schema).parquet(*paths).select(*self._schema.names)


class AppendTable(StoredTable):
    """An append-only table, also readable with ``spark.read.parquet(path)``."""

    def attach(self, stream: DataFrame, mode: str) -> DataStreamWriter:
        self._schema = stream.schema
        if mode != "append":
            return super().attach(stream, mode)
        writer = (
            stream.writeStream.outputMode(mode)
            .format("parquet")
            .option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_paths(spark, [self.path])

    def _batches_from(self, spark: SparkSession, batch_id: int) -> list[int]:
        # Checking this ID and the next is enough; a full listing would get slower with every batch.
        candidates = (batch_id, batch_id + 1)
        return [
            candidate
            for candidate in candidates
            if folders.exists(spark, self._folder(candidate))
        ]


class _VersionedTable(StoredTable):
    """A table in which newer batches supersede older ones."""

    @abstractmethod
    def _live(self, stored_ids: list[int]) -> list[int]:
        """Return the IDs of the stored batches that have not been superseded."""

    def _add(self, df: DataFrame, batch_id: int) -> None:
        stored_ids = self.batches(df.sparkSession)
        super()._add(df, batch_id)
        # Retain the previous version for in-flight readers and batch replay.
        keep_ids = {*self._live(stored_ids), *self._live([*stored_ids, batch_id])}
        self._own.keep_only(
            df.sparkSession, {self._folder(keep_id) for keep_id in keep_ids}
        )

    def _read_batches(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read_paths(
            spark, [self._folder(batch_id) for batch_id in batch_ids]
        )


class SnapshotTable(_VersionedTable):
    """Holds only the latest batch: each write replaces the contents."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_batches(spark, self._live(self.batches(spark)))

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Return the latest snapshot before ``batch_id``, or ``None`` if there is none."""
        earlier_ids = [
            stored_id for stored_id in self.batches(spark) if stored_id < batch_id
        ]
        return (
            self._read_batches(spark, self._live(earlier_ids)) if earlier_ids else None
        )

    def _live(self, stored_ids: list[int]) -> list[int]:
        return stored_ids[-1:]


class UpsertTable(_VersionedTable):
    """Upserts batches into one row per key, using merge-on-read.

    ``merge`` reduces rows to one per key and preserves their columns. Like a sum or a maximum, it
    must give the same result however its input is split.

    Write cost scales with the batch rather than the table: only the reduced batch is stored, and
    ``read`` merges the stored batches. Every 8th batch is compacted with the previous 7, every
    64th with the previous 63, and so on, which keeps the number of live batches small.
    """

    FAN_IN = 8

    def __init__(
        self,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        super().__init__(path, partition_by, schema)
        self.merge = merge

    def read(self, spark: SparkSession) -> DataFrame:
        live_ids = self._live(self.batches(spark))
        df = self._read_batches(spark, live_ids)
        return df if len(live_ids) == 1 else self.merge(df)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        live_ids = self._live(self.batches(df.sparkSession))
        ids_to_compact = [
            live_id for live_id in live_ids if live_id >= self._first_covered(batch_id)
        ]
        if ids_to_compact:
            df = df.unionByName(self._read_batches(df.sparkSession, ids_to_compact))
        super()._add(self.merge(df), batch_id)

    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the oldest batch whose rows are included in batch ``batch_id``."""
        span = 1
        while batch_id >= 0 and (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return batch_id + 1 - span

    def _live(self, stored_ids: list[int]) -> list[int]:
        live_ids: list[int] = []
        for batch_id in reversed(stored_ids):
            if not live_ids or batch_id < self._first_covered(live_ids[-1]):
                live_ids.append(batch_id)
        return live_ids[::-1]

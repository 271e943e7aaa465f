"""Output sinks: the base interface and its console and Kafka implementations."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from streamwatch.functions.json_text import row_json


class Sink(ABC):
    """An output destination that accepts either a stream or individual numbered batches."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch. After a failure, the batch may be replayed with the same ID."""

    def put(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame outside a streaming query and return it."""
        self.write(df, 0)
        return df

    def attach(self, stream: DataFrame, mode: str) -> DataStreamWriter:
        """Return a writer that sends the stream to this sink in the given output mode."""
        return stream.writeStream.outputMode(mode).foreachBatch(self.write)

    def branch(self, name: str) -> Sink:
        """Return the sink for one of several queries that share this destination."""
        return self

    def claim(self, spark: SparkSession, checkpoint_id: str) -> None:
        """Bind to the checkpoint that assigns batch IDs. Only sinks that skip replays need this."""


class FormatSink(Sink):
    """Writes to any named Spark output format with the given options."""

    def __init__(self, name: str, options: Mapping[str, str] | None = None) -> None:
        self.name = name
        self.options = dict(options or {})

    def encode(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the schema that the output format expects."""
        return df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.encode(batch_df).write.format(self.name).options(**self.options).mode(
            "append"
        ).save()

    def attach(self, stream: DataFrame, mode: str) -> DataStreamWriter:
        writer = self.encode(stream).writeStream.outputMode(mode)
        return writer.format(self.name).options(**self.options)


class ConsoleSink(Sink):
    """Prints every row as a line of JSON, with a header for each batch.

    Rows are fetched one partition at a time to avoid collecting a large batch on the driver. If
    ``preview`` is set, only that many rows are printed, followed by the number omitted.
    """

    _printing = threading.Lock()

    def __init__(self, preview: int | None = None, title: str = "batch") -> None:
        self.preview = preview
        self.title = title

    def branch(self, name: str) -> Sink:
        return ConsoleSink(self.preview, f"{name} {self.title}")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        json_col = to_json(
            struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
        )
        with self._printing:
            print(f"-- {self.title} {batch_id}")
            omitted_count = 0
            for index, (text,) in enumerate(
                batch_df.select(json_col).toLocalIterator()
            ):
                if self.preview is None or index < self.preview:
                    print(text)
                else:
                    omitted_count += 1
            print(f"-- and {omitted_count} more\n" if omitted_count else "", flush=True)


class KafkaSink(FormatSink):
    """Writes rows to a Kafka topic with at-least-once delivery.

    Rows with only a ``value`` column are sent as is; all others are serialized as JSON objects.
    """

    def __init__(
        self, servers: str, topic: str, options: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(
            "kafka",
            {"kafka.bootstrap.servers": servers, "topic": topic, **(options or {})},
        )

    def encode(self, df: DataFrame) -> DataFrame:
        return (
            df if df.columns == ["value"] else df.select(row_json("*").alias("value"))
        )

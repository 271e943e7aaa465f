"""Test helpers for building small inputs, streaming them, and collecting results as tuples."""

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import partial
from io import StringIO

import pyarrow as pa
import pyarrow.parquet as pq

from streamwatch.catalog import QUERIES
from streamwatch.schemas import TABLE_SCHEMAS
from streamwatch.streaming.runs import RunConfig, StopCondition
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import SnapshotTable

MIDNIGHT = datetime(2024, 3, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def at(seconds):
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(schema, records):
    """Build an Arrow table from a table name or DDL schema and tuples or dicts; missing columns are null."""
    columns = dict(
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_df(spark, schema, records):
    """Create a batch DataFrame from the records."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(folder, tables):
    """Write every table as Parquet, empty unless given in ``tables``, and return the folder path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, with timestamps as seconds after ``MIDNIGHT``."""

    def normalize(value):
        return (
            (value - MIDNIGHT).total_seconds() if isinstance(value, datetime) else value
        )

    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return Counter(tuple(map(normalize, record.values())) for record in records)


def as_multiset(*expected):
    """Build a multiset of expected rows to compare with the result of ``rows``."""
    return Counter(expected)


def eventually(condition, seconds=60):
    """Poll ``condition`` and return whether it becomes true within ``seconds``."""
    deadline = time.monotonic() + seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return bool(condition())


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def order(order_id, state, seconds, **fields):
    """Build a typed order event whose arrival time defaults to its event time."""
    defaults = {
        "bank_no": "b1",
        "merchant_id": "m1",
        "term_type": "pos",
        "arrival_time": at(seconds),
    }
    return {
        "id": order_id,
        "state": state,
        "trade_time": at(seconds),
        **defaults,
        **fields,
    }


def message(value, seconds=0, offset=0, key=None, partition=0):
    """Build a Kafka message record."""
    return {
        "msg_offset": offset,
        "partition_id": partition,
        "topic": "events",
        "msg_key": key.encode() if isinstance(key, str) else key,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "broker_time": at(seconds),
        "time_type": 1,
    }


def make_order_message(order_id, state, seconds, offset=0, **fields):
    """Build a message with an order event as its JSON payload."""
    body = order(order_id, state, seconds, **fields)
    return message(json.dumps(body, default=str), seconds, offset)


def write_file_atomically(folder, text):
    """Add a text file to a folder atomically, so readers never see a partial write."""
    folder.mkdir(exist_ok=True)
    (folder / "_draft").write_bytes(text.encode())
    (folder / "_draft").rename(folder / f"{len(os.listdir(folder))}.txt")


def run_concurrently(spark, tasks):
    """Run ``task(session)`` for each task in a thread pool and return the futures by name.

    Small queries spend most of their time waiting, so this speeds up the suite considerably.
    """
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(task, spark.newSession()) for name, task in tasks.items()
        }


def submit_queries(spark, data_dir, names):
    """Run the named queries concurrently and return futures of their results as Arrow tables."""

    def run_query(name, session):
        return QUERIES[name](session, data_dir).toArrow()

    return run_concurrently(spark, {name: partial(run_query, name) for name in names})


class FakeTopic:
    """A fake Kafka topic backed by a folder. Each ``send`` adds one Parquet file to the stream."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = TABLE_SCHEMAS.get(schema, schema)
        folder.mkdir(parents=True)

    def send(self, *records):
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(self.schema, records), staging_path)
        staging_path.rename(self.folder / f"{len(os.listdir(self.folder))}.parquet")
        return self

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))

    def read(self, spark=None):
        return (spark or self.spark).read.schema(self.schema).parquet(str(self.folder))


class RecordingSink(Sink):
    """A sink that buffers rows in memory. ``news`` returns and clears the buffered rows."""

    def __init__(self, *columns):
        self.columns = columns
        self.delivered = Counter()

    def write(self, batch_df, batch_id):
        self.delivered.update(rows(batch_df, *self.columns))

    def news(self):
        new_rows, self.delivered = self.delivered, Counter()
        return new_rows


class StreamHarness:
    """Provides fake topics, paths and a single checkpoint in a fresh folder."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def path(self, name):
        return str(self.folder / name)

    def feed(self, table):
        return FakeTopic(self.spark, self.folder / table, table)

    def run(self, until=StopCondition.CAUGHT_UP, **settings):
        return RunConfig(self.path("checkpoint"), until, **settings)

    def remembered(self):
        """Read a stateful job's state snapshot as of its latest batch."""
        return SnapshotTable(self.path("checkpoint/memory")).read(self.spark)

    def stepper(self, table, start_job, *columns):
        """Build a function that sends records, reruns ``start_job(stream, sink, run)`` and returns new rows."""
        topic = self.feed(table)
        sink = RecordingSink(*columns)

        def run_step(*records, until=StopCondition.CAUGHT_UP):
            start_job(topic.send(*records).stream(), sink, self.run(until)).wait()
            return sink.news()

        return run_step

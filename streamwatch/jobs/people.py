"""CSV files of ``name,age,timestamp`` that land in a folder: counting and loading them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from streamwatch.functions.text import parse_int
from streamwatch.functions.times import MINUTE, parse_time
from streamwatch.operators.decoding import evaluate_once
from streamwatch.operators.windows import count_by_window
from streamwatch.sources.lines import PEOPLE_FIELDS, with_people_fields
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable
from streamwatch.workspace import materialize

SCOPES = {"all": "true", "age_over_20": "age > 20"}
"""Default count scopes, mapping each scope name to its SQL filter condition."""


def _cast_fields(fields: DataFrame) -> DataFrame:
    """Parse the string fields into typed columns, keeping the raw age in ``age_text``."""
    return evaluate_once(
        fields.withColumnRenamed("age", "age_text"),
        {"age": parse_int(col("age_text")), "event_time": parse_time(col("timestamp"))},
    )


def name_counts(fields: DataFrame, scope: str, condition: str) -> DataFrame:
    """Count rows matching a SQL condition by 10-minute window and name, skipping bad timestamps."""
    counts = count_by_window(
        _cast_fields(fields).filter(condition), "event_time", 10 * MINUTE, ["name"]
    )
    return counts.select(lit(scope).alias("scope"), "*")


def start_name_counts(
    fields: DataFrame, sink: Sink, run: RunConfig, scopes: Mapping[str, str] = SCOPES
) -> Running:
    """Emit each scope's counts in complete mode after every batch. Late rows are never dropped.

    Each scope runs as a separate query, and the job ends when any of them stops.
    """

    def start_scope(scope: str, branch_sink: Sink, branch_run: RunConfig) -> Running:
        return branch_run.start(
            name_counts(fields, scope, scopes[scope]), branch_sink, "complete"
        )

    return run.start_branches(
        {scope: partial(start_scope, scope) for scope in scopes}, sink
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, recording the first ``problem`` and the raw text of invalid ones."""

    def is_unparseable(raw_column: str, parsed_column: str) -> Column:
        return col(raw_column).isNotNull() & col(parsed_column).isNull()

    fields = with_people_fields(lines.filter(trim("line_text") != ""))
    error_code = (
        when(col("n_fields") != len(PEOPLE_FIELDS), "field_count")
        .when(is_unparseable("timestamp", "event_time"), "bad_time")
        .when(is_unparseable("age_text", "age"), "bad_age")
    )
    return _cast_fields(fields).select(
        "file_id",
        "line_no",
        "name",
        "age",
        "event_time",
        error_code.alias("problem"),
        when(error_code.isNotNull(), col("line_text")).alias("raw_text"),
        error_code.isNotNull().alias("quarantined"),
    )


def people_table(path: str) -> AppendTable:
    """Return the parsed-line table. Invalid rows and their raw text go to ``quarantined=true``."""
    return AppendTable(path, partition_by=["quarantined"])


def load_new_files(lines: DataFrame, table: AppendTable) -> DataFrame:
    """Append files that are not yet loaded to a ``people_table`` and return its contents."""
    spark = lines.sparkSession
    if table.batches(spark):
        loaded_files = materialize(
            table.read(spark).select("file_id").distinct(), "loaded-files"
        )
        lines = lines.join(loaded_files, "file_id", "left_anti")
    return table.put(parse_lines(lines))

"""Line-oriented streaming sources: sockets and directories of text or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, get, size

from streamwatch.functions.text import unquote_csv_field, split_csv
from streamwatch.operators.decoding import evaluate_once

PEOPLE_FIELDS = ("name", "age", "timestamp")


def to_lines(df: DataFrame) -> DataFrame:
    """Select ``value`` as ``line_text`` and the micro-batch timestamp as ``received_at``."""
    return df.select(
        current_timestamp().alias("received_at"), col("value").alias("line_text")
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a socket. The source is not replayable, so a restart loses unread lines."""
    return to_lines(
        spark.readStream.format("socket").options(host=host, port=port).load()
    )


def stream_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and new text files in a directory."""
    return to_lines(spark.readStream.text(path))


def with_people_fields(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Add the first three CSV fields of ``line_text`` as string columns, plus ``n_fields``.

    Spark's CSV reader is avoided because it accepts "2024" as a timestamp and fails on lines with
    a very large number of fields.
    """
    split_df = evaluate_once(lines, {"fields": split_csv(col("line_text"), separator)})
    columns = {
        name: unquote_csv_field(get("fields", index))
        for index, name in enumerate(PEOPLE_FIELDS)
    }
    return split_df.withColumns({**columns, "n_fields": size("fields")}).drop("fields")


def stream_people_folder(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Fields of the headerless ``name,age,timestamp`` files in a folder, later ones included."""
    lines = spark.readStream.text(path).toDF("line_text")
    return with_people_fields(lines, separator).select(*PEOPLE_FIELDS)

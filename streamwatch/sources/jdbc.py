"""JDBC readers for tables and queries. Callers supply credentials through ``options``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    split_by: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a table with filter pushdown and column pruning. Every action re-queries the database.

    If ``split_by`` names an integer column, the read is partitioned across ``connections`` tasks.
    The column's current range only sets the partition boundaries; rows added outside that range
    later are still read.
    """
    jdbc_options = {**(options or {}), "url": url, "dbtable": table}
    if split_by:
        bounds_query = (
            f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}"
        )
        low, high = read_database_query(spark, url, bounds_query, options).first()
        if low is not None:
            jdbc_options.update(
                partitionColumn=split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=connections,
            )
    return spark.read.format("jdbc").options(**jdbc_options).load()


def read_database_query(
    spark: SparkSession,
    url: str,
    query: str,
    options: Mapping[str, str] | None = None,
    types: str | None = None,
) -> DataFrame:
    """Read the result of a SQL query. ``types`` (e.g. ``"id bigint"``) overrides column types."""
    jdbc_options = {**(options or {}), "url": url, "query": query}
    if types:
        jdbc_options["customSchema"] = types
    return spark.read.format("jdbc").options(**jdbc_options).load()

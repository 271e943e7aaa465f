"""Readers for Kafka topics, databases, directories, sockets and stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Loader = Callable[[SparkSession], DataFrame]
"""A callable that reads the current contents of a source each time it is called."""

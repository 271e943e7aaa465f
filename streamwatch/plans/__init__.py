"""Predefined queries over a directory of stored tables.

Each query is a function of ``(spark, data_dir)`` that connects a job to its tables, runs it and
returns a DataFrame. Streaming jobs run as real streaming queries, writing output and checkpoints to
a new subdirectory of the cluster's shared storage. ``sql/`` contains plain SQL reference
implementations of the exact results, which the tests compare against.
"""

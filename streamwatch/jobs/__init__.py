"""Monitoring jobs.

A ``start_*`` function takes input DataFrames, a sink and a ``RunConfig``, and returns the running
job. Every other public function maps DataFrames to a DataFrame or populates a stored table.
"""

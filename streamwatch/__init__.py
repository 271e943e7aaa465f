"""Monitoring of payment orders, logs, text and web pages on Apache Spark."""

__version__ = "0.1.0"

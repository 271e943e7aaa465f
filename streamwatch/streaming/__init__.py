"""Streaming query lifecycle management, input handling and sinks."""

"""Timestamp arithmetic in UTC, independent of the session time zone. Durations are in seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with a space or ``T`` separator, assuming UTC if it has no offset.

    Any other format returns null. A plain cast would also accept a bare year or date, which would
    assign events to the wrong windows.
    """
    with_offset = when(text.rlike(rf"{_DATE_AND_TIME}\z"), concat(text, lit("Z"))).when(
        text.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), text
    )
    return with_offset.try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def window_index(time: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(unix_micros(time), window_seconds * MICROS_PER_SECOND)


def floor_time(time: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(window_seconds * MICROS_PER_SECOND))
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. ``seconds`` may be negative."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def clamp_to_initial_watermark(time: Column) -> Column:
    """Clamp a timestamp to at least one second after the Unix epoch.

    A stream's watermark starts at the epoch, so Spark treats older events as late even in the
    first batch. Terminals send such timestamps after a clock reset.
    """
    min_timestamp = timestamp_seconds(lit(1))
    return when(time < min_timestamp, min_timestamp).otherwise(time)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(window_index(time, DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    """Return the hour in UTC, from 0 to 23."""
    return pmod(window_index(time, HOUR), lit(24)).cast("int")

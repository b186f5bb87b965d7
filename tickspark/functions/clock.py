"""UTC time arithmetic that is independent of the session time zone. Durations are in microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.functions import as_column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer column, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def offset_in_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the timestamp's offset from the start of its epoch-aligned bucket."""
    return F.pmod(F.unix_micros(timestamp), F.lit(width))


def bucket_start(timestamp: Column | str, width: int) -> Column:
    """Return the start of the epoch-aligned bucket containing the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - offset_in_bucket(timestamp, width)
    )


def bucket_number(timestamp: Column | str, width: int) -> Column:
    """Return the index of the timestamp's bucket, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def shift_timestamp(timestamp: Column | str, duration: Column | int) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = as_column(millis)
    return F.when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2025-01-31 23:59:00``, truncating fractional seconds."""
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_day(timestamp).cast("string"),
        floor_div(offset_in_bucket(timestamp, DAY), HOUR),
        floor_div(offset_in_bucket(timestamp, HOUR), MINUTE),
        floor_div(offset_in_bucket(timestamp, MINUTE), SECOND),
    )

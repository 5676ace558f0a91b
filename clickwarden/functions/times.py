"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1000
MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Sentinel earlier than any real timestamp, in either epoch seconds or microseconds.
NEVER = -(2**62)


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (instant - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int) -> Column:
    """Convert epoch microseconds to a constant timestamp that allows predicate pushdown."""
    return F.timestamp_micros(F.lit(micros))


def int_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def tick_after(instant: Column | str, slide_s: int) -> Column:
    """Return the first tick strictly after a timestamp, in epoch seconds.

    This is the first tick whose window includes the timestamp.
    """
    return floor_to(F.unix_seconds(instant), slide_s) + slide_s


def tick_at_or_after(micros: Column, slide_s: int) -> Column:
    """Return the first tick at or after an epoch-microsecond timestamp, in epoch seconds."""
    return int_div(ceil_to(micros, slide_s * MICROS_PER_SECOND), MICROS_PER_SECOND)


def period_start(instant: Column | str, length_s: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(instant), length_s))


def epoch_seconds_to_date(epoch_s: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(int_div(floor_to(epoch_s, DAY_S), DAY_S).cast("int"))


def to_utc_date(instant: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_seconds_to_date(F.unix_seconds(instant))

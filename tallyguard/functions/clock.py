"""Event time, quarter-hour buckets and timestamp conversions.

All timestamps are stored in UTC as ``timestamp_ntz``, and nothing here depends on the session
time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyguard.functions.columns import ColumnOrName, as_column, integer_divide

# The source measures time in one-hour steps, with step 1 starting at CALENDAR_START.
CALENDAR_START = "2024-01-01 00:00:00"
LAST_STEP = 743
HOURS_PER_DAY = 24
QUARTERS_PER_HOUR = 4

_QUARTER_HOUR = "INTERVAL 15 MINUTES"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Counting from year 1 keeps bucket indexes non-negative, so integer division rounds down.
_FIRST_QUARTER_HOUR = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def has_event_time(step: ColumnOrName = "step") -> Column:
    """Check whether the step is in the valid range, 1 to ``LAST_STEP``."""
    return as_column(step).between(1, LAST_STEP)


def event_time(step: ColumnOrName = "step") -> Column:
    """Return the step's start timestamp, or null if the step is out of range."""
    start = expr(f"TIMESTAMP_NTZ '{CALENDAR_START}'")
    return when(has_event_time(step), start + (as_column(step) - 1) * hours(1))


def event_day(step: ColumnOrName = "step") -> Column:
    """Return the step's 1-based day number, or 0 if the step is null or out of range."""
    day = integer_divide(as_column(step) - 1, HOURS_PER_DAY) + 1
    return when(has_event_time(step), day).otherwise(0).cast("int")


def event_day_to_date(day: int) -> date:
    """Convert a 1-based event day to a date."""
    return datetime.fromisoformat(CALENDAR_START).date() + timedelta(days=day - 1)


def hour_of_day(step: ColumnOrName = "step") -> Column:
    """Return the step's hour of day (0 to 23), or null if the step is out of range."""
    return when(has_event_time(step), (as_column(step) - 1) % HOURS_PER_DAY)


def quarter_hour_index(timestamp: ColumnOrName) -> Column:
    """Return the index of the quarter-hour bucket that contains ``timestamp``."""
    return integer_divide(
        as_column(timestamp) - expr(_FIRST_QUARTER_HOUR), expr(_QUARTER_HOUR)
    ).cast("int")


def quarter_hour_start(index: ColumnOrName) -> Column:
    """Return the start timestamp of the quarter-hour bucket with the given index."""
    return expr(_FIRST_QUARTER_HOUR) + as_column(index) * expr(_QUARTER_HOUR)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    quarter_index = quarter_hour_index(timestamp)
    return quarter_hour_start(quarter_index - quarter_index % QUARTERS_PER_HOUR)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return integer_divide(as_column(timestamp) - expr(_UNIX_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return expr(_UNIX_EPOCH) + as_column(micros) * expr(_MICROSECOND)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type watermarks accept."""
    return timestamp_micros(to_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(instant))


def utc_now() -> Column:
    """Return the start time of the current query or micro-batch in UTC."""
    return from_instant(current_timestamp())

"""Date and time utilities for epoch milliseconds.

These functions are independent of the session time zone and do not raise on out-of-range timestamps.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    length,
    lit,
    pmod,
    replace,
    substr,
    timestamp_millis,
    to_utc_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = date(1970, 1, 1)
# Spark stores timestamps as 64-bit microseconds; this millisecond limit guards against overflow.
_TIMESTAMP_LIMIT_MS = 9 * 10**15


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


def time_bucket(ms: Column | str, width_ms: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return floor((col(ms) if isinstance(ms, str) else ms) / width_ms)


def epoch_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to UTC days since the epoch."""
    return time_bucket(ms, DAY_MS)


def weekday(day: Column) -> Column:
    """Return the day of the week for an epoch day, from 0 (Monday) to 6 (Sunday)."""
    return pmod(day + _EPOCH.weekday(), lit(7))


def week_start(day: Column) -> Column:
    """Return the Monday on or before an epoch day."""
    return day - weekday(day)


def epoch_day_to_date(day: Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(day.try_cast("int"))


def valid_epoch_day(day: Column) -> Column:
    """Return the epoch day, or null if it falls outside the years 1 to 9999."""
    return when(day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days), day)


def format_epoch_day(day: Column) -> Column:
    """Format an epoch day as ``yyyyMMdd``, or return null if it is out of range."""
    return replace(epoch_day_to_date(valid_epoch_day(day)).cast("string"), lit("-"))


def parse_epoch_day(ms_text: Column) -> Column:
    """Parse an epoch millisecond string into an epoch day, dropping its last three characters to get seconds."""
    seconds = substr(ms_text, lit(1), length(ms_text) - 3).try_cast("bigint")
    return floor(seconds / (DAY_MS // SECOND_MS))


def ms_to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if they are out of range."""
    return timestamp_millis(
        when(ms.between(-_TIMESTAMP_LIMIT_MS, _TIMESTAMP_LIMIT_MS), ms)
    )


def local_day(ms: Column, time_zone: str) -> Column:
    """Return the calendar day of a timestamp in ``time_zone``, as days since the epoch."""
    return epoch_day(unix_millis(from_utc_timestamp(ms_to_timestamp(ms), time_zone)))


def local_midnight(day: Column, time_zone: str) -> Column:
    """Return the start of a calendar day in ``time_zone``, in epoch seconds."""
    return unix_seconds(to_utc_timestamp(timestamp_millis(day * DAY_MS), time_zone))

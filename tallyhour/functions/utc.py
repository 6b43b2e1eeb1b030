"""Date and time arithmetic in UTC.

``date_trunc``, ``to_date`` and day intervals depend on the session time zone. These functions use epoch
offsets instead, so payouts are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from tallyhour.functions import ColumnOrName, as_column
from tallyhour.periods import HOUR, MICROSECOND

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_floor(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // MICROSECOND)))


def hour_floor(timestamp: ColumnOrName) -> Column:
    return time_floor(timestamp, HOUR)


def hour_ceiling(timestamp: ColumnOrName) -> Column:
    """Round ``timestamp`` up to the hour, giving the first hourly sample that includes a transfer at that time."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(HOUR // MICROSECOND)))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start_from_date(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def week_start_from_timestamp(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``timestamp``, as a date."""
    return week_start_from_date(utc_date(timestamp))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours between two hour-aligned timestamps."""
    return ((unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_HOUR).cast("int")


def within(
    timestamp: ColumnOrName, start: Column | datetime, end: Column | datetime
) -> Column:
    """Check whether ``timestamp`` is in the half-open range ``[start, end)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= start) & (timestamp < end)


def explode_weeks(first_week: ColumnOrName, last_week: ColumnOrName) -> Column:
    """Generate one row per Monday from ``first_week`` through ``last_week``; none if the range is reversed."""
    is_valid_range = as_column(first_week) <= as_column(last_week)
    return explode(
        when(is_valid_range, sequence(first_week, last_week, expr("INTERVAL 7 DAYS")))
    )

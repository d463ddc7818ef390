"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000
MICROS_PER_DAY = 86400 * 1_000_000



def to_utc_datetime(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: dt.datetime | str) -> int:
    v = to_utc_datetime(value)
    delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or ISO string (UTC), or a Column as is."""
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def parse_interval(length: str | dt.timedelta) -> dt.timedelta:
    """'1 hour', '10 minutes', '30 seconds', '2 days' or a timedelta."""
    if isinstance(length, dt.timedelta):
        return length
    n, unit = length.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return dt.timedelta(seconds=float(n) * seconds)


def floor_ts(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of the given width holding ts (exact
    integer arithmetic on microseconds)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(ts: Column) -> Column:
    return floor_ts(ts, MICROS_PER_HOUR)


def minute_start(ts: Column) -> Column:
    return floor_ts(ts, MICROS_PER_MINUTE)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    in_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")


def format_utc(value: dt.datetime | str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    return to_utc_datetime(value).strftime(fmt)


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp column as UTC wall-clock text, whatever the session time zone.

    ``to_utc_timestamp(ts, session zone)`` gives the instant whose session-zone
    wall clock equals ts's UTC wall clock, which ``date_format`` then prints.
    """
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)

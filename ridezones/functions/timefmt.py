"""Ride time as text and back, and calendar parts of a ride time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ride time text: date, time and an optional fraction of 1 to 6 digits.
RIDE_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ride_time_text(dt) -> Column:
    """yyyy-MM-dd HH:mm:ss.f with the fraction trimmed; null stays null.

    The fraction keeps at least one digit (08:00:00.0, 08:00:00.25). A cast prints
    the wall-clock time; formatting by pattern would go through the session zone.
    """
    text = _col(dt).cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def parse_ride_time(text) -> Column:
    """TIMESTAMP_NTZ from ride time text; null for anything else."""
    text = _col(text)
    return F.when(text.rlike(RIDE_TIME_REGEX), text.try_cast("timestamp_ntz"))


def hour_of_day(dt) -> Column:
    """Hour 0-23 of the wall-clock time; null for a null time."""
    return F.hour(_col(dt))


def floor_minutes(dt, minutes: int) -> Column:
    """The wall-clock time cut down to a multiple of ``minutes`` (at most 60) in its hour."""
    dt = _col(dt)
    part = F.make_dt_interval(mins=F.minute(dt) % minutes, secs=F.date_part(F.lit("SECOND"), dt).cast("decimal(18,6)"))
    return dt - part


def utc_wall_clock(instant) -> Column:
    """A TIMESTAMP as the wall-clock time in UTC, whatever the session's zone."""
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def wall_clock_micros(dt) -> Column:
    """Microseconds from 1970 to a wall-clock time, on a clock that no time zone changes."""
    dt = _col(dt)
    seconds = F.unix_date(F.to_date(dt)) * F.lit(86400).cast("long") + F.hour(dt) * 3600 + F.minute(dt) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), dt) * 1_000_000).cast("long")


def weekday_iso(dt) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(dt)) + 5) % 7) + 1


def month_start(dt) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(dt)), "month")

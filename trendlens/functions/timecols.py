"""Time columns computed from epoch seconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How reports print an instant: e.g. "2026-03-01 01:05:00.0", one fraction digit.
REPORT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.S"


# Known times lie in the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def is_instant(seconds: Column) -> Column:
    """True for epoch seconds in the years 1 to 9999.

    A feed that sends milli- or microseconds as seconds gives times far
    beyond them.  Such a row has no known time, like one without a time.
    """
    return seconds.between(FIRST_SECOND, LAST_SECOND)


def instant_from_seconds(seconds: Column) -> Column:
    """Epoch seconds -> timestamp (an instant), null outside the years 1 to 9999."""
    return F.when(is_instant(seconds), F.timestamp_seconds(seconds))


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def hour_start(seconds: Column) -> Column:
    """Start of the UTC clock hour of epoch seconds, as an instant."""
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))


def format_instant(ts: Column, zone: str = "UTC", pattern: str = REPORT_TIME_PATTERN) -> Column:
    """Render an instant as wall-clock text in ``zone``, whatever the session zone.

    The instant is first turned into the session's wall clock (a cast to
    timestamp_ntz), then moved from the session zone to ``zone``.
    """
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)

"""Dates and times of day from delivered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.config import WEEKEND_DAYS

# Day-first date with one or two digits for day and month.
DAYFIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Time of day H:MM or HH:MM, hour 0-23.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_dayfirst(c: str | Column) -> Column:
    """Parse ``d/M/yyyy`` text to a date; null when null, malformed or not a real day."""
    c = _col(c)
    return F.when(c.rlike(DAYFIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def iso_week(date: str | Column) -> Column:
    """ISO-8601 week number of a date (2000-01-01 is week 52)."""
    return F.weekofyear(_col(date))


def month_of_year(date: str | Column) -> Column:
    """Month 1 to 12 of a date."""
    return F.month(_col(date))


def is_weekend(day_name: str | Column, weekend: Iterable[str] = WEEKEND_DAYS) -> Column:
    """1 when the day name is a weekend day, else 0 (also for null)."""
    return F.when(_col(day_name).isin(*weekend), 1).otherwise(0)


def minutes_of_day(c: str | Column) -> Column:
    """Minutes since midnight of ``H:MM`` or ``HH:MM`` text; null when not a valid time."""
    c = _col(c)
    hours, minutes = F.substring_index(c, ":", 1), F.substring(c, -2, 2)
    return F.when(c.rlike(TIME_PATTERN), hours.cast("int") * 60 + minutes.cast("int"))


def hour_of_day(c: str | Column) -> Column:
    """Hour 0 to 23 of ``H:MM`` or ``HH:MM`` text; null when not a valid time."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.regexp_extract(c, TIME_PATTERN, 1).cast("int"))


def in_time_window(c: str | Column, start: str = "00:00", end: str = "05:00") -> Column:
    """1 when the time lies strictly between ``start`` and ``end``, 0 otherwise, null without a time."""
    h0, m0 = (int(x) for x in start.split(":"))
    h1, m1 = (int(x) for x in end.split(":"))
    mins = minutes_of_day(c)
    return ((mins > h0 * 60 + m0) & (mins < h1 * 60 + m1)).cast("int")

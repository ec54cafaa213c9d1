"""Date helpers.

Cutoffs are computed once per call as Python dates and enter plans as
literals, so comparisons on bare date columns reach the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def as_date(value: dt.date | str | None) -> dt.date:
    """Resolve an as_of parameter: a date, an ISO string, or None for today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Move a date by whole calendar months, clipping to the month's last day."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_of(col: Column | str) -> Column:
    """First day of a date column's month."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_boundaries(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from start to end (31 Jan to 1 Mar is 2)."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def iso_weekday(col: Column) -> Column:
    """Day of the week, 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(col) + 5) % 7) + 1

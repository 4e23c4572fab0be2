"""Date and time parsing that never fails a job on bad text.

Spark runs with ANSI mode on, where ``to_date`` raises on malformed input; the
``try_`` forms give null instead, which is what every analysis wants for the
dirty date texts it receives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text: four-digit year, one- or two-digit month and day.
YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YMD_PATTERN = "yyyy-M-d"
# Emergency-call texts: day as month/day/year, availability on a 12-hour clock.
US_DAY_PATTERN = "MM/dd/yyyy"
US_CLOCK_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd_date(c: str | Column) -> Column:
    """Trimmed ``yyyy-M-d`` text naming a real day, else null (2023-02-30, 03/15/2023, '' give null)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(YMD_SHAPE), F.try_to_date(text, YMD_PATTERN))


def parse_us_day_timestamp(c: str | Column) -> Column:
    """``MM/dd/yyyy`` text to a midnight timestamp, null if it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(US_DAY_PATTERN))


def parse_us_date(c: str | Column) -> Column:
    """``MM/dd/yyyy`` text to a date, null if it does not parse."""
    return F.try_to_date(_col(c), US_DAY_PATTERN)


def parse_us_clock_timestamp(c: str | Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` on a 12-hour clock, so 12:05:00 AM is 00:05."""
    return F.try_to_timestamp(_col(c), F.lit(US_CLOCK_PATTERN))


def days_between(end: str | Column, start: str | Column) -> Column:
    """End minus start in whole days."""
    return F.datediff(_col(end), _col(start))


def month_start(c: str | Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(c), "month")


def month_start_ts(c: str | Column) -> Column:
    """The first day of a timestamp's month, as a date (null stays null)."""
    return F.trunc(F.to_date(_col(c)), "month")


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open ``[1 January year, 1 January year + 1)`` as timestamp literals.

    A range on the column (rather than ``year(c) = y``) lets Parquet skip row
    groups when the column is stored.
    """
    return (F.lit(dt.datetime(year, 1, 1)), F.lit(dt.datetime(year + 1, 1, 1)))

"""Calendar expressions.

Three week conventions are in use and each has its own named expression:
Monday-started buckets (``monday_week``), ISO weeks (``iso_week``) and the
Sunday-started week-of-year of the calendar dimension (``sunday_week``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day(col: Column | str) -> Column:
    """Calendar date of a timestamp or date column."""
    return F.to_date(_c(col))


def monday_week(col: Column | str) -> Column:
    """Monday on or before the date of ``col``."""
    return F.trunc(F.to_date(_c(col)), "week")


def month_start(col: Column | str) -> Column:
    return F.trunc(F.to_date(_c(col)), "month")


def iso_week(col: Column | str) -> Column:
    return F.weekofyear(F.to_date(_c(col)))


def sunday_week(col: Column | str) -> Column:
    """Week of year counting Sunday-started weeks, 0-53 (not ISO)."""
    d = F.to_date(_c(col))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def season(month: Column) -> Column:
    """Meteorological season name of a month number (Mar-May is Spring)."""
    return (
        F.when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Autumn"))
        .otherwise(F.lit("Winter"))
    )


def season_of(col: Column | str) -> Column:
    return season(F.month(_c(col)))


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ISO text, independent of the session zone."""
    return F.to_timestamp_ntz(F.lit(text))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end`` (floored)."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def date_key(col: Column | str) -> Column:
    """YYYYMMDD text of a date or timestamp."""
    return F.date_format(F.to_date(_c(col)), "yyyyMMdd")

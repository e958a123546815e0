"""Unit, date and name derivations used by the observation tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fahrenheit_to_celsius(f: Column) -> Column:
    """°F to whole °C as DOUBLE, halves rounded away from zero.

    The input is widened to DOUBLE first, so a FLOAT such as 32.9 keeps its
    exact binary value (slightly above 32.9) and converts to 1.  Adding 0.0
    turns the -0.0 that ``round`` gives for small negatives into 0.0.  NULL
    stays NULL and NaN stays NaN.
    """
    c = (f.cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)
    return F.round(c, 0) + F.lit(0.0)


def city_name(address: Column) -> Column:
    """Text before the first ", " of an address, or all of it; NULL stays NULL."""
    return F.substring_index(address, ", ", 1)


def event_date(local_time: Column) -> Column:
    """Text before the first space of a local time, or all of it."""
    return F.substring_index(local_time, " ", 1)


def date_prefix(text: Column) -> Column:
    """The calendar date in the first ten characters, NULL when not a date.

    The characters must read YYYY-MM-DD; a cast alone takes "2024" too.
    """
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))


#: Unix times of the years 1 to 9999, which timestamps and dates can hold.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _floor_multiple(seconds: Column, step: int) -> Column:
    """``seconds`` rounded down; NULL for times, such as ones in microseconds,
    that no date can hold."""
    known = F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    return known - F.pmod(known, F.lit(step))


def utc_hour(epoch: Column) -> Column:
    """Start of the UTC hour holding a unix time, independent of session zone."""
    return F.timestamp_seconds(_floor_multiple(epoch, 3600))


def utc_date(epoch: Column) -> Column:
    """UTC calendar date of a unix time, independent of session zone."""
    return F.date_from_unix_date((_floor_multiple(epoch, 86400) / F.lit(86400)).cast("int"))


def seconds_between(later: Column, epoch: Column) -> Column:
    """Whole seconds from a unix time to a timestamp, rounded down."""
    return F.try_subtract(F.unix_seconds(later), epoch)

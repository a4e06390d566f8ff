"""Calendar keys computed from epoch microseconds, so they are UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def utc_unix_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_week_monday(ts: Column) -> Column:
    """The Monday (UTC) of the week holding the timestamp; day 0 (1970-01-01) was a Thursday."""
    d = utc_unix_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")

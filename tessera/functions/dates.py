"""Calendar expressions with the semantics the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.to_timestamp_ntz(F.to_date(ts))).cast("date")


def month_offset(start: Column, end: Column) -> Column:
    """Calendar months from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods between two timestamps (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", start, end)


def in_year(ts: Column, year: int) -> Column:
    """Half-open range test on the raw column, so the Parquet scan can skip row groups."""
    return (ts >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")) & (
        ts < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )


def ts_between(ts: Column, start: str, end: str) -> Column:
    """Closed interval ``start <= ts <= end`` on timestamp literals."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts <= F.lit(end).cast("timestamp_ntz"))

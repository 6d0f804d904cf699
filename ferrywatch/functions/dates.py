"""Date helpers for UTC days and Monday-to-Sunday weeks, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from ferrywatch.functions.logic import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def is_date_in_week(date_col: str, monday: date | None) -> Column:
    """Check whether a date is in the given week, using a range filter that supports predicate pushdown."""
    start = F.lit(monday).cast("date")
    return (F.col(date_col) >= start) & (F.col(date_col) < F.date_add(start, 7))


def is_timestamp_in_week(timestamp_col: str, monday: date | None) -> Column:
    """Check whether a timestamp is in the given UTC week, using a range filter that supports predicate pushdown."""
    start = F.lit(monday).cast("date")
    return (F.col(timestamp_col) >= utc_midnight(start)) & (
        F.col(timestamp_col) < utc_midnight(F.date_add(start, 7))
    )


def site_date_window() -> WindowSpec:
    """Return a window partitioned by site and ordered by date, for range frames measured in calendar days."""
    return Window.partitionBy("site_id").orderBy(F.unix_date("event_date"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, flooring each timestamp to a whole second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add an exact number of hours to a timestamp; ``hours`` may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def more_than_hours_apart(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    """Check whether ``end`` is more than ``hours`` hours after ``start``, with microsecond precision."""
    return F.unix_micros(end) - F.unix_micros(start) > hours * MICROS_PER_HOUR

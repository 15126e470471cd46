"""UTC date and time helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds in a minute, an hour and a day, and microseconds in a second.
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

DAYS_PER_WEEK = 7


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole ``period_seconds`` intervals between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_day_range(start: Column | str, end: Column | str) -> Column:
    """Return the array of UTC dates from the ``start`` timestamp to the later ``end`` timestamp, inclusive."""
    epoch_days = F.sequence(
        periods_since_epoch(start, DAY), periods_since_epoch(end, DAY)
    )
    return F.transform(
        epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day.cast("int"))
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_midnight(day: dt.date) -> Column:
    """Return the start of a UTC day as a literal, which allows Parquet predicate pushdown."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * DAY))


def within_days(start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether an event's UTC date is between ``start_date`` and ``end_date``, inclusive."""
    return (F.col("timestamp") >= utc_midnight(start_date)) & (
        F.col("timestamp") < add_seconds(utc_midnight(end_date), DAY)
    )

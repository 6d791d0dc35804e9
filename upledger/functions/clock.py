"""Durations and calendar arithmetic on Unix epoch seconds.

All expressions use UTC and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

from upledger.functions.numbers import as_column, floor_quotient, quotient

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
HOURS_PER_WEEK = WEEK // HOUR

# Epoch day 0 (1970-01-01) was a Thursday, three days after Monday.
DAYS_SINCE_MONDAY_AT_ZERO = 3


def duration_truncate_first(start: Column | str, end: Column | str) -> Column:
    """Return the duration in seconds, truncating before subtracting: 10.9 to 20.1 is 10."""
    return as_column(end).cast("bigint") - as_column(start).cast("bigint")


def duration_truncate_last(start: Column | str, end: Column | str) -> Column:
    """Return the duration in seconds, truncating after subtracting: 10.9 to 20.1 is 9."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_day(seconds: Column | str) -> Column:
    """Return the epoch day, truncated toward zero, so the day before 1970 is also day 0."""
    return (as_column(seconds) / DAY).cast("bigint")


def weekday_of(day: Column | str) -> Column:
    """Return the weekday of an epoch day, from 0 (Monday) to 6 (Sunday)."""
    return pmod(as_column(day) + DAYS_SINCE_MONDAY_AT_ZERO, lit(7))


def week_of(seconds: Column | str) -> Column:
    """Return the Monday-based week index for non-negative integer epoch seconds."""
    return quotient(as_column(seconds) + DAYS_SINCE_MONDAY_AT_ZERO * DAY, WEEK)


def week_start(week: Column | str) -> Column:
    """Return the start date (Monday) for a week index."""
    return date_from_unix_date(
        (as_column(week) * 7 - DAYS_SINCE_MONDAY_AT_ZERO).cast("int")
    )


def month_of(seconds: Column | str) -> Column:
    """Return the month index for non-negative integer epoch seconds; January 1970 is 0."""
    date = date_from_unix_date(quotient(seconds, DAY).cast("int"))
    return (year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month: Column | str) -> Column:
    """Return the start date for a month index."""
    return add_months(date_from_unix_date(lit(0)), as_column(month))


def date_to_epoch_seconds(date: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("bigint") * DAY


def utc_day(timestamp: Column | str) -> Column:
    """Return the epoch day of a timestamp."""
    return floor_quotient(unix_seconds(timestamp), DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(utc_day(timestamp).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the start date of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")

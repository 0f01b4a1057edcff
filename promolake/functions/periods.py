"""Calendar period helpers. Timestamps are truncated in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the Unix epoch and a timestamp."""
    return F.floor(F.unix_micros(timestamp) / to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, timedelta(hours=1)) * 3600)

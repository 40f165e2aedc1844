"""Conversions from epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, timestamp_seconds, year

SECONDS_PER_DAY = 86_400


def event_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_seconds(epoch_seconds)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(epoch_seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(utc_date(epoch_seconds))

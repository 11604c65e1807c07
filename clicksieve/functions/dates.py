"""Date and time arithmetic in UTC, independent of the Spark session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)


def period_index(timestamp: Column | str, duration: dt.timedelta) -> Column:
    """Return the number of whole periods of `duration` between the Unix epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        period_index(timestamp, dt.timedelta(days=1)).cast("int")
    )


def utc_midnight(day: dt.date) -> dt.datetime:
    """Return the start of `day` in UTC. Filters against this value are pushed down to the scan."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def add_duration(timestamp: Column | str, duration: dt.timedelta) -> Column:
    """Add elapsed time to a timestamp. Unlike interval addition, this is unaffected by DST."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // dt.timedelta(microseconds=1)
    )


def format_interval(duration: dt.timedelta) -> str:
    """Format a duration as a Spark interval string."""
    return f"{duration // dt.timedelta(milliseconds=1)} milliseconds"

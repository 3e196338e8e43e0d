"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def interval_to_seconds(duration: Column) -> Column:
    """Convert a day-time interval to seconds, rounding down."""
    return F.floor(duration.cast("decimal(19,6)")).cast("bigint")


def exceeds_duration(duration: Column, limit: timedelta) -> Column:
    """Check whether a day-time interval exceeds `limit`. Return null for null input."""
    return duration > F.make_dt_interval(secs=F.lit(limit.total_seconds()))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; plain `lit` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")

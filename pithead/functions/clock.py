"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def date_literal(date: datetime.date) -> Column:
    """Build a DATE literal for a date read from the data.

    Avoids `lit`, which converts through the Julian calendar and mishandles very old dates.
    """
    return expr(f"DATE '{date.isoformat()}'")


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month").alias("month_start")


def week_start(date: Column | str = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week").alias("week_start")


def hours(num_hours: int) -> Column:
    """Return an interval literal of `num_hours` hours."""
    return expr(f"INTERVAL {num_hours} HOURS")


def floor_time(time: Column, unit: Literal["day", "hour", "minute"]) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of its day, hour or minute."""
    origin = expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
    return origin + (time - origin).cast(f"interval {unit}")


def ceil_hour(time: Column) -> Column:
    """Round a TIMESTAMP_NTZ up to the hour. Values already on the hour are unchanged."""
    return floor_time(time + expr("INTERVAL '3599.999999' SECOND"), "hour")


def interval_to_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def interval_to_hours(interval: Column) -> Column:
    """Convert a timestamp difference to fractional hours."""
    return interval_to_seconds(interval).cast("double") / 3600


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`, both TIMESTAMP_NTZ."""
    return interval_to_hours(end - start)

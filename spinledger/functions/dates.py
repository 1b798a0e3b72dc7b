"""Calendar buckets and their labels."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    format_string,
    lit,
    month,
    trunc,
    try_element_at,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def literal(value: dt.date | int) -> Column:
    """Create a literal like `lit`, also supporting dates before the year 1000, which PySpark can't pass to the JVM."""
    return (
        lit(value.isoformat()).cast("date")
        if isinstance(value, dt.date)
        else lit(value)
    )


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return F.weekday(date) + 1


def day_name(weekday: Column) -> Column:
    """Return the full English day name for an `iso_weekday` value."""
    return try_element_at(lit(list(WEEKDAYS)), weekday)


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices gives the difference in calendar months."""
    return (year(date) * 12 + month(date)).cast("long")


def month_label(date: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return date_format(date, "yyyy-MM")


def year_label(date: Column | str) -> Column:
    """Format a date as `YYYY`."""
    return date_format(date, "yyyy")


def hour_label(hour: Column | str) -> Column:
    """Format an hour as `HH:00`."""
    return format_string("%02d:00", hour)

"""Conversions between epoch seconds and wall-clock timestamps, independent of the session time zone.

Time zone offsets are applied directly to epoch seconds. With a constant zone Spark resolves the zone rules once per
task, which is several times faster than `convert_timezone`. Dates and hours are then derived by division.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

HOME_ZONE = "Europe/Berlin"
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def shift_to_zone(seconds: Column, zone: str | Column) -> Column:
    """Shift epoch seconds by the UTC offset of `zone` at that instant, including daylight saving time."""
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def to_timestamp_ntz(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp without time zone."""
    return _epoch() + seconds.cast("interval second")


def epoch_to_date(seconds: Column) -> Column:
    """Return the date of `to_timestamp_ntz(seconds)`."""
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))


def epoch_to_hour(seconds: Column) -> Column:
    """Return the hour of `to_timestamp_ntz(seconds)`, from 0 to 23."""
    return pmod(floor(seconds / HOUR_SECONDS), lit(24))


def exact_epoch_seconds(time: Column) -> Column:
    """Convert a wall-clock timestamp, interpreted as UTC, to fractional epoch seconds."""
    return (time - _epoch()).cast("decimal(18, 6)")


def epoch_seconds(time: Column) -> Column:
    """Convert a wall-clock timestamp, interpreted as UTC, to whole epoch seconds, rounding down."""
    return floor(exact_epoch_seconds(time)).cast("long")


def time_bucket(seconds: Column, width: int) -> Column:
    """Return the index of the `width`-second bucket that contains the given epoch seconds."""
    return floor(seconds / width)


def time_buckets(start: Column, end: Column, width: int) -> Column:
    """Return the indices of all `width`-second buckets that overlap the inclusive range from `start` to `end`."""
    return sequence(time_bucket(start, width), time_bucket(end, width))

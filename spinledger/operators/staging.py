"""Stage the two raw feeds into a single plays table."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from spinledger.functions.clock import (
    DAY_SECONDS,
    HOME_ZONE,
    epoch_to_date,
    to_timestamp_ntz,
    epoch_seconds,
    shift_to_zone,
)
from spinledger.functions.dates import literal, month_start
from spinledger.schemas import EXPORT_FEED, SCROBBLE_FEED

# Partition column of the stored plays table.
PLAYED_MONTH = "played_month"


def stage_scrobbles(scrobbles: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Convert timestamped scrobbles to plays in the time zone `zone`. Their duration is unknown."""
    local_seconds = shift_to_zone(col("played_at_ts"), zone)
    return filter_timed(scrobbles).select(
        "listener_id",
        "track_name",
        "artist_name",
        "album_name",
        "played_at_ts",
        to_timestamp_ntz(local_seconds).alias("played_at"),
        epoch_to_date(local_seconds).alias("played_date"),
        lit(None).cast("long").alias("ms_played"),
        lit(SCROBBLE_FEED).alias("source"),
    )


def stage_exports(exports: DataFrame, zone: str | None = None) -> DataFrame:
    """Convert all export rows to plays, with or without a timestamp. Times stay in UTC unless `zone` is given."""
    seconds = epoch_seconds(col("played_at"))
    played_at = (
        to_timestamp_ntz(shift_to_zone(seconds, zone)) if zone else col("played_at")
    )
    return exports.select(
        "listener_id",
        "track_name",
        "artist_name",
        lit(None).cast("string").alias("album_name"),
        seconds.alias("played_at_ts"),
        played_at.alias("played_at"),
        played_at.cast("date").alias("played_date"),
        "ms_played",
        lit(EXPORT_FEED).alias("source"),
    )


def stage_plays(
    scrobbles: DataFrame,
    exports: DataFrame,
    scrobble_zone: str = HOME_ZONE,
    export_zone: str | None = None,
) -> DataFrame:
    """Union both feeds in a common schema without deduplicating, so a play recorded by both appears twice."""
    return stage_scrobbles(scrobbles, scrobble_zone).unionByName(
        stage_exports(exports, export_zone)
    )


def with_month(plays: DataFrame) -> DataFrame:
    """Add the month partition column, which is null for plays without a timestamp."""
    return plays.withColumn(PLAYED_MONTH, month_start("played_date"))


def filter_timed(plays: DataFrame) -> DataFrame:
    """Keep the plays, or raw scrobbles, that have a timestamp."""
    return plays.filter(col("played_at_ts").isNotNull())


def filter_date_range(
    plays: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Keep plays dated `start` to `end` inclusive, or all timestamped plays if either bound is missing.

    The filter is also applied to the stored columns to enable partition pruning and row group skipping.
    """
    if start is None or end is None:
        return filter_timed(plays)
    if PLAYED_MONTH in plays.columns:
        plays = plays.filter(
            col(PLAYED_MONTH).between(literal(start.replace(day=1)), literal(end))
        )
    return plays.filter(
        _in_padded_date_range(start, end)
        & col("played_date").between(literal(start), literal(end))
    )


def _in_padded_date_range(start: dt.date, end: dt.date) -> Column:
    """True for timestamps that could fall on these dates in any time zone, since no UTC offset exceeds one day."""
    first_day, last_day = ((date - dt.date(1970, 1, 1)).days for date in (start, end))
    return col("played_at_ts").between(
        (first_day - 1) * DAY_SECONDS, (last_day + 2) * DAY_SECONDS
    )


def count_plays(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as `play_count`."""
    return plays.groupBy(*keys).agg(count("*").alias("play_count"))

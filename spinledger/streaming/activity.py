"""Streaming jobs over deduplicated landed scrobbles: distinct scrobbles, hourly activity, trends and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, date_sub, explode, lit

from spinledger import schemas
from spinledger.functions.clock import (
    DAY_SECONDS,
    HOME_ZONE,
    HOUR_SECONDS,
    epoch_to_date,
    to_timestamp_ntz,
    shift_to_zone,
    time_bucket,
)
from spinledger.functions.dates import month_start
from spinledger.functions.spans import in_spans
from spinledger.operators import sessions
from spinledger.operators.panels import TOP_ARTISTS, most_played, sum_plays
from spinledger.operators.scrobbles import flatten
from spinledger.operators.staging import count_plays, filter_timed
from spinledger.plans.steps import run_concurrently
from spinledger.schemas import SCROBBLE_KEY
from spinledger.sources.keyed_table import KeyedTable
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Transaction, Version, Warehouse
from spinledger.streaming.runner import StreamJob
from spinledger.streaming.state import first_sightings, new_scrobbles

LATE_AFTER_SECONDS = 3 * DAY_SECONDS
TREND_DAYS = 7

LATE_SCROBBLES = "late_scrobbles"
_DISTINCT_TABLE = "distinct_scrobbles"
_HOURLY_TABLE = "hourly_activity"
_ARTIST_DAILY_TABLE = "artist_daily_plays"
_TRENDING_TABLE = "trending_artists"


def _append_scrobbles(change: Transaction, scrobbles: DataFrame) -> None:
    played_at = to_timestamp_ntz(shift_to_zone(col("played_at_ts"), HOME_ZONE))
    change.append(_DISTINCT_TABLE, scrobbles.withColumn("played_at", played_at))


# Deduplicates overlapping batches so that every scrobble is appended exactly once.
DISTINCT_SCROBBLES = StreamJob(
    _DISTINCT_TABLE,
    schemas.LANDED_SCROBBLES,
    track=new_scrobbles,
    store=_append_scrobbles,
)


def distinct_scrobbles(version: Version) -> DataFrame:
    """Return all landed scrobbles, deduplicated."""
    schema = "listener_id bigint, played_at_ts bigint, artist_name string, track_name string, played_at timestamp_ntz"
    return version.read(_DISTINCT_TABLE, schema)


def _is_on_time() -> Column:
    """Check whether a scrobble landed within the allowed lateness, based only on its own arrival time.

    With an event-time watermark, one future-dated scrobble could cause others to be treated as late.
    """
    return col("landed_at") <= to_timestamp_ntz(
        col("played_at_ts") + LATE_AFTER_SECONDS
    )


def _hour_start() -> Column:
    return time_bucket(col("played_at_ts"), HOUR_SECONDS) * HOUR_SECONDS


def _new_scrobbles_and_listeners(landed: DataFrame) -> DataFrame:
    """Deduplicate scrobbles and (listener, hour) pairs, so that counts of both are additive across micro-batches."""
    records = filter_timed(flatten(landed))
    scrobbles = records.select(
        lit(True).alias("is_scrobble"), *SCROBBLE_KEY, "landed_at"
    )
    listener_hours = records.filter(_is_on_time()).select(
        lit(False).alias("is_scrobble"),
        "listener_id",
        _hour_start().alias("played_at_ts"),
        "landed_at",
    )
    combined = scrobbles.unionByName(listener_hours, allowMissingColumns=True)
    return first_sightings(
        combined, ["is_scrobble", *SCROBBLE_KEY], F.min("landed_at").alias("landed_at")
    )


def _update_hourly_counts(change: Transaction, sightings: DataFrame) -> None:
    """Increment the hourly counts. With one row per hour, the table is small enough to overwrite in full."""
    with Scratch(change.spark) as scratch:
        sightings = scratch.keep(sightings)
        is_scrobble = col("is_scrobble")
        is_late = is_scrobble & ~_is_on_time()
        increments = sightings.filter(~is_late).select(
            to_timestamp_ntz(_hour_start()),
            is_scrobble.cast("long"),
            (~is_scrobble).cast("long"),
        )
        totals = (
            hourly_activity(change)
            .union(increments)
            .groupBy("hour_start")
            .agg(
                F.sum("play_count").alias("play_count"),
                F.sum("listener_count").alias("listener_count"),
            )
        )
        late_df = sightings.filter(is_late).drop("is_scrobble")
        run_concurrently(
            change.spark,
            lambda: change.replace(_HOURLY_TABLE, totals),
            lambda: change.append(LATE_SCROBBLES, late_df),
        )


# Counts plays and listeners per UTC hour. Scrobbles that first land over three days late go to a side table.
HOURLY_ACTIVITY = StreamJob(
    _HOURLY_TABLE,
    schemas.LANDED_SCROBBLES,
    track=_new_scrobbles_and_listeners,
    store=_update_hourly_counts,
)


def hourly_activity(version: Version) -> DataFrame:
    """Return play and distinct listener counts per event-time hour."""
    return version.read(
        _HOURLY_TABLE,
        "hour_start timestamp_ntz, play_count bigint, listener_count bigint",
    )


def _update_trends(change: Transaction, scrobbles: DataFrame) -> None:
    """Append to the daily counts and re-rank only the windows that contain a day with new scrobbles.

    The counts are partitioned by month, and only the days in the affected windows are read.
    """
    seen_folders = change.folders(_ARTIST_DAILY_TABLE)
    increments = count_plays(
        scrobbles, epoch_to_date(col("played_at_ts")).alias("day"), "artist_name"
    )
    increments = increments.withColumn("month", month_start("day"))
    change.create(_ARTIST_DAILY_TABLE, increments.schema, partition_by="month")
    change.append(_ARTIST_DAILY_TABLE, increments)
    # Ten-digit epoch timestamps span under 116,000 days, which bounds the size of both the collect and the broadcast.
    new_days = (
        change.read_beyond(_ARTIST_DAILY_TABLE, seen_folders).select("day").distinct()
    )
    affected_windows = broadcast(
        new_days.select(_explode_window_starts("day")).distinct()
    )
    date_ranges = [
        (day - timedelta(TREND_DAYS - 1), day + timedelta(TREND_DAYS - 1))
        for (day,) in new_days.collect()
    ]
    partition_filter = in_spans(
        col("month"), [(start.replace(day=1), end) for start, end in date_ranges]
    )
    daily_counts = change.read(_ARTIST_DAILY_TABLE).filter(
        partition_filter & in_spans(col("day"), date_ranges)
    )
    windowed = daily_counts.select("*", _explode_window_starts("day")).join(
        affected_windows, "window_start", "left_semi"
    )
    ranked = most_played(windowed, ["artist_name"], TOP_ARTISTS, per=["window_start"])
    change.replace(
        _TRENDING_TABLE,
        trending_artists(change)
        .join(affected_windows, "window_start", "left_anti")
        .unionByName(ranked),
    )


def _explode_window_starts(day_col: str) -> Column:
    return explode(
        array(*(date_sub(day_col, offset) for offset in range(TREND_DAYS)))
    ).alias("window_start")


def _merge_daily_counts(warehouse: Warehouse) -> None:
    """Compact month partitions written by multiple micro-batches, summing their daily counts."""
    with warehouse.change() as change:
        if months := change.crowded_partitions(_ARTIST_DAILY_TABLE, 2):
            counts = change.read(_ARTIST_DAILY_TABLE).filter(col("month").isin(months))
            change.replace_partitions(
                _ARTIST_DAILY_TABLE,
                months,
                sum_plays(counts, "month", "day", "artist_name"),
            )


# Maintains the top artists per seven-day sliding window, with a window starting at each UTC midnight.
TRENDING_ARTISTS = StreamJob(
    _TRENDING_TABLE,
    schemas.LANDED_SCROBBLES,
    track=lambda landed: new_scrobbles(landed).filter(col("artist_name").isNotNull()),
    store=_update_trends,
    settle=_merge_daily_counts,
)


def trending_artists(version: Version) -> DataFrame:
    """Return the artist ranking for every window that has scrobbles."""
    return version.read(
        _TRENDING_TABLE,
        "window_start date, position bigint, artist_name string, play_count bigint",
    )


SESSION_TABLE = KeyedTable(
    "sessions",
    ("listener_id", "start_ts"),
    "listener_id bigint, start_ts bigint, end_ts bigint, play_count bigint",
    sort_by="start_ts",
)


def _update_sessions(change: Transaction, scrobbles: DataFrame) -> None:
    """Merge new scrobble spans into their listeners' sessions on the affected days, upserting only the changes.

    Sessions are sorted by start time, so the scan skips other days. The date range bounds the collected list of days.
    """
    with Scratch(change.spark) as scratch:
        new_spans = scratch.keep(sessions.spans(scrobbles).drop("slot"))
        days = (
            new_spans.select(time_bucket(col("start_ts"), DAY_SECONDS) * DAY_SECONDS)
            .distinct()
            .collect()
        )
        time_ranges = [
            (
                start - sessions.GAP_SECONDS,
                start + DAY_SECONDS + 2 * sessions.GAP_SECONDS,
            )
            for (start,) in days
        ]
        listener_sessions = SESSION_TABLE.read(
            change, among=new_spans.select("listener_id").distinct()
        )
        candidate_sessions = listener_sessions.filter(
            in_spans(col("start_ts"), time_ranges, col("end_ts"))
        )
        SESSION_TABLE.upsert(
            change,
            sessions.session_changes(candidate_sessions, new_spans),
            deleted=col("superseded"),
        )


# Maintains listening sessions. A late-arriving scrobble may extend or merge existing sessions.
SESSIONS = StreamJob(
    "sessions",
    schemas.LANDED_SCROBBLES,
    track=new_scrobbles,
    store=_update_sessions,
    settle=SESSION_TABLE.settle,
)

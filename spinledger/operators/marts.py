"""Per-listener data marts, built in full or updated incrementally from new plays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    shiftright,
    unix_date,
    weekofyear,
    when,
    zeroifnull,
)

from spinledger.functions.dates import day_name, iso_weekday, week_start
from spinledger.functions.text import has_text
from spinledger.operators.joins import bloom_semi_join
from spinledger.operators.staging import count_plays

ARTIST_KEY = ("listener_id", "artist_name")
TRACK_KEY = ("listener_id", "track_name", "artist_name")
ALBUM_KEY = ("listener_id", "artist_name", "album_name")
DAY_KEY = ("listener_id", "played_date")

# Target number of plays aggregated by each task.
PLAYS_PER_TASK = 300_000


def aggregate_by_listener(
    aggregate_fn: Callable[[DataFrame], DataFrame], plays: DataFrame
) -> DataFrame:
    """Apply an aggregation whose groups never span listeners, keeping task size bounded as the input grows.

    Plays are repartitioned by listener into as many partitions as their volume requires, so all groupings share
    one shuffle and fit in memory. Skewed listeners, who exceed `PLAYS_PER_TASK`, use the groupings' own shuffles
    instead, which partially aggregate and distribute their plays. Their ids are collected to the driver, at most
    one per `PLAYS_PER_TASK` plays.
    """
    fits_in_task = col("play_count") <= PLAYS_PER_TASK
    aggs = zeroifnull(F.sum(when(fits_in_task, col("play_count")))), collect_list(
        when(~fits_in_task, col("listener_id"))
    )
    unskewed_count, skewed_ids = count_plays(plays, "listener_id").agg(*aggs).first()
    num_partitions = max(
        unskewed_count // PLAYS_PER_TASK + 1,
        plays.sparkSession.sparkContext.defaultParallelism,
    )
    is_skewed = col("listener_id").isin(skewed_ids).eqNullSafe(True)
    result = aggregate_fn(
        plays.filter(~is_skewed).repartition(num_partitions, "listener_id")
    )
    return (
        result.union(aggregate_fn(plays.filter(col("listener_id").isin(skewed_ids))))
        if skewed_ids
        else result
    )


def _aggregate_listening_metrics(plays: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate listening metrics per `key`, counting distinct days with one bitmap per 64-day bucket.

    Unlike sets of dates, bitmaps have a fixed width, so Spark can aggregate them without sorting the plays.
    """
    bucket_metrics = plays.groupBy(*key, shiftright(unix_date("played_date"), 6)).agg(
        count("*").alias("play_count"),
        expr("bit_or(shiftleft(1L, unix_date(played_date) & 63))").alias("days"),
        *_first_and_last_listen(),
    )
    return bucket_metrics.groupBy(*key).agg(
        zeroifnull(F.sum("play_count")).alias("play_count"),
        zeroifnull(F.sum(bit_count("days"))).alias("days_listened"),
        F.min("first_listened").alias("first_listened"),
        F.max("last_listened").alias("last_listened"),
    )


def _first_and_last_listen() -> list[Column]:
    return [
        F.min("played_at").alias("first_listened"),
        F.max("played_at").alias("last_listened"),
    ]


def top_artists(plays: DataFrame) -> DataFrame:
    """Compute the play count, listening days, and first and last listen per listener and exact artist name."""
    return _aggregate_listening_metrics(plays, ARTIST_KEY)


def top_tracks(plays: DataFrame) -> DataFrame:
    """Compute the `top_artists` metrics per listener, track and artist."""
    return _aggregate_listening_metrics(plays, TRACK_KEY)


def top_albums(plays: DataFrame) -> DataFrame:
    """Compute the `top_artists` metrics and the distinct track count per listener and named album."""
    albums = plays.filter(has_text("album_name")).groupBy(*ALBUM_KEY)
    return albums.agg(
        count_distinct("track_name").alias("unique_tracks"),
        count("*").alias("play_count"),
        count_distinct("played_date").alias("days_listened"),
        *_first_and_last_listen(),
    )


def listening_duration(plays: DataFrame) -> DataFrame:
    """Count plays per listener and day, adding weekday and ISO week. Plays without a timestamp get a null date."""
    return _with_calendar_columns(count_plays(plays, *DAY_KEY))


def _with_calendar_columns(daily_counts: DataFrame) -> DataFrame:
    return daily_counts.withColumns(
        {
            "day_of_week": day_name(iso_weekday("played_date")),
            "week_number": weekofyear("played_date").cast("long"),
            "week_start": week_start("played_date"),
        }
    )


def filter_to_affected_days(plays: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Filter `plays` to the (listener, date) pairs present in `new_plays`."""
    return bloom_semi_join(
        plays.select(*TRACK_KEY, "played_date"), new_plays.select(*DAY_KEY).distinct()
    )


def upsert_listening_mart(
    mart: DataFrame,
    key: Sequence[str],
    new_plays: DataFrame,
    affected_day_plays: DataFrame,
) -> DataFrame:
    """Upsert `new_plays` into the artist or track mart, producing the same rows as a full rebuild.

    All `new_plays` must have a timestamp. `mart` only needs to contain the rows whose keys have new plays.
    A trailing `change` column marks each row as `inserted`, `updated` or `kept`.

    Listening days are not additive, because a day may have both existing and new plays. `affected_day_plays` holds
    both for the affected days, so a day is new to a group exactly when all of the group's plays that day are new.
    """
    daily_deltas = (
        affected_day_plays.select(*key, "played_date")
        .unionByName(
            new_plays.select(*key, "played_date", "played_at"), allowMissingColumns=True
        )
        .groupBy(*key, "played_date")
        .agg(
            count("played_at").alias("play_count"),
            count_if(col("played_at").isNull()).alias("old_and_new"),
            F.min("played_at").alias("first_listened"),
            F.max("played_at").alias("last_listened"),
        )
        .filter(col("play_count") > 0)
        .withColumn(
            "days_listened", (col("play_count") == col("old_and_new")).cast("long")
        )
    )
    updates = daily_deltas.select(*mart.columns, lit(True).alias("is_new"))
    change_type = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("kept")
    )
    return (
        mart.withColumn("is_new", lit(False))
        .unionByName(updates)
        .groupBy(*key)
        .agg(
            F.sum("play_count").alias("play_count"),
            F.sum("days_listened").alias("days_listened"),
            F.min("first_listened").alias("first_listened"),
            F.max("last_listened").alias("last_listened"),
            change_type.alias("change"),
        )
    )


def upsert_daily_mart(mart: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Upsert `new_plays` into the daily mart, producing the same rows as a full rebuild."""
    combined = mart.select(*DAY_KEY, "play_count").unionByName(
        new_plays.select(*DAY_KEY, lit(1).alias("play_count"))
    )
    return _with_calendar_columns(
        combined.groupBy(*DAY_KEY).agg(F.sum("play_count").alias("play_count"))
    )

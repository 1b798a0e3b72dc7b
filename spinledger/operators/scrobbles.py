"""Validate landed scrobble records and select the ones to load.

A record's `uts` is its Unix timestamp as a string. It is *valid* if it is 1 to 10 digits, marks a *now-playing*
entry if it is null, and is otherwise *malformed*. A batch with any malformed record is rejected in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    nullif,
    struct,
    when,
)

from spinledger.functions.clock import exact_epoch_seconds
from spinledger.functions.text import has_text, whole_number
from spinledger.operators.joins import null_safe_join, bloom_semi_join
from spinledger.operators.staging import filter_timed
from spinledger.schemas import BATCH_KEY, SCROBBLE_KEY

NAME_COLUMNS = ("track_name", "artist_name", "artist_mbid", "album_name", "album_mbid")
RAW_COLUMNS = ("listener_id", *NAME_COLUMNS, "played_at_ts", "url")


def flatten(landed: DataFrame) -> DataFrame:
    """Flatten landed records to the raw columns, batch key and `uts`. `played_at_ts` is null unless `uts` is valid."""
    track = col("track")
    return landed.select(
        *BATCH_KEY,
        track["name"].alias("track_name"),
        track["artist"]["#text"].alias("artist_name"),
        track["artist"]["mbid"].alias("artist_mbid"),
        track["album"]["#text"].alias("album_name"),
        track["album"]["mbid"].alias("album_mbid"),
        track["date"]["uts"].alias("uts"),
        whole_number(track["date"]["uts"]).alias("played_at_ts"),
        track["url"].alias("url"),
    )


def is_now_playing() -> Column:
    """True for flattened records without a timestamp."""
    return col("uts").isNull()


def is_malformed() -> Column:
    """True for flattened records whose timestamp cannot be parsed."""
    return col("uts").isNotNull() & col("played_at_ts").isNull()


def is_after(bound: str, time: str = "played_at_ts") -> Column:
    """True where the column `time` is strictly after the column `bound`. A null bound accepts any non-null time."""
    return col(time).isNotNull() & (col(bound).isNull() | (col(time) > col(bound)))


def with_rejection_reason(rejected: DataFrame) -> DataFrame:
    """Add a `reason` column to rejected records."""
    malformed_reason = format_string("malformed uts '%s'", "uts")
    return rejected.withColumn(
        "reason",
        when(is_malformed(), malformed_reason).otherwise(
            "its batch has a malformed uts"
        ),
    )


def compute_watermarks(
    scrobbles: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Compute each listener's max timestamp and row count, merged with the `previous` watermarks if given."""
    watermarks = scrobbles.select(
        "listener_id",
        col("played_at_ts").alias("stored_ts"),
        lit(1).alias("stored_rows"),
    )
    if previous is not None:
        watermarks = watermarks.unionByName(previous)
    return watermarks.groupBy("listener_id").agg(
        F.max("stored_ts").alias("stored_ts"), F.sum("stored_rows").alias("stored_rows")
    )


def summarise_batches(records: DataFrame) -> DataFrame:
    """Aggregate flattened records to one row per batch, with its counts and max timestamp."""
    return records.groupBy(*BATCH_KEY).agg(
        count("*").alias("rows_read"),
        count_if(is_now_playing()).alias("now_playing"),
        count_if(is_malformed()).alias("malformed"),
        F.max("played_at_ts").alias("newest_ts"),
    )


def with_watermark(batches: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add to each batch summary the `watermark` in effect when a listener's batches load in arrival order.

    An accepted batch advances the watermark to at least its own max timestamp, whichever rows it adds. Sequential
    loads therefore reduce to a running maximum over one row per batch, with no loop and no window over records.
    """
    preceding_batches = (
        Window.partitionBy("listener_id")
        .orderBy("landed_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_loaded_ts = F.max(when(col("malformed") == 0, col("newest_ts"))).over(
        preceding_batches
    )
    return batches.join(watermarks, "listener_id", "left").withColumn(
        "watermark", greatest("stored_ts", max_loaded_ts)
    )


def select_initial_rows(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Select rows for an initial load: all timestamped records of accepted batches, including duplicates."""
    rejected = batches.filter(col("malformed") > 0)
    return null_safe_join(
        filter_timed(records), rejected, BATCH_KEY, "left_anti"
    ).select(*RAW_COLUMNS)


def select_incremental_rows(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Select rows for an incremental load: records of accepted batches strictly after their batch's watermark."""
    accepted = batches.filter(col("malformed") == 0).select(*BATCH_KEY, "watermark")
    return (
        null_safe_join(filter_timed(records), accepted, BATCH_KEY)
        .filter(is_after("watermark"))
        .select(*RAW_COLUMNS)
    )


def select_rejected_records(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Select all records of rejected batches, each with its rejection `reason`."""
    return with_rejection_reason(
        bloom_semi_join(
            records, batches.filter(col("malformed") > 0).select(*BATCH_KEY)
        )
    )


def audit_load(watermarks: DataFrame, landed: DataFrame) -> DataFrame:
    """Reconcile all landed records: per batch, count what a load from these `watermarks` adds, drops and rejects."""
    records = flatten(landed)
    batches = with_watermark(summarise_batches(records), watermarks)
    batch_columns = ["watermark", "rows_read", "now_playing", "malformed"]
    cumulative_window = Window.partitionBy("listener_id").orderBy("landed_at")
    new_row_count = col("rows_read") - col("now_playing") - col("not_newer")
    return (
        null_safe_join(records.select(*BATCH_KEY, "played_at_ts"), batches, BATCH_KEY)
        .groupBy(*BATCH_KEY, *batch_columns, "stored_rows")
        .agg(count_if(col("played_at_ts") <= col("watermark")).alias("not_newer"))
        .withColumn(
            "rows_added", when(col("malformed") == 0, new_row_count).otherwise(0)
        )
        .withColumn(
            "rows_stored",
            coalesce("stored_rows", lit(0))
            + F.sum("rows_added").over(cumulative_window),
        )
        .drop("stored_rows")
    )


def select_latest_versions(records: DataFrame) -> DataFrame:
    """Deduplicate to one raw row per scrobble: the latest record with an album name, or else the latest overall.

    Ties are broken by album name. An empty album name becomes null.
    """
    other_columns = [
        column for column in RAW_COLUMNS if column not in (*SCROBBLE_KEY, "album_name")
    ]
    sort_key = struct(
        (~has_text("album_name")).alias("lacks_album"),
        (-exact_epoch_seconds(col("landed_at"))).alias("age"),
        nullif("album_name", lit("")).alias("album_name"),
        *other_columns,
    )
    deduplicated = (
        filter_timed(records)
        .groupBy(*SCROBBLE_KEY)
        .agg(F.min(sort_key).alias("chosen"))
    )
    return deduplicated.select(*SCROBBLE_KEY, "chosen.*").select(*RAW_COLUMNS)


def merge_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert the output of `select_latest_versions` into the raw table, returning all rows with their `change`.

    New scrobbles are inserted however late they arrive, and target rows without an album are backfilled from
    the source. Target rows that have an album cannot change, so only their keys are shuffled.
    """
    albums = source.filter(has_text("album_name")).select(
        *SCROBBLE_KEY,
        col("album_name").alias("new_album"),
        col("album_mbid").alias("new_mbid"),
    )
    has_new_album = col("new_album").isNotNull()
    backfilled = null_safe_join(
        target.filter(~has_text("album_name")), albums, SCROBBLE_KEY, "left"
    ).withColumns(
        {
            "album_name": coalesce("new_album", "album_name"),
            "album_mbid": when(has_text("new_mbid"), col("new_mbid")).otherwise(
                col("album_mbid")
            ),
            "change": when(has_new_album, "updated").otherwise("kept"),
        }
    )
    matched_keys = null_safe_join(
        target.select(*SCROBBLE_KEY), source, SCROBBLE_KEY, "left_semi"
    ).distinct()
    inserted = null_safe_join(source, matched_keys, SCROBBLE_KEY, "left_anti")
    return (
        backfilled.select(*RAW_COLUMNS, "change")
        .unionByName(
            target.filter(has_text("album_name")).withColumn("change", lit("kept"))
        )
        .unionByName(inserted.withColumn("change", lit("inserted")))
    )

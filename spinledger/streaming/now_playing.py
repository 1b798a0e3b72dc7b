"""Streaming jobs for now-playing entries: landed records that have no play timestamp yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
    when,
)

from spinledger import schemas
from spinledger.functions.clock import (
    HOUR_SECONDS,
    to_timestamp_ntz,
    epoch_seconds,
    exact_epoch_seconds,
    time_buckets,
)
from spinledger.operators.scrobbles import flatten, is_now_playing
from spinledger.schemas import BATCH_KEY, TRACK_KEY
from spinledger.sources.keyed_table import KeyedTable
from spinledger.streaming.runner import StreamJob

CONFIRMATION_WINDOW_SECONDS = HOUR_SECONDS
_BUCKET_SECONDS = 6 * CONFIRMATION_WINDOW_SECONDS

LISTENER_STATES = KeyedTable(
    "now_playing",
    ("listener_id",),
    "listener_id bigint, last_landed_at timestamp_ntz, is_playing boolean, "
    "artist_name string, track_name string, last_uts bigint",
)
ENTRY_OUTCOMES = KeyedTable(
    "now_playing_outcomes",
    (*BATCH_KEY, *TRACK_KEY),
    "listener_id bigint, landed_at timestamp_ntz, artist_name string, track_name string, "
    "scrobble_ts bigint, outcome string",
)


def listener_states(landed: DataFrame) -> DataFrame:
    """Return each listener's now-playing entry from their latest batch, if any, and latest valid play timestamp.

    The state uses only min and max aggregates, so the result is independent of arrival order.
    """
    artist, track = (when(is_now_playing(), col(name)) for name in TRACK_KEY)
    sort_key = struct(
        (-exact_epoch_seconds(col("landed_at"))).alias("age"),
        (~is_now_playing()).alias("is_timed"),
        artist.isNull().alias("lacks_artist"),
        artist.alias("artist_name"),
        track.isNull().alias("lacks_track"),
        track.alias("track_name"),
    )
    return (
        flatten(landed)
        .groupBy("listener_id")
        .agg(
            F.max("landed_at").alias("last_landed_at"),
            F.min(sort_key).alias("entry"),
            F.max("played_at_ts").alias("last_uts"),
        )
        .select(
            "listener_id",
            "last_landed_at",
            (~col("entry.is_timed")).alias("is_playing"),
            "entry.artist_name",
            "entry.track_name",
            "last_uts",
        )
    )


def entry_outcomes(landed: DataFrame) -> DataFrame:
    """Match each now-playing entry to the latest scrobble of its track that started in the hour before it landed.

    A stream-stream outer join requires a watermark, but confirmations can arrive arbitrarily late. Instead,
    entries and scrobbles share one stateful aggregation keyed by listener, track and time bucket. A scrobble is
    assigned to every bucket in which it could confirm an entry, and a bucket is re-emitted whenever it changes.
    """
    played_ts = col("played_at_ts")
    landed_ts = epoch_seconds(col("landed_at"))
    can_confirm = (
        played_ts.isNotNull()
        & col("artist_name").isNotNull()
        & col("track_name").isNotNull()
    )
    buckets = time_buckets(
        coalesce(played_ts, landed_ts),
        coalesce(played_ts + CONFIRMATION_WINDOW_SECONDS, landed_ts),
        _BUCKET_SECONDS,
    )
    matching_timestamps = F.filter(
        "times",
        lambda start: col("landed_at").between(
            to_timestamp_ntz(start),
            to_timestamp_ntz(start + CONFIRMATION_WINDOW_SECONDS),
        ),
    )
    return (
        flatten(landed)
        .filter(is_now_playing() | can_confirm)
        .withColumn("bucket", explode(buckets))
        .groupBy("listener_id", *TRACK_KEY, "bucket")
        .agg(
            collect_set(when(is_now_playing(), col("landed_at"))).alias("entries"),
            collect_set(played_ts).alias("times"),
        )
        .withColumn("landed_at", explode("entries"))
        .select(
            *BATCH_KEY, *TRACK_KEY, array_max(matching_timestamps).alias("scrobble_ts")
        )
        .withColumn(
            "outcome",
            when(col("scrobble_ts").isNull(), "unconfirmed").otherwise("scrobbled"),
        )
    )


def _build_upsert_job(table: KeyedTable, transform) -> StreamJob:
    return StreamJob(
        table.name,
        schemas.LANDED_SCROBBLES,
        track=transform,
        store=table.upsert,
        settle=table.settle,
    )


NOW_PLAYING = _build_upsert_job(LISTENER_STATES, listener_states)
NOW_PLAYING_OUTCOMES = _build_upsert_job(ENTRY_OUTCOMES, entry_outcomes)

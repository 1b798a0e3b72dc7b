"""Sessionization and play-to-play transitions over a listener's ordered plays.

No operator sorts a listener's full history in one task. Plays are bucketed by time first, and operations across
buckets use only one row per bucket, so their size is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from spinledger.functions.clock import time_bucket
from spinledger.functions.text import has_text
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import top_n
from spinledger.operators.staging import filter_timed
from spinledger.schemas import TRACK_KEY

# Maximum inactivity gap within a session.
GAP_SECONDS = 1800
SUCCESSORS = 5

_SLOTS_PER_STRETCH = 12


def spans(plays: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return the time span and play count per listener and bucket. A bucket is too short to contain a session break."""
    timestamp = col("played_at_ts")
    return plays.groupBy("listener_id", time_bucket(timestamp, gap).alias("slot")).agg(
        F.min(timestamp).alias("start_ts"),
        F.max(timestamp).alias("end_ts"),
        count("*").alias("play_count"),
    )


def assign_session_numbers(intervals: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Assign a `session_no` to each time interval. Intervals may overlap."""
    window = Window.partitionBy("listener_id").orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start_ts") - max_previous_end > gap, lit(True))
    flagged = intervals.withColumn("opens", is_session_start.cast("long"))
    return flagged.withColumn("session_no", F.sum("opens").over(window)).drop("opens")


def listening_sessions(plays: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return one row per session: a sequence of a listener's consecutive plays at most `gap` seconds apart."""
    session_window = Window.partitionBy("listener_id", "session_no")
    session_buckets = assign_session_numbers(
        spans(filter_timed(plays), gap), gap
    ).withColumns(
        {
            "start_ts": F.min("start_ts").over(session_window),
            "end_ts": F.max("end_ts").over(session_window),
            "play_count": F.sum("play_count").over(session_window),
        }
    )
    artist_plays = filter_timed(plays).select(
        "listener_id",
        time_bucket(col("played_at_ts"), gap).alias("slot"),
        "artist_name",
    )
    return (
        null_safe_join(artist_plays, session_buckets, ["slot", "listener_id"])
        .groupBy("listener_id", "session_no", "start_ts", "end_ts", "play_count")
        .agg(count_distinct("artist_name").alias("unique_artists"))
    )


def session_changes(
    known: DataFrame, fresh: DataFrame, gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute the changes from merging the spans of new plays (`fresh`) into existing sessions (`known`).

    Returns every new or extended session, plus a `superseded` row for each existing start time that no longer
    starts a session.
    """
    intervals = known.withColumn("is_fresh", lit(False)).unionByName(
        fresh.withColumn("is_fresh", lit(True))
    )
    old_starts = collect_list(when(~col("is_fresh"), col("start_ts")))
    return (
        assign_session_numbers(intervals, gap)
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("play_count").alias("play_count"),
            old_starts.alias("old_starts"),
            bool_or("is_fresh").alias("changed"),
        )
        .filter("changed")
        .withColumn("key", explode(array_union(array("start_ts"), "old_starts")))
        .select(
            "listener_id",
            col("key").alias("start_ts"),
            "end_ts",
            "play_count",
            (col("key") != col("start_ts")).alias("superseded"),
        )
    )


def filter_named_plays(scrobbles: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep timestamped scrobbles whose `names` columns are all non-null and non-empty."""
    return (
        filter_timed(scrobbles)
        .filter(has_text(*names))
        .select("listener_id", "played_at_ts", *names)
    )


def transitions(
    scrobbles: DataFrame, names: Sequence[str], gap: int = GAP_SECONDS
) -> DataFrame:
    """Count how often each value of `names` is followed within `gap` seconds by the value in the struct `next`.

    A listener's distinct plays are ordered by timestamp, then `names`, within buckets of a few hours. The first
    play of a bucket is also copied into the previous one, so that `lead` works across the bucket boundary.
    """
    bucket_seconds = gap * _SLOTS_PER_STRETCH
    timestamp = col("played_at_ts")
    play = struct("played_at_ts", *names)
    plays = filter_named_plays(scrobbles, names).withColumn(
        "stretch", time_bucket(timestamp, bucket_seconds)
    )
    boundary_plays = (
        plays.filter(pmod(timestamp, lit(bucket_seconds)) < gap)
        .groupBy((col("stretch") - 1).alias("stretch"), "listener_id")
        .agg(F.min(play).alias("first"))
        .select("stretch", "listener_id", "first.*")
    )
    window = Window.partitionBy("stretch", "listener_id").orderBy(
        "played_at_ts", *names
    )
    return (
        plays.distinct()
        .unionByName(boundary_plays)
        .withColumn("next", lead(play).over(window))
        .filter(col("next.played_at_ts") - timestamp <= gap)
        .groupBy(*names, col("next").dropFields("played_at_ts").alias("next"))
        .agg(count("*").alias("transitions"))
    )


def top_successors(transition_counts: DataFrame, limit: int = SUCCESSORS) -> DataFrame:
    """Return each track's most frequent successors and their transition probabilities, from track `transitions`."""
    successor_key = ("next_artist", "next_track")
    flattened = transition_counts.select(*TRACK_KEY, "next.*", "transitions").toDF(
        *TRACK_KEY, *successor_key, "transitions"
    )
    totals = transition_counts.groupBy(*TRACK_KEY).agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (col("transitions") / col("leaving")).alias("probability")
    ranked = top_n(flattened, limit, "transitions", successor_key, per=TRACK_KEY)
    return ranked.join(totals, list(TRACK_KEY)).select(
        *TRACK_KEY, "position", *successor_key, "transitions", probability
    )

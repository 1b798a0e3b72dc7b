"""Reconcile the scrobble and export feeds: match plays, report coverage gaps and estimate missing durations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from spinledger.functions.clock import (
    to_timestamp_ntz,
    epoch_seconds,
    time_bucket,
    time_buckets,
)
from spinledger.functions.dates import month_start
from spinledger.operators.joins import null_safe_join
from spinledger.operators.staging import stage_exports, stage_scrobbles, filter_timed
from spinledger.schemas import EXPORT_FEED, SCROBBLE_FEED, TRACK_KEY

# Maximum difference between a scrobble's timestamp and the estimated start of a matching export row.
MATCH_SECONDS = 60

_MATCH_BUCKET_SECONDS = 4096
_COPIES_PER_TASK = 100_000
_MEDIAN_BAND = 2**16


def _align_feeds(scrobbles: DataFrame, exports: DataFrame, tolerance: int) -> DataFrame:
    """Return the distinct rows of both feeds with their `copies` count, `start_ts` and nearest `scrobble_ts`.

    The feeds are unioned, partitioned by listener, track and time bucket (about an hour) and sorted by start
    time, so lag and lead find the nearest scrobbles. Scrobbles within `tolerance` of another bucket are
    replicated into it.
    """
    start_ts = col("start_ts")
    estimated_start = epoch_seconds(col("played_at")) - floor(col("ms_played") / 1000)
    export_plays = exports.withColumns(
        {"source": lit(EXPORT_FEED), "start_ts": estimated_start}
    )
    scrobble_plays = filter_timed(scrobbles).select(
        "listener_id",
        *TRACK_KEY,
        lit(SCROBBLE_FEED).alias("source"),
        col("played_at_ts").alias("start_ts"),
    )
    all_plays = export_plays.unionByName(scrobble_plays, allowMissingColumns=True)

    has_track_key = col("artist_name").isNotNull() & col("track_name").isNotNull()
    is_candidate = (col("source") == SCROBBLE_FEED) & has_track_key
    margin = when(is_candidate, tolerance).otherwise(0)
    # Rows without a start time never match, so salt them to avoid skew in the null bucket.
    bucket = coalesce("bucket", xxhash64("ms_played", "played_at"))
    match_window = Window.partitionBy("bucket", "listener_id", *TRACK_KEY).orderBy(
        "start_ts"
    )
    prev_ts = col("earlier")
    next_ts = col("later")
    matches_prev = start_ts - prev_ts <= least(next_ts - start_ts, lit(tolerance))
    nearest_ts = when(matches_prev, prev_ts).when(
        next_ts - start_ts <= tolerance, next_ts
    )
    return (
        all_plays.groupBy(*all_plays.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "bucket",
            explode_outer(
                time_buckets(
                    start_ts - margin, start_ts + margin, _MATCH_BUCKET_SECONDS
                )
            ),
        )
        .withColumns({"bucket": bucket, "candidate": when(is_candidate, start_ts)})
        .select(
            "*",
            expr("lag(candidate) IGNORE NULLS").over(match_window).alias("earlier"),
            expr("lead(candidate) IGNORE NULLS").over(match_window).alias("later"),
        )
        .filter(
            start_ts.isNull()
            | (col("bucket") == time_bucket(start_ts, _MATCH_BUCKET_SECONDS))
        )
        .withColumn("scrobble_ts", nearest_ts)
    )


def _expand_duplicates(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, splitting large counts into chunks to spread them across tasks."""
    remaining = col("copies") - col("portion")
    return (
        row_counts.withColumn(
            "portion",
            explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_TASK))),
        )
        .repartition(*row_counts.columns, "portion")
        .withColumn(
            "copy", explode(sequence(lit(1), least(remaining, lit(_COPIES_PER_TASK))))
        )
        .drop("copies", "portion", "copy")
    )


def cross_feed_matches(
    scrobbles: DataFrame, exports: DataFrame, tolerance: int = MATCH_SECONDS
) -> DataFrame:
    """Return every export row with its estimated `start_ts` and the timestamp of the nearest matching scrobble.

    A match has the same listener, artist and track and is within `tolerance` seconds. Ties go to the earlier scrobble.
    """
    aligned_exports = _align_feeds(scrobbles, exports, tolerance).filter(
        col("source") == EXPORT_FEED
    )
    return _expand_duplicates(
        aligned_exports.select(*exports.columns, "start_ts", "scrobble_ts", "copies")
    )


def deduplicated_plays(
    scrobbles: DataFrame, exports: DataFrame, tolerance: int = MATCH_SECONDS
) -> DataFrame:
    """Return the distinct timestamped scrobbles plus the distinct export rows that match no scrobble."""
    end_ts = epoch_seconds(col("played_at"))
    is_scrobble = col("source") == SCROBBLE_FEED
    played_at_ts = (
        when(is_scrobble, col("start_ts")).otherwise(end_ts).alias("played_at_ts")
    )
    return (
        _align_feeds(
            scrobbles,
            exports.withColumn("played_at", to_timestamp_ntz(end_ts)),
            tolerance,
        )
        .filter(is_scrobble | col("scrobble_ts").isNull())
        .select("listener_id", "source", played_at_ts, *TRACK_KEY, "ms_played")
    )


def feed_coverage(plays: DataFrame) -> DataFrame:
    """Count each feed's plays and the days covered by both feeds or only one, per listener and month."""
    has_scrobbles = col("scrobbles") > 0
    has_exports = col("exports") > 0
    return (
        filter_timed(plays)
        .groupBy("listener_id", "played_date")
        .agg(
            count_if(col("source") == SCROBBLE_FEED).alias("scrobbles"),
            count_if(col("source") == EXPORT_FEED).alias("exports"),
        )
        .groupBy("listener_id", month_start("played_date").alias("month"))
        .agg(
            F.sum("scrobbles").alias(f"{SCROBBLE_FEED}_plays"),
            F.sum("exports").alias(f"{EXPORT_FEED}_plays"),
            count_if(has_scrobbles & has_exports).alias("both_days"),
            count_if(~has_exports).alias(f"{SCROBBLE_FEED}_only_days"),
            count_if(~has_scrobbles).alias(f"{EXPORT_FEED}_only_days"),
        )
    )


def lower_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of an integer column per key, taking the lower middle value for even counts.

    A coarse histogram locates the bin containing the median, and only that bin's distinct values are
    sorted. No step collects all the values of a key.
    """
    binned = df.filter(col(value_col).isNotNull()).withColumn(
        "band", floor(col(value_col) / _MEDIAN_BAND)
    )
    key_window = Window.partitionBy(*key)
    median_rank = shiftright(F.sum("count").over(key_window) + 1, 1)
    preceding_count = F.sum("count").over(key_window.orderBy("band")) - col("count")
    median_bins = (
        binned.groupBy(*key, "band")
        .count()
        .withColumn("rank_in_band", median_rank - preceding_count)
        .filter(col("rank_in_band").between(1, col("count")))
        .drop("count")
    )
    return (
        null_safe_join(
            binned.groupBy(*key, "band", value_col).count(), median_bins, [*key, "band"]
        )
        .withColumn("reached", F.sum("count").over(key_window.orderBy(value_col)))
        .filter(col("reached") >= col("rank_in_band"))
        .groupBy(*key)
        .agg(F.min(value_col).alias("median"))
    )


def listening_time(scrobbles: DataFrame, exports: DataFrame) -> DataFrame:
    """Sum listening time per listener, day and feed. Scrobbles use their track's median duration in the exports."""
    durations = lower_median(
        exports.dropna(subset=list(TRACK_KEY)), TRACK_KEY, "ms_played"
    )
    imputed = null_safe_join(
        stage_scrobbles(scrobbles), durations, TRACK_KEY, "left"
    ).withColumn("ms_played", col("median"))
    return (
        filter_timed(stage_exports(exports))
        .unionByName(imputed.drop("median"))
        .groupBy("listener_id", "played_date", "source")
        .agg(
            count("*").alias("play_count"),
            count_if(col("ms_played").isNull()).alias("unknown_plays"),
            coalesce(F.sum("ms_played"), lit(0)).alias("ms_listened"),
        )
    )

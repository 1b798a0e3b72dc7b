"""Per-listener listening trends by day, month and year.

Plays are aggregated by day or month before any window function, so the date range bounds the size of every window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    inline,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from spinledger.functions.dates import month_start
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import top_value_by, top_n
from spinledger.operators.staging import count_plays, filter_timed

REVIEW_ARTISTS = 5


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive listening days and find the longest (the earliest on a tie)."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("played_date") - row_number().over(
        Window.partitionBy("listener_id").orderBy("played_date")
    )
    return (
        filter_timed(plays)
        .select("listener_id", "played_date")
        .distinct()
        .withColumn("streak", streak_id)
        .groupBy("listener_id", "streak")
        .agg(count("*").alias("days"), F.min("played_date").alias("start"))
        .groupBy("listener_id")
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streak_count"),
            F.max("days").alias("longest_days"),
            top_value_by("start", "days").alias("longest_start"),
        )
        .withColumn(
            "longest_end",
            date_add("longest_start", (col("longest_days") - 1).cast("int")),
        )
    )


def rolling_activity(
    plays: DataFrame, short_days: int = 7, long_days: int = 28
) -> DataFrame:
    """Compute rolling plays over `short_days` and `long_days`, and distinct artists over `long_days`, per active day.

    Each artist-day emits +1, then -1 when it leaves the window or the artist is next played, whichever is first.
    The distinct count is the running sum of these deltas, so no window has to collect artist names.
    """
    day = col("day")
    next_day = lead("day").over(
        Window.partitionBy("listener_id", "artist_name").orderBy("day")
    )
    artist_delta = col("artist_name").isNotNull().cast("long")
    entry_event = struct(day, col("play_count"), artist_delta.alias("step"))
    exit_event = struct(
        col("until").alias("day"),
        lit(0).cast("long").alias("play_count"),
        (-artist_delta).alias("step"),
    )
    window = Window.partitionBy("listener_id").orderBy("day")
    rolling_sums = [
        F.sum("play_count").over(window.rangeBetween(1 - n, 0)).alias(f"plays_{n}d")
        for n in (short_days, long_days)
    ]
    return (
        count_plays(
            filter_timed(plays),
            "listener_id",
            "artist_name",
            unix_date("played_date").alias("day"),
        )
        .withColumn("until", least(next_day, day + long_days))
        .select("listener_id", inline(array(entry_event, exit_event)))
        .groupBy("listener_id", "day")
        .agg(F.sum("play_count").alias("play_count"), F.sum("step").alias("step"))
        .select(
            "listener_id",
            date_from_unix_date(day).alias("played_date"),
            "play_count",
            *rolling_sums,
            F.sum("step").over(window).alias(f"artists_{long_days}d"),
        )
        .filter(col("play_count") > 0)
    )


def artist_discovery(plays: DataFrame) -> DataFrame:
    """Count artists played for the first time and their percentage of plays, per listener and month."""
    artist_plays = filter_timed(plays).filter(col("artist_name").isNotNull())
    first_month = F.min("month").over(Window.partitionBy("listener_id", "artist_name"))
    new_artist_plays = F.sum(when(col("is_new"), col("play_count")).otherwise(0))
    known_artists = F.sum("new_artists").over(
        Window.partitionBy("listener_id").orderBy("month")
    )
    return (
        count_plays(
            artist_plays,
            "listener_id",
            "artist_name",
            month_start("played_date").alias("month"),
        )
        .withColumn("is_new", col("month") == first_month)
        .groupBy("listener_id", "month")
        .agg(
            count("*").alias("unique_artists"),
            count_if("is_new").alias("new_artists"),
            (new_artist_plays * 100.0 / F.sum("play_count")).alias("new_share"),
        )
        .select(
            "listener_id",
            "month",
            "unique_artists",
            "new_artists",
            known_artists.alias("known_artists"),
            "new_share",
        )
    )


def year_in_review(plays: DataFrame, num_artists: int = REVIEW_ARTISTS) -> DataFrame:
    """Summarise each listener's year: totals, busiest day, top artists and rank among their top artist's listeners."""
    plays_with_year = filter_timed(plays).withColumn(
        "year", year("played_date").cast("long")
    )
    group_key = ["listener_id", "year"]
    totals = (
        count_plays(plays_with_year, *group_key, "played_date")
        .groupBy(*group_key)
        .agg(
            F.sum("play_count").alias("total_plays"),
            count("*").alias("active_days"),
            top_value_by("played_date", "play_count").alias("busiest_day"),
        )
    )
    artist_counts = count_plays(
        plays_with_year.filter(col("artist_name").isNotNull()),
        *group_key,
        "artist_name",
    )
    top_artists = (
        top_n(artist_counts, num_artists, "play_count", ["artist_name"], per=group_key)
        .groupBy(*group_key)
        .agg(
            sort_array(collect_list(struct("position", "artist_name")))[
                "artist_name"
            ].alias("top_artists"),
            F.max("play_count").alias("play_count"),
        )
        .withColumn("artist_name", col("top_artists")[0])
    )
    ranked = null_safe_join(
        top_artists, _fan_ranks(artist_counts), ["year", "artist_name", "play_count"]
    )
    return totals.join(ranked, group_key, "left").select(
        *totals.columns,
        coalesce("top_artists", array().cast("array<string>")).alias("top_artists"),
        col("play_count").alias("top_artist_plays"),
        "fan_rank",
    )


def _fan_ranks(artist_counts: DataFrame) -> DataFrame:
    """Rank listener play counts per artist and year. An artist with n plays has under sqrt(2n) distinct counts."""
    rank_window = Window.partitionBy("year", "artist_name").orderBy(desc("play_count"))
    histogram = artist_counts.groupBy("year", "artist_name", "play_count").count()
    return histogram.withColumn(
        "fan_rank", F.sum("count").over(rank_window) - col("count") + 1
    ).drop("count")

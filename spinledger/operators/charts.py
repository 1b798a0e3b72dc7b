"""Dashboard metrics over a single set of plays: all listeners, or a subset filtered by the caller.

Every function covers plays dated `start` to `end` inclusive, or all timestamped plays if either is missing.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    hour,
    inline,
    lit,
    when,
)

from spinledger.functions.dates import day_name, iso_weekday, hour_label
from spinledger.operators import panels
from spinledger.operators.ranking import top_n
from spinledger.operators.staging import filter_date_range


def _counted(plays: DataFrame, start: date | None, end: date | None) -> DataFrame:
    return filter_date_range(plays, start, end).withColumns(
        {"play_count": lit(1), "hour_of_day": hour("played_at")}
    )


def _cumulative_monthly_plays(
    histories: DataFrame, play_counts: DataFrame
) -> DataFrame:
    """Compute each artist's `cumulative_plays` for every `month` with any play.

    The collected month list is bounded by the calendar and comes from the same aggregation as `_artist_histories`.
    Filtering on `play_count` keeps the two shuffles identical, so Spark reuses the exchange.
    """
    monthly_counts = panels.monthly_artist_plays(play_counts).filter(
        col("play_count") > 0
    )
    months = monthly_counts.agg(collect_set("month"))
    return panels.running_plays(histories.withColumn("months", months.scalar()))


def _artist_histories(play_counts: DataFrame) -> DataFrame:
    return panels.artist_histories(panels.monthly_artist_plays(play_counts))


def _top_artist_histories(play_counts: DataFrame, artists: int) -> DataFrame:
    """Return the histories of the most played artists, excluding null artists from the ranking."""
    has_artist = col("artist_name").isNotNull()
    histories = _artist_histories(play_counts).withColumn(
        "play_count", when(has_artist, col("play_count"))
    )
    return top_n(histories, artists, "play_count", ["artist_name"]).filter(has_artist)


def kpis(
    plays: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row with the six KPIs and the first and last play dates."""
    return panels.kpis(panels.kpi_facts(_counted(plays, start, end)))


def artist_leaderboard(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    limit: int = panels.TOP_ARTISTS,
) -> DataFrame:
    """Return the most played artists. Plays with a null artist are grouped into one entry."""
    ranked = panels.most_played(_counted(plays, start, end), ["artist_name"], limit)
    return ranked.select("position", "artist_name", "play_count")


def track_leaderboard(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    limit: int = panels.TOP_TRACKS,
) -> DataFrame:
    """Return the most played tracks, each with its percentage of all plays in the range."""
    play_counts = _counted(plays, start, end)
    play_percentage = panels.percent_of_total(play_counts.agg(count("*")).scalar())
    ranked = panels.most_played(play_counts, panels.TRACK_NAME_COLUMNS, limit)
    return ranked.select(
        "position", *panels.TRACK_NAME_COLUMNS, "play_count", play_percentage
    )


def daily_activity(
    plays: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the play count and weekday for each date with plays, oldest first."""
    daily_counts = panels.sum_plays(_counted(plays, start, end), "played_date")
    return daily_counts.withColumn(
        "day_of_week", day_name(iso_weekday("played_date"))
    ).orderBy("played_date")


def weekday_hour_counts(
    plays: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count plays per weekday and hour, omitting empty cells. Rows are sorted by hour, then weekday from Monday."""
    cells = panels.sum_plays(
        _counted(plays, start, end),
        iso_weekday("played_date").alias("day_no"),
        "hour_of_day",
    )
    # There are at most 168 cells, so sort in a single partition to avoid another shuffle.
    sorted_cells = cells.coalesce(1).sortWithinPartitions("hour_of_day", "day_no")
    return sorted_cells.select(
        day_name(col("day_no")).alias("day_of_week"),
        col("hour_of_day").cast("long"),
        hour_label("hour_of_day").alias("hour_label"),
        "play_count",
    )


def weekday_hour_matrix(
    plays: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Pivot play counts into exactly seven weekday rows, Monday first, with one column per hour."""
    weekdays = plays.sparkSession.range(1).select(panels.explode_weekdays())
    matrix = weekdays.join(
        panels.pivot_hours_by_weekday(_counted(plays, start, end)), "day_no", "left"
    )
    return panels.heatmap(matrix).orderBy("day_no")


def artist_trend(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    artists: int = panels.TREND_ARTISTS.default,
) -> DataFrame:
    """Return monthly play counts for the top artists, without gap filling.

    A null artist can count toward the `artists` limit but is excluded from the output.
    """
    top_artists = top_n(
        _artist_histories(_counted(plays, start, end)),
        artists,
        "play_count",
        ["artist_name"],
    )
    monthly_counts = top_artists.filter(col("artist_name").isNotNull()).select(
        "artist_name", inline("history")
    )
    return monthly_counts.select("month", "artist_name", "play_count").orderBy(
        "month", "artist_name"
    )


def trend_for_artists(
    plays: DataFrame,
    artist_names: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return monthly play counts for the given artists, in the same format as `artist_trend`."""
    monthly_counts = panels.monthly_artist_plays(
        _counted(plays.filter(col("artist_name").isin(list(artist_names))), start, end)
    )
    return monthly_counts.select("month", "artist_name", "play_count").orderBy(
        "month", "artist_name"
    )


def cumulative_plays(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return each artist's running total for every month with any play. The total for a null artist is always 0.

    If `ordered` is set, rows are sorted by month and then by descending total, which requires a global sort.
    """
    play_counts = _counted(plays, start, end)
    running_total = when(
        col("artist_name").isNotNull(), col("cumulative_plays")
    ).otherwise(0)
    totals = _cumulative_monthly_plays(
        _artist_histories(play_counts), play_counts
    ).select("month", "artist_name", running_total.alias("cumulative_plays"))
    return (
        totals.orderBy("month", desc("cumulative_plays"), asc_nulls_last("artist_name"))
        if ordered
        else totals
    )


def artist_race(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    artists: int = panels.RACE_ARTISTS.default,
) -> DataFrame:
    """Rank the overall top artists by cumulative plays in each month. Artists are selected before gap filling."""
    play_counts = _counted(plays, start, end)
    running_totals = _cumulative_monthly_plays(
        _top_artist_histories(play_counts, artists), play_counts
    ).select("month", "artist_name", "cumulative_plays")
    return top_n(
        running_totals, artists, "cumulative_plays", ["artist_name"], per=["month"]
    ).orderBy("month", "position")


def race_frames(
    plays: DataFrame,
    start: date | None = None,
    end: date | None = None,
    artists: int = panels.RACE_ARTISTS.default,
) -> DataFrame:
    """Return `artist_race` as one animation frame per month, with the maximum total for axis scaling."""
    play_counts = _counted(plays, start, end)
    rankings = panels.monthly_race_rankings(
        _cumulative_monthly_plays(
            _top_artist_histories(play_counts, artists), play_counts
        )
    )
    return panels.race_frames(rankings).orderBy("month_label")

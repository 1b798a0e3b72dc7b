"""Listening reports: feed comparisons, sessions, habits and audience-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import audience, feeds, habits, sessions
from spinledger.queries.inputs import create_empty_warehouse, read_stored_plays
from spinledger.sources.dataset import Dataset


def cross_feed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match each export row to the scrobble for the same play, if one exists."""
    dataset = Dataset(spark, folder)
    return feeds.cross_feed_matches(dataset.scrobbles(), dataset.exports())


def deduplicated_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Drop duplicate plays and export rows that match a scrobble, then write the result and read it back."""
    dataset = Dataset(spark, folder)
    with create_empty_warehouse(spark).change() as transaction:
        transaction.replace(
            "deduplicated_plays",
            feeds.deduplicated_plays(dataset.scrobbles(), dataset.exports()),
        )
    return transaction.read("deduplicated_plays")


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's plays and the days covered by one or both feeds, per listener and month."""
    return feeds.feed_coverage(read_stored_plays(spark, folder))


def listening_time_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sum listening time per listener, day and feed, estimating scrobble durations from the exports."""
    dataset = Dataset(spark, folder)
    return feeds.listening_time(dataset.scrobbles(), dataset.exports())


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after a gap of more than 30 minutes."""
    return sessions.listening_sessions(read_stored_plays(spark, folder))


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's longest streak of consecutive listening days."""
    return habits.listening_streaks(read_stored_plays(spark, folder))


def rolling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing 7-day and 28-day play counts and 28-day distinct artists for each listening day."""
    return habits.rolling_activity(read_stored_plays(spark, folder))


def artist_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each listener's monthly plays from artists they first played that month."""
    return habits.artist_discovery(read_stored_plays(spark, folder))


def year_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each listener's year: totals, top artists, busiest day and rank among the top artist's fans."""
    return habits.year_in_review(read_stored_plays(spark, folder))


def local_time_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays from both feeds by weekday and hour in each listener's local time zone."""
    return audience.local_time_activity(
        read_stored_plays(spark, folder), Dataset(spark, folder).read("listeners")
    )


def weekly_chart_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top 50 tracks with the previous week's position, peak position and weeks on the chart."""
    return audience.weekly_chart(read_stored_plays(spark, folder))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly listener retention, with cohorts defined by the first active month."""
    return audience.listener_retention(read_stored_plays(spark, folder))


def kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up exact KPI counts by month, year and all time, per feed and across both feeds."""
    return audience.kpi_rollup(read_stored_plays(spark, folder))

"""Dashboard panel queries, per request and aggregated across all listeners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import charts
from spinledger.operators.dashboard import Dashboard, date_bounds
from spinledger.plans import publish, serve, transform
from spinledger.queries.inputs import (
    create_empty_warehouse,
    read_stored_plays,
    create_seeded_warehouse,
)
from spinledger.schemas import LISTENING_DURATION, STAGED_PLAYS
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import keep


def _dashboard(spark: SparkSession, folder: str) -> Dashboard:
    return Dashboard(
        read_stored_plays(spark, folder),
        Dataset(spark, folder).read("dashboard_requests"),
        keep,
    )


def serve_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write every request's panels for the front end and return the row counts per request."""
    warehouse = create_seeded_warehouse(spark, folder)
    output = create_empty_warehouse(spark, "dashboard")
    transform.build_models(warehouse, only=[STAGED_PLAYS, LISTENING_DURATION])
    requests_df = Dataset(spark, folder).read("dashboard_requests")
    serve.serve_dashboard(
        publish.open_snapshot(spark, warehouse.root), requests_df, output
    )
    return serve.count_rows_per_request(output.current())


def dashboard_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's first and last play dates."""
    return date_bounds(
        read_stored_plays(spark, folder), Dataset(spark, folder).read("listeners")
    )


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six KPIs for each request."""
    return _dashboard(spark, folder).kpis()


def dashboard_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most played artists for each request."""
    return _dashboard(spark, folder).top_artists()


def dashboard_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most played tracks for each request, with their share of the request's plays."""
    return _dashboard(spark, folder).top_tracks()


def dashboard_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily play counts for each request."""
    return _dashboard(spark, folder).daily_activity()


def dashboard_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dense weekday-by-hour matrix of play counts for each request."""
    return _dashboard(spark, folder).heatmap()


def dashboard_artist_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly play counts for each request's top artists."""
    return _dashboard(spark, folder).artist_trend()


def dashboard_race_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly bar chart race frames from the cumulative plays of each request's top artists."""
    return _dashboard(spark, folder).race_frames()


def overall_kpis(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute the six KPIs and the date bounds across all listeners."""
    return charts.kpis(read_stored_plays(spark, folder), start, end)


def artist_leaderboard(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the 20 most played artists across all listeners."""
    return charts.artist_leaderboard(read_stored_plays(spark, folder), start, end)


def track_leaderboard(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the 50 most played tracks across all listeners, with their share of total plays."""
    return charts.track_leaderboard(read_stored_plays(spark, folder), start, end)


def daily_activity(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily play counts across all listeners."""
    return charts.daily_activity(read_stored_plays(spark, folder), start, end)


def weekday_hour_counts(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count plays by weekday and hour across all listeners, omitting combinations with no plays."""
    return charts.weekday_hour_counts(read_stored_plays(spark, folder), start, end)


def weekday_hour_matrix(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return a dense weekday-by-hour matrix of play counts across all listeners."""
    return charts.weekday_hour_matrix(read_stored_plays(spark, folder), start, end)


def artist_trend(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return monthly play counts for the five most played artists across all listeners."""
    return charts.artist_trend(read_stored_plays(spark, folder), start, end)


def cumulative_plays(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return each artist's cumulative play count for every month that has any plays."""
    return charts.cumulative_plays(read_stored_plays(spark, folder), start, end)


def artist_race(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Rank the top five artists across all listeners by cumulative plays in each month."""
    return charts.artist_race(read_stored_plays(spark, folder), start, end)


def race_frames(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Build monthly bar chart race frames for the five most played artists across all listeners."""
    return charts.race_frames(read_stored_plays(spark, folder), start, end)

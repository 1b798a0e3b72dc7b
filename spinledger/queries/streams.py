"""Streaming queries. Each job replays its full input table in arrival order and is resumed between triggers."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.plans.transform import read_model
from spinledger.queries.inputs import create_seeded_warehouse
from spinledger.schemas import TOP_ARTISTS
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import new_scratch_path
from spinledger.sources.warehouse import Version
from spinledger.streaming import activity, loads, now_playing
from spinledger.streaming.runner import StreamJob

_ARRIVAL_COLUMNS = {
    "landed_scrobbles": "landed_at",
    "api_pages": "run_at",
    "export_files": "received_at",
}


def _run_stream_job(
    spark: SparkSession, folder: str, job: StreamJob, table: str = "landed_scrobbles"
) -> Version:
    warehouse = create_seeded_warehouse(spark, folder)
    job.backfill(
        Dataset(spark, folder).read(table),
        _ARRIVAL_COLUMNS[table],
        new_scratch_path(spark, "inbox"),
        warehouse,
    )
    return warehouse.current()


def stream_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed batches as they arrive, refresh the models, and return the artist mart."""
    return read_model(
        _run_stream_job(spark, folder, loads.INCREMENTAL_REFRESH), TOP_ARTISTS
    )


def stream_extract_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble extract runs from a stream of API pages and emit each run once, when it is complete."""
    return loads.released_runs(
        _run_stream_job(spark, folder, loads.EXTRACT_RUNS, "api_pages")
    )


def stream_export_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace export histories as newer valid deliveries arrive, and summarize the table per listener."""
    return loads.export_status(
        _run_stream_job(spark, folder, loads.EXPORT_REFRESH, "export_files")
    )


def stream_distinct_scrobbles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate scrobbles across overlapping batches."""
    return activity.distinct_scrobbles(
        _run_stream_job(spark, folder, activity.DISTINCT_SCROBBLES)
    )


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners per hour, dropping scrobbles that arrive more than three days late."""
    return activity.hourly_activity(
        _run_stream_job(spark, folder, activity.HOURLY_ACTIVITY)
    )


def stream_trending_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 artists per seven-day window, sliding by one day."""
    return activity.trending_artists(
        _run_stream_job(spark, folder, activity.TRENDING_ARTISTS)
    )


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize scrobbles, extending and merging sessions as late data arrives."""
    return activity.SESSION_TABLE.read(
        _run_stream_job(spark, folder, activity.SESSIONS)
    )


def stream_now_playing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's currently playing track and latest scrobble timestamp."""
    return now_playing.LISTENER_STATES.read(
        _run_stream_job(spark, folder, now_playing.NOW_PLAYING)
    )


def stream_now_playing_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each now-playing entry to the scrobble that confirms it, if one arrives."""
    return now_playing.ENTRY_OUTCOMES.read(
        _run_stream_job(spark, folder, now_playing.NOW_PLAYING_OUTCOMES)
    )

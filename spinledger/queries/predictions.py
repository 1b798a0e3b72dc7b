"""Machine learning queries. For models evaluated on later plays, `cut` is the first date excluded from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinledger.learning import (
    embeddings,
    forecast,
    lapses,
    recommendations,
    segments,
    skips,
)
from spinledger.operators import exports
from spinledger.queries.inputs import read_stored_plays
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import Scratch, new_scratch_path


def artist_recommendations(
    spark: SparkSession, folder: str, cut: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend ten previously unplayed artists to each listener, using a model trained on play counts."""
    return recommendations.recommend_artists(
        read_stored_plays(spark, folder), cut, new_scratch_path(spark, "model")
    ).rows


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments based on when they listen."""
    return segments.segment_listeners(
        read_stored_plays(spark, folder), new_scratch_path(spark, "model")
    )


def skip_prediction(
    spark: SparkSession, folder: str, cut: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict the skip probability for each recent export record."""
    with Scratch(spark) as scratch:
        parsed_files = scratch.keep(
            exports.parse_files(Dataset(spark, folder).read("export_files"))
        )
        return skips.predict_skips(
            scratch.keep(exports.track_starts(parsed_files)),
            cut,
            new_scratch_path(spark, "model"),
        ).rows


def lapse_prediction(
    spark: SparkSession, folder: str, cut: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each active listener's churn probability (no plays in the next 60 days)."""
    return lapses.predict_lapses(
        read_stored_plays(spark, folder), cut, new_scratch_path(spark, "model")
    ).rows


def weekly_plays_forecast(
    spark: SparkSession, folder: str, cut: date = date(2025, 2, 3)
) -> DataFrame:
    """Forecast each active listener's play counts for the next four weeks."""
    return forecast.forecast_weeks(
        read_stored_plays(spark, folder), cut, new_scratch_path(spark, "model")
    ).rows


def track_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train an embedding for each track from the play sequences within sessions."""
    return embeddings.train_embeddings(
        Dataset(spark, folder).scrobbles(), new_scratch_path(spark, "model")
    )

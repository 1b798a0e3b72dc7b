"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import sketches, twins
from spinledger.queries.inputs import create_empty_warehouse, read_stored_plays
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import materialize_result


def approx_rolling_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct listeners, artists and titles over a trailing 28 days."""
    with create_empty_warehouse(spark).change() as change:
        change.replace(
            "daily_summaries",
            sketches.daily_summaries(read_stored_plays(spark, folder)),
        )
    return sketches.rolling_audience(change.read("daily_summaries"))


def approx_artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's distinct listeners, per year and over all time."""
    return sketches.artist_reach(read_stored_plays(spark, folder))


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter tracks (at least 0.1% of all plays) using bounded memory."""
    return sketches.find_heavy_hitter_tracks(read_stored_plays(spark, folder))


def approx_play_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of play duration for each artist."""
    return sketches.play_length_quantiles(Dataset(spark, folder).exports())


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the 20 most played artists."""
    return sketches.audience_overlap(read_stored_plays(spark, folder))


def approx_twin_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate track sets, such as two accounts scrobbling from the same player."""
    return materialize_result(twins.twin_listeners, Dataset(spark, folder).scrobbles())

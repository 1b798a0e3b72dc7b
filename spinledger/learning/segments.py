"""Cluster listeners into segments by when they listen.

A listener's profile is the fraction of their plays in each of the 24 hours, followed by each of the 7 weekdays.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    zip_with,
)

from spinledger.learning.models import store
from spinledger.operators.staging import filter_timed
from spinledger.sources.scratch import Scratch

NUM_SEGMENTS = 5
MIN_PLAYS = 50

_PROFILE_BINS = [
    *(("hour", hour) for hour in range(24)),
    *(("weekday", weekday) for weekday in range(7)),
]


def listening_profiles(plays: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Compute the `profile` of each listener with at least `min_plays` plays, since smaller samples are too noisy."""
    fractions = [
        expr(f"count_if({column} = {value}) / count(*)")
        for column, value in _PROFILE_BINS
    ]
    return (
        filter_timed(plays)
        .select(
            "listener_id",
            F.hour("played_at").alias("hour"),
            F.weekday("played_date").alias("weekday"),
        )
        .groupBy("listener_id")
        .agg(count("*").alias("play_count"), array(*fractions).alias("profile"))
        .filter(col("play_count") >= min_plays)
    )


def _with_segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(
        k=num_segments, seed=0, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_listeners(
    plays: DataFrame,
    output_dir: str,
    num_segments: int = NUM_SEGMENTS,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Return each listener's k-means `segment` and squared `distance` from its centroid.

    Writes the `segments` table (mean profile and size per segment) and the `listeners` table to a new directory.
    """
    with Scratch(plays.sparkSession) as scratch:
        clustered = _with_segment(
            scratch.keep(listening_profiles(plays, min_plays)), num_segments
        )
        mean_profile = array(
            *(avg(col("profile")[i]) for i in range(len(_PROFILE_BINS)))
        )
        segment_stats = clustered.groupBy("segment").agg(
            count("*").alias("size"), mean_profile.alias("mean_profile")
        )
        centroids = store(segment_stats, output_dir, "segments")
        squared_diffs = zip_with(
            "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
        )
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
            "distance"
        )
        assignments = clustered.join(broadcast(centroids), "segment").select(
            "listener_id", "play_count", "segment", distance
        )
        return store(assignments, output_dir, "listeners")

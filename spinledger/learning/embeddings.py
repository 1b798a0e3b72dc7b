"""Track embeddings in which tracks that are played together have similar vectors.

A track's contexts are the tracks and artists played immediately before and after it within a session, plus its
own artist, so that tracks only ever played alone also get an embedding. Implicit ALS factorizes these
co-occurrence counts. Unlike Word2Vec, it keeps the vocabulary and vectors distributed across the cluster.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    inline,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from spinledger.functions.text import has_text
from spinledger.learning.models import store
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import add_global_row_number, top_n
from spinledger.operators.sessions import filter_named_plays, transitions
from spinledger.operators.staging import count_plays
from spinledger.schemas import TRACK_KEY
from spinledger.sources.scratch import Materializer, Scratch

DIMENSIONS = 32


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector_col: str) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return transform(
            vector_col,
            lambda x: when(squared_norm > 0, x / sqrt(squared_norm))
            .otherwise(x)
            .cast("float"),
        )

    return aggregate(
        vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x, divide_by_norm
    )


def _assign_track_ids(scrobbles: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each track a positive `id` and a negative `artist_id` shared by all tracks of the same artist."""
    tracks = add_global_row_number(
        count_plays(scrobbles.filter(has_text(*TRACK_KEY)), *TRACK_KEY),
        TRACK_KEY,
        "id",
        materialize,
    )
    artists = tracks.groupBy("artist_name").agg((-F.min("id")).alias("artist_id"))
    return materialize(null_safe_join(tracks, artists, ["artist_name"]))


def _id_transitions(scrobbles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count transitions between track ids, which sort in the same order as the names but are far cheaper to shuffle."""
    track_ids = tracks.select(*TRACK_KEY, "id", "artist_id").hint("shuffle_hash")
    return transitions(
        null_safe_join(filter_named_plays(scrobbles, TRACK_KEY), track_ids, TRACK_KEY),
        ["id", "artist_id"],
    )


def _build_context_pairs(transition_counts: DataFrame, tracks: DataFrame) -> DataFrame:
    pairs = transition_counts.withColumns(
        {"next_id": col("next.id"), "next_artist_id": col("next.artist_id")}
    )
    column_pairs = [
        ("id", "next_id"),
        ("id", "next_artist_id"),
        ("next_id", "id"),
        ("next_id", "artist_id"),
    ]
    pair_structs = [
        struct(col(track).alias("track"), col(context).alias("context"))
        for track, context in column_pairs
    ]
    return (
        pairs.select(inline(array(*pair_structs)), "transitions")
        .union(tracks.select("id", "artist_id", "play_count"))
        .groupBy("track", "context")
        .agg(log1p(F.sum("transitions")).alias("strength"))
    )


def train_embeddings(
    scrobbles: DataFrame, folder: str, dimensions: int = DIMENSIONS, iterations: int = 5
) -> DataFrame:
    """Return every named track with its play count and a unit-length `embedding`, and write them to a new folder."""
    spark = scrobbles.sparkSession
    with Scratch(spark) as scratch:
        tracks = _assign_track_ids(scrobbles, scratch.keep)
        if tracks.isEmpty():
            vectors = tracks.withColumn("features", lit(None).cast("array<float>"))
        else:
            estimator = ALS(
                rank=dimensions,
                maxIter=iterations,
                implicitPrefs=True,
                alpha=10.0,
                regParam=0.3,
                seed=0,
            )
            estimator.setUserCol("track").setItemCol("context").setRatingCol("strength")
            estimator.setNumBlocks(spark.sparkContext.defaultParallelism)
            context_pairs = scratch.keep(
                _build_context_pairs(_id_transitions(scrobbles, tracks), tracks)
            )
            vectors = tracks.join(estimator.fit(context_pairs).userFactors, "id")
        return store(
            vectors.select(
                *TRACK_KEY, "play_count", _l2_normalize("features").alias("embedding")
            ),
            folder,
            "embeddings",
        )


def nearest_tracks(
    embeddings: DataFrame, seed_tracks: list[tuple[str, str]], k: int = 10
) -> DataFrame:
    """Return the top `k` other tracks by mean cosine `similarity` to a short list of (artist, title) `seed_tracks`."""
    is_seed = array(*TRACK_KEY).isin([lit(list(track)) for track in seed_tracks])
    seed_embeddings = embeddings.filter(is_seed).agg(collect_list("embedding")).scalar()
    similarity_sum = aggregate(
        "anchors", lit(0.0), lambda acc, seed: acc + _dot(seed, "embedding")
    )
    candidates = (
        embeddings.filter(~is_seed)
        .withColumn("anchors", seed_embeddings)
        .filter(size("anchors") > 0)
    )
    ranked = top_n(
        candidates.withColumn("similarity", similarity_sum / size("anchors")),
        k,
        "similarity",
        TRACK_KEY,
    )
    return ranked.select("position", *TRACK_KEY, "similarity")

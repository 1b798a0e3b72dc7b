"""Recommend unheard artists by clustering listeners with similar taste.

Listeners are clustered by the cosine similarity of their play counts, and each cluster has a chart ranking all
artists its members play. Recommendations are the top unheard artists in that chart. All play counts are used,
and no step builds artist pairs or cross joins listeners with the catalogue, so the cost is linear.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from spinledger.learning.models import ModelResult, report_metrics, store
from spinledger.operators.affinity import artist_plays
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import add_global_row_number, top_n
from spinledger.plans.steps import run_concurrently
from spinledger.sources.dataset import create_empty_df
from spinledger.sources.scratch import Materializer, Scratch

NUM_RECOMMENDATIONS = 10
# Model size: the number of dimensions artists are hashed into for clustering, and the maximum number of clusters.
PROFILE_DIMENSIONS = 1024
MAX_CLUSTERS = 1000

_LISTENER_ARTIST_KEY = ["listener_id", "artist_name"]
_RESULT_SCHEMA = "listener_id bigint, position bigint, artist_name string, score double"


def train(play_counts: DataFrame, folder: str, materialize: Materializer) -> None:
    """Train on non-empty `affinity.artist_plays` output, and save `tastes`, `charts` and `popularity` to a new folder.

    The number of clusters is the square root of the listener count, clamped between 2 and `MAX_CLUSTERS`.
    """

    def build_cluster_charts() -> None:
        profiles = materialize(_build_profiles(play_counts))
        num_clusters = min(max(math.isqrt(profiles.count()), 2), MAX_CLUSTERS)
        model = KMeans(
            k=num_clusters,
            seed=0,
            distanceMeasure="cosine",
            predictionCol="taste",
            tol=0.01,
        ).fit(profiles)
        model.save(f"{folder}/tastes")
        assignments = model.transform(profiles).drop("features")
        grouped = null_safe_join(play_counts, assignments, ["listener_id"]).groupBy(
            "taste", "artist_name"
        )
        scored = grouped.agg(F.round(F.sum(log1p("play_count")), 6).alias("score"))
        # Derive per-cluster ranks from global row numbers, so that no task has to hold an entire chart.
        numbered = materialize(
            add_global_row_number(
                scored, ["taste", desc("score"), "artist_name"], "place", materialize
            )
        )
        offsets = numbered.groupBy("taste").agg(F.min("place").alias("start"))
        rank = (col("place") - col("start") + 1).alias("rank")
        store(
            numbered.join(broadcast(offsets), "taste").select(
                "taste", rank, "artist_name", "score"
            ),
            folder,
            "charts",
        )

    def build_popularity_chart() -> None:
        listener_counts = play_counts.groupBy("artist_name").agg(
            count("*").alias("listeners")
        )
        store(
            add_global_row_number(
                listener_counts, [desc("listeners"), "artist_name"], "rank", materialize
            ),
            folder,
            "popularity",
        )

    run_concurrently(
        play_counts.sparkSession, build_cluster_charts, build_popularity_chart
    )


def _build_profiles(play_counts: DataFrame) -> DataFrame:
    """Hash each listener's log play counts into `features`. Rows are sorted because k-means samples by position."""
    dimension = pmod(F.hash("artist_name"), lit(PROFILE_DIMENSIONS)).alias("dimension")
    weights = play_counts.groupBy("listener_id", dimension).agg(
        F.sum(log1p("play_count")).alias("weight")
    )
    entries = sort_array(collect_list(struct("dimension", "weight"))).alias("entries")
    sparse_profiles = weights.groupBy("listener_id").agg(entries)
    padded_entries = zip_with(
        "entries",
        array_prepend(F.slice("entries.dimension", 1, size("entries") - 1), -1),
        lambda entry, prev_dim: array_append(
            array_repeat(lit(0.0), entry.dimension - prev_dim - 1), entry.weight
        ),
    )
    trailing_zeros = array_repeat(
        lit(0.0), PROFILE_DIMENSIONS - 1 - array_max("entries.dimension")
    )
    features = array_to_vector(concat(flatten(padded_entries), trailing_zeros)).alias(
        "features"
    )
    return sparse_profiles.sortWithinPartitions("listener_id").select(
        "listener_id", features
    )


def _top_unheard_artists(
    play_counts: DataFrame,
    listeners: DataFrame,
    chart: DataFrame,
    join_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each listener's top `k` unheard artists from the chart matched on `join_keys`.

    For a listener who has heard n artists, these must be within the top n + `k`, so only those ranks are joined.
    """
    ranks = explode(sequence(lit(1), col("count") + k)).alias("rank")
    candidates = (
        play_counts.groupBy("listener_id")
        .count()
        .join(listeners, "listener_id")
        .select("listener_id", *join_keys, ranks)
    )
    return _select_top_k(
        null_safe_join(candidates, chart, [*join_keys, "rank"]).join(
            play_counts, _LISTENER_ARTIST_KEY, "left_anti"
        ),
        k,
    )


def _popular_unheard(
    play_counts: DataFrame, listeners: DataFrame, folder: str, k: int
) -> DataFrame:
    """Return each listener's most popular unheard artists, scored by negated popularity rank."""
    chart = play_counts.sparkSession.read.parquet(f"{folder}/popularity").withColumn(
        "score", -col("rank").cast("double")
    )
    return _top_unheard_artists(play_counts, listeners, chart, [], k)


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_n(scored, k, "score", ["artist_name"], per=["listener_id"])
    return ranked.select("listener_id", "position", "artist_name", "score")


def recommend(
    play_counts: DataFrame,
    folder: str,
    materialize: Materializer,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each listener's top `k` unheard artists from the saved model, padding short lists with popular artists."""
    assignments = materialize(
        KMeansModel.load(f"{folder}/tastes")
        .transform(_build_profiles(play_counts))
        .drop("features")
    )
    charts = play_counts.sparkSession.read.parquet(f"{folder}/charts")
    personalized = materialize(
        _top_unheard_artists(play_counts, assignments, charts, ["taste"], k)
    )
    fallback_listeners = null_safe_join(
        assignments,
        personalized.filter(col("position") == k),
        ["listener_id"],
        "left_anti",
    )
    candidates = personalized.union(
        _popular_unheard(play_counts, fallback_listeners, folder, k)
    )
    return _select_top_k(
        candidates.groupBy(*_LISTENER_ARTIST_KEY).agg(F.max("score").alias("score")), k
    )


def recommend_artists(
    plays: DataFrame, cut: date, folder: str, k: int = NUM_RECOMMENDATIONS
) -> ModelResult:
    """Recommend artists from plays before `cut`, holding out the rest to count model and popularity baseline hits."""
    spark = plays.sparkSession
    with Scratch(spark) as scratch:
        train_df = scratch.keep(artist_plays(plays.filter(col("played_date") < cut)))
        if train_df.isEmpty():
            return report_metrics(
                create_empty_df(spark, _RESULT_SCHEMA),
                folder,
                {"model_hits": 0, "baseline_hits": 0},
            )
        test_df = artist_plays(plays.filter(col("played_date") >= cut))
        train(train_df, folder, scratch.keep)

        def count_hits(predictions: DataFrame) -> int:
            return predictions.join(test_df, _LISTENER_ARTIST_KEY, "left_semi").count()

        recommendations, baseline_hits = run_concurrently(
            spark,
            lambda: store(
                recommend(train_df, folder, scratch.keep, k), folder, "predictions"
            ),
            lambda: count_hits(
                _popular_unheard(
                    train_df, train_df.select("listener_id").distinct(), folder, k
                )
            ),
        )
    return report_metrics(
        recommendations,
        folder,
        {"model_hits": count_hits(recommendations), "baseline_hits": baseline_hits},
    )

"""Artist affinity based on shared fans.

A listener's *favourites* are defined as their 20 most played artists. This bounds the data each listener
contributes, regardless of their play count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from spinledger.functions.text import has_text
from spinledger.operators.graphs import communities
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import top_n
from spinledger.operators.staging import count_plays, filter_timed
from spinledger.sources.scratch import Materializer

NUM_FAVOURITES = 20


def artist_plays(plays: DataFrame) -> DataFrame:
    """Count timestamped plays per listener and artist, excluding null and empty artist names."""
    return count_plays(
        filter_timed(plays).filter(has_text("artist_name")),
        "listener_id",
        "artist_name",
    )


def select_favourites(play_counts: DataFrame) -> DataFrame:
    """Select each listener's most played artists from the output of `artist_plays`."""
    return top_n(
        play_counts, NUM_FAVOURITES, "play_count", ["artist_name"], per=["listener_id"]
    )


def _build_baskets(favourites: DataFrame) -> DataFrame:
    return favourites.groupBy("listener_id").agg(
        sort_array(collect_list("artist_name")).alias("artists")
    )


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after the given 0-based index."""
    return F.slice(array_col, col(index_col) + 2, NUM_FAVOURITES)


def shared_fan_edges(favourites: DataFrame) -> DataFrame:
    """Build bidirectional artist edges from `select_favourites` output, with the shared fan count as `weight`."""
    pairs = (
        _build_baskets(favourites)
        .select("artists", posexplode("artists").alias("index", "source"))
        .select("source", explode(_slice_after("artists", "index")).alias("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return pairs.select(
        inline(array(struct("source", "target"), reverse_edge)), "weight"
    )


def with_fan_counts(edges: DataFrame, favourites: DataFrame) -> DataFrame:
    """Add `source_fans` and `target_fans` counts to the output of `shared_fan_edges`."""
    fan_counts = favourites.groupBy("artist_name").count()
    for endpoint in ("source", "target"):
        edges = null_safe_join(
            edges, fan_counts.toDF(endpoint, f"{endpoint}_fans"), [endpoint]
        )
    return edges


def similar_artists(
    plays: DataFrame, keep: Materializer, limit: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's most similar artists, ranked by the Jaccard similarity of their fan sets."""
    favourites = keep(select_favourites(artist_plays(plays)))
    shared_fans = col("weight")
    scored = with_fan_counts(
        shared_fan_edges(favourites).filter(shared_fans >= min_shared), favourites
    ).select(
        col("source").alias("artist_name"),
        col("target").alias("similar_artist"),
        shared_fans.alias("shared_fans"),
        (shared_fans / (col("source_fans") + col("target_fans") - shared_fans)).alias(
            "similarity"
        ),
    )
    ranked = top_n(scored, limit, "similarity", ["similar_artist"], per=["artist_name"])
    return ranked.select(
        "artist_name", "position", "similar_artist", "shared_fans", "similarity"
    )


def artist_scenes(plays: DataFrame, keep: Materializer) -> DataFrame:
    """Detect communities (scenes) in the shared-fan graph, naming each after the artist that sorts first."""
    members = communities(
        shared_fan_edges(select_favourites(artist_plays(plays))), keep
    )
    scenes = members.groupBy("label").agg(
        F.min("node").alias("scene"), count("*").alias("scene_size")
    )
    return null_safe_join(members, scenes, ["label"]).select(
        col("node").alias("artist_name"), "scene", "scene_size"
    )


def artist_bundles(
    plays: DataFrame, keep: Materializer, min_fans: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of two or more artists from listeners' favourites.

    Itemsets grow by one artist per iteration. Each row holds a frequent prefix and a basket suffix shared by
    some of its fans, so support is counted with a regular aggregation. MLlib's FP-growth would instead build
    one tree from all of an artist's fans in a single task.
    """
    baskets = (
        _build_baskets(select_favourites(artist_plays(plays)))
        .groupBy(col("artists").alias("rest"))
        .count()
    )
    projected_baskets = keep(
        baskets.withColumn("artists", array().cast("array<string>"))
    )
    num_listeners = projected_baskets.agg(F.sum("count")).first()[0] or 0
    is_frequent = (col("fans") >= min_fans) & (
        col("fans") * 100 >= num_listeners * min_percent
    )
    extended_itemset = array_append("artists", col("next")).alias("artists")

    levels = []
    while not levels or not projected_baskets.isEmpty():
        candidates = projected_baskets.select(
            "artists", explode("rest").alias("next"), "count"
        )
        levels.append(
            keep(
                candidates.groupBy("artists", "next")
                .agg(F.sum("count").alias("fans"))
                .filter(is_frequent)
            )
        )
        # At most NUM_FAVOURITES * 100 / min_percent artists can be frequent, which bounds the collected list.
        extensions = (
            levels[-1].groupBy("artists").agg(collect_list("next").alias("frequent"))
        )
        projected_baskets = keep(
            null_safe_join(projected_baskets, extensions, ["artists"])
            .withColumn("rest", array_intersect("rest", "frequent"))
            .select(
                "artists", "rest", "count", posexplode("rest").alias("index", "next")
            )
            .select(
                extended_itemset, _slice_after("rest", "index").alias("rest"), "count"
            )
            .filter(size("rest") > 0)
            .groupBy("artists", "rest")
            .agg(F.sum("count").alias("count"))
        )
    return (
        reduce(DataFrame.union, levels)
        .select(
            extended_itemset,
            (size("artists") + 1).cast("long").alias("bundle_size"),
            "fans",
        )
        .filter(col("bundle_size") >= 2)
        .withColumn("support", col("fans") / num_listeners)
    )

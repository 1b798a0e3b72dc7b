"""Artist catalogue derived from play history: name variants, entity resolution and transition PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from spinledger.functions.text import fold_name, has_text
from spinledger.operators.graphs import connected_components, page_rank
from spinledger.operators.joins import null_safe_join
from spinledger.operators.ranking import top_value_by
from spinledger.operators.sessions import filter_named_plays, transitions
from spinledger.operators.staging import count_plays
from spinledger.sources.scratch import Materializer


def _with_canonical_name(name_counts: DataFrame, group_col: str) -> DataFrame:
    """Add each group's most played name (`canonical_name`), name count (`names`) and total `plays`."""
    group_stats = name_counts.groupBy(group_col).agg(
        top_value_by("artist_name", "play_count").alias("canonical_name"),
        count("*").alias("names"),
        F.sum("play_count").alias("plays"),
    )
    return null_safe_join(name_counts, group_stats, [group_col])


def name_variants(plays: DataFrame, keep: Materializer) -> DataFrame:
    """Map each spelling to the most played one that differs from it only in case, spacing or Unicode form."""
    spellings = count_plays(plays, "artist_name").withColumn(
        "folded_name", fold_name(col("artist_name"))
    )
    return _with_canonical_name(
        keep(spellings).filter(has_text("folded_name")), "folded_name"
    ).select(
        "artist_name",
        "folded_name",
        "play_count",
        "canonical_name",
        col("plays").alias("merged_plays"),
    )


def identity_clusters(scrobbles: DataFrame, keep: Materializer) -> DataFrame:
    """Cluster names linked transitively by shared MBIDs, so that a renamed artist resolves to one entity."""
    name_mbid_counts = keep(
        count_plays(
            scrobbles.filter(has_text("artist_name")), "artist_name", "artist_mbid"
        )
    )
    names_with_mbid = name_mbid_counts.filter(has_text("artist_mbid"))
    # Linking an MBID's names to one representative gives the same components as linking every pair.
    representatives = names_with_mbid.groupBy("artist_mbid").agg(
        F.min("artist_name").alias("target")
    )
    edges = null_safe_join(
        names_with_mbid, representatives, ["artist_mbid"]
    ).withColumnRenamed("artist_name", "source")
    clusters = connected_components(edges, keep).toDF("artist_name", "label")
    labelled_names = (
        name_mbid_counts.groupBy("artist_name")
        .agg(F.sum("play_count").alias("play_count"))
        .join(clusters, "artist_name", "left")
        .withColumn("label", coalesce("label", "artist_name"))
    )
    return _with_canonical_name(keep(labelled_names), "label").select(
        "artist_name",
        "play_count",
        "canonical_name",
        col("names").alias("cluster_names"),
        col("plays").alias("cluster_plays"),
    )


def flow_rank(scrobbles: DataFrame, keep: Materializer) -> DataFrame:
    """Compute artist PageRank, using transitions between different artists within a session as edges."""
    nodes = (
        filter_named_plays(scrobbles, ["artist_name"])
        .select(col("artist_name").alias("node"))
        .distinct()
    )
    edges = (
        transitions(scrobbles, ["artist_name"])
        .select("artist_name", "next.artist_name", "transitions")
        .toDF("source", "target", "weight")
        .filter(col("source") != col("target"))
    )
    return page_rank(nodes, edges, keep).toDF("artist_name", "score")

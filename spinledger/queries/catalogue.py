"""Artist and track relationship queries: name variants, entity resolution, fan overlap and play transitions."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.operators import affinity, artists, sessions
from spinledger.queries.inputs import read_stored_plays
from spinledger.schemas import TRACK_KEY
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import keep, materialize_result


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each artist name to its most played variant, ignoring case, whitespace and Unicode normalization form."""
    return artists.name_variants(read_stored_plays(spark, folder), keep)


def artist_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artist names into connected components linked by shared MusicBrainz IDs."""
    return materialize_result(
        artists.identity_clusters, Dataset(spark, folder).scrobbles()
    )


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by their centrality in the graph of artist-to-artist play transitions."""
    return materialize_result(artists.flow_rank, Dataset(spark, folder).scrobbles())


def track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five tracks most often played immediately after each track."""
    return sessions.top_successors(
        sessions.transitions(Dataset(spark, folder).scrobbles(), TRACK_KEY)
    )


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar artists for each artist, by Jaccard similarity of their fans."""
    return affinity.similar_artists(read_stored_plays(spark, folder), keep)


def artist_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Group artists into communities (scenes) based on shared fans."""
    return materialize_result(affinity.artist_scenes, read_stored_plays(spark, folder))


def artist_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets among listeners' favourite artists."""
    return materialize_result(affinity.artist_bundles, read_stored_plays(spark, folder))

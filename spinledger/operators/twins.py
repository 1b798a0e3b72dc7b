"""Find listeners with near-duplicate track sets using MinHash LSH, then compute their exact Jaccard similarity.

1. Hash each listener's tracks into bins and keep the minimum hash per bin (one permutation hashing;
   Li, Owen and Zhang, 2012). This signature stays small regardless of the size of the set.
2. Deduplicate identical sets to one representative listener, so exact duplicates add no comparison cost.
3. Select candidate pairs: representatives whose signatures match on all bins of at least two bands.
4. Count each candidate pair's shared tracks by intersecting bounded-length arrays of track hashes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pandas_udf,
    pmod,
    sequence,
    size,
    xxhash64,
)

from spinledger.functions.text import has_text
from spinledger.operators.joins import null_safe_join
from spinledger.schemas import TRACK_KEY
from spinledger.sources.scratch import Materializer

MIN_TRACKS = 20
MIN_SIMILARITY = 0.5

# Sets with similarity s match on a band with probability s**6. At least two of 64 bands then match for 99.7%
# of pairs at similarity 0.7, for 0.1% at 0.3, and for two in a billion at 0.1.
_AGREEING_BANDS = 2
_BANDS = 64
_BAND_WIDTH = 6
_BINS = 512
_TILE = 500
_TRACKS_PER_ARRAY = 4096

_PAIR = ("listener_a", "listener_b")


def twin_listeners(
    scrobbles: DataFrame,
    keep: Materializer,
    min_tracks: int = MIN_TRACKS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return listener pairs with exact `shared_tracks` and Jaccard `similarity`. Pairs below 0.7 may be missed."""
    hashes = xxhash64(*TRACK_KEY).alias("hash"), xxhash64(lit(1), *TRACK_KEY).alias(
        "check"
    )
    tracks = keep(
        scrobbles.where(has_text(*TRACK_KEY)).select("listener_id", *hashes).distinct()
    )
    track_sets = keep(_summarise_sets(tracks).where(col("size") >= min_tracks))
    representative_ids = track_sets.groupBy("fingerprint").agg(
        F.min("listener_id").alias("representative")
    )
    members = keep(
        null_safe_join(
            track_sets.drop("sample"), representative_ids, ["fingerprint"]
        ).drop("fingerprint")
    )

    representatives = track_sets.join(
        members.where("listener_id = representative"), "listener_id", "left_semi"
    )
    candidates = keep(_candidates(representatives, min_similarity, keep))
    return _expand_duplicate_sets(
        _count_shared_tracks(candidates, tracks).where(
            col("similarity") >= min_similarity
        ),
        members,
    )


def _candidates(
    track_sets: DataFrame, min_similarity: float, keep: Materializer
) -> DataFrame:
    """Return pairs that match on enough LSH bands and are close enough in size to reach `min_similarity`."""
    buckets = keep(
        track_sets.select(
            "listener_id",
            "size",
            explode(_lsh_band_keys(col("sample"))).alias("bucket"),
        )
    )
    size_filter = least("size_a", "size_b") >= min_similarity * greatest(
        "size_a", "size_b"
    )
    band_matches = (
        _find_candidate_pairs(buckets, "bucket")
        .where(size_filter)
        .groupBy(*_PAIR, "size_a", "size_b")
        .count()
    )
    return band_matches.where(col("count") >= _AGREEING_BANDS).drop("count")


def _expand_duplicate_sets(similar_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand representative pairs to all members of their groups, and add the pairs with identical sets."""
    for side in _PAIR:
        group_members = members.select(col("representative").alias(side), "listener_id")
        similar_pairs = (
            null_safe_join(group_members, similar_pairs, [side])
            .withColumn(side, col("listener_id"))
            .drop("listener_id")
        )
    identical_pairs = _find_candidate_pairs(members, "representative").select(
        *_PAIR, "size_a", lit(1.0)
    )
    ordered_ids = (
        least(*_PAIR).alias("listener_a"),
        greatest(*_PAIR).alias("listener_b"),
    )
    return similar_pairs.select(*ordered_ids, "shared_tracks", "similarity").union(
        identical_pairs
    )


def _summarise_sets(tracks: DataFrame) -> DataFrame:
    """Compute each listener's set `size`, MinHash signature (`sample`) and 128-bit `fingerprint` for deduplication."""
    return (
        tracks.groupBy("listener_id", pmod("hash", lit(_BINS)))
        .agg(
            count("*").alias("size"),
            F.min("hash").alias("least"),
            bit_xor("hash").alias("hash"),
            bit_xor("check").alias("check"),
        )
        .groupBy("listener_id")
        .agg(
            F.sum("size").alias("size"),
            collect_list("least").alias("sample"),
            array(bit_xor("hash"), bit_xor("check")).alias("fingerprint"),
        )
    )


def _lsh_band_keys(sample: Column) -> Column:
    """Compute one LSH key per band. Each slot in a band uses the first non-empty bin in its own fixed probe order."""
    rng = np.random.default_rng(0)
    shape = (_BANDS, _BAND_WIDTH)
    probe_orders = (
        rng.random((_BINS, _BANDS * _BAND_WIDTH)).argsort(axis=0).argsort(axis=0)
    )
    multipliers = rng.integers(2**62, size=shape) | 1

    @pandas_udf("array<long>")
    def band_keys(signatures: pd.Series) -> pd.Series:
        hashes = np.concatenate(signatures.to_numpy())
        indices = hashes % len(probe_orders), np.repeat(
            np.arange(len(signatures)), signatures.str.len()
        )
        bins = np.zeros((len(probe_orders), len(signatures)), np.int64)
        is_filled = np.zeros((len(probe_orders), len(signatures)), bool)
        bins[indices], is_filled[indices] = hashes, True
        keys = np.zeros((len(signatures), shape[0]), np.int64)
        for band, band_probes in enumerate(np.split(probe_orders, shape[0], axis=1)):
            rows, slots = np.divmod(np.arange(len(signatures) * shape[1]), shape[1])
            for probe_bins in band_probes:
                found = is_filled[probe_bins[slots], rows]
                terms = (
                    bins[probe_bins[slots[found]], rows[found]]
                    * multipliers[band, slots[found]]
                )
                np.add.at(keys[:, band], rows[found], terms)
                rows, slots = rows[~found], slots[~found]
                if not len(rows):
                    break
        return pd.Series(list(keys))

    return band_keys(sample)


def _find_candidate_pairs(listeners: DataFrame, key: str) -> DataFrame:
    """Self-join listeners on `key` and return the pairs with their set sizes.

    A hot key is usually a large group of near-duplicates whose pairs all belong in the result. To handle the skew
    without capping the group, the key is salted into tiles and each pair of tiles gets its own join key.
    """
    num_tiles = ceil(col("count") / _TILE).alias("tiles")
    tile_counts = (
        listeners.groupBy(key).count().where(col("count") > 1).select(key, num_tiles)
    )
    salted = null_safe_join(listeners, tile_counts, [key]).withColumn(
        "tile", pmod(xxhash64("listener_id"), "tiles")
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return salted.select(
            key,
            col("tile").alias(f"tile_{suffix}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_suffix}"),
            col("listener_id").alias(f"listener_{suffix}"),
            col("size").alias(f"size_{suffix}"),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), [key, "tile_a", "tile_b"]
    )
    return pairs.where(col("listener_a") < col("listener_b")).select(
        *_PAIR, "size_a", "size_b"
    )


def _count_shared_tracks(candidates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each pair's shared track count and Jaccard similarity, using only the candidates' tracks.

    Both listeners' tracks are hash-partitioned into the same power-of-two number of arrays, so each pair
    takes only a few rows.
    """
    log2_parts = ceil(
        log2(greatest("size_a", "size_b", lit(_TRACKS_PER_ARRAY)) / _TRACKS_PER_ARRAY)
    )
    pairs = candidates.withColumn("parts", F.pow(2, log2_parts).cast("long"))
    candidate_listeners = pairs.select(
        explode(array(*_PAIR)).alias("listener_id"), "parts"
    ).distinct()
    track_arrays = (
        null_safe_join(tracks, candidate_listeners, ["listener_id"])
        .groupBy("listener_id", "parts", pmod("hash", "parts"))
        .agg(collect_list("hash"))
    )
    pairs = pairs.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    for side in _PAIR:
        pairs = null_safe_join(
            pairs,
            track_arrays.toDF(side, "parts", "part", f"tracks_of_{side}"),
            [side, "parts", "part"],
        )
    shared_count = F.sum(
        size(array_intersect(*(f"tracks_of_{side}" for side in _PAIR)))
    )
    similarity = shared_count / (F.max(col("size_a") + col("size_b")) - shared_count)
    return pairs.groupBy(*_PAIR).agg(
        shared_count.alias("shared_tracks"), similarity.alias("similarity")
    )

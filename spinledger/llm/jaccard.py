"""Exact Jaccard self-join on word shingles using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

Spark generates candidates in three steps, with no false negatives:

1. Two matching sets share several shingles among their smallest hashes (their *samples*). A set with too many
   sampled shingles that appear in no other sample cannot match anything, which prunes most of a corpus.
2. Each remaining set is indexed by the rarest shingles in its sample, which keeps boilerplate out of the index.
3. Posting lists with the same minimum id are merged under one blocking key (`home`), so each set is shuffled
   about once instead of once per shingle.

`SkippingJoin` then finds the matches within each tile (pair of blocks) of a blocking key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, explode, length, row_number

from spinledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    slice_batches,
    unpack,
)
from spinledger.llm.frames import (
    StepScratch,
    keyed_texts,
    deduplicate_by_id,
    quoted_columns,
)
from spinledger.llm.linking import (
    InvertedIndex,
    connect_items,
    collapse_duplicates,
    link_items,
    expand_duplicates,
)
from spinledger.llm.words import mix64, shingles, split_words
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

# Per-set overhead added to the shingle count when sizing blocks. It also bounds the number of sets per block.
_SET_LOAD = 128


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 400_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster similar documents and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`, evaluated with
    integer arithmetic. `component_id` is the minimum id in the connected component, and `n_links` counts direct
    matches. Shingles are compared by 64-bit hash. Each task holds two blocks of about `block_shingles` shingles at
    a time; the block size never affects the result. If `count_links` is false, `n_links` is omitted and
    near-duplicates already known to be connected are not compared, avoiding quadratic cost on large clusters.

    A text shorter than `shingle_words` yields one shingle. Null, empty or blank texts have no shingles and match
    nothing. Texts are never truncated, and identical texts match. Rows with a null id are dropped, duplicate ids
    resolve to the maximum text, and other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie above 0 and at most at 1"
        )
    rule = _Rule(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = keyed_texts(documents)
    with StepScratch(documents.sparkSession) as scratch:
        profiles = scratch.keep(
            texts.mapInArrow(
                rule.profiles, "id long, n_shingles long, spare long, digest binary"
            )
        )
        items = scratch.keep(collapse_duplicates(profiles))
        candidates = scratch.keep(
            items.join(_find_prunable_ids(texts, profiles, rule), "id", "anti").select(
                "id", "copies"
            )
        )
        candidate_texts = texts.join(candidates.toDF("doc_id", "copies"), "doc_id")
        shingle_sets = scratch.keep(
            candidate_texts.mapInArrow(
                rule.sets,
                "id long, copies long, spare long, sample array<long>, payload binary",
            )
        )
        blocking_keys = scratch.keep(_assign_blocking_keys(shingle_sets, scratch.keep))
        links = (link_items if count_links else connect_items)(
            shingle_sets, blocking_keys, rule.compare, block_shingles, scratch.keep
        )
        labelled = expand_duplicates(profiles, items, links).withColumnRenamed(
            "id", "doc_id"
        )
        return scratch.result(
            labelled.select(
                "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `jaccard_join` component: the document with the minimum id, with all its columns."""
    labelled = jaccard_join(documents, shingle_words, threshold, count_links=False)
    near_duplicate_ids = labelled.filter("doc_id != component_id").select("doc_id")
    return (
        deduplicate_by_id(documents)
        .join(near_duplicate_ids, "doc_id", "anti")
        .select(*quoted_columns(documents))
    )


def _find_prunable_ids(
    texts: DataFrame, profiles: DataFrame, rule: "_Rule"
) -> DataFrame:
    """Return the ids of sets whose sample has too many unshared shingles to match any other set."""
    samples = texts.mapInArrow(rule.samples, "shingle long, id long")
    unshared = (
        samples.groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("sets"))
        .filter("sets = 1")
    )
    return (
        unshared.groupBy("id")
        .count()
        .join(profiles, "id")
        .filter("count > spare")
        .select("id")
    )


def _assign_blocking_keys(
    shingle_sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return `id`, `home` and `load` rows such that any two matching sets share a blocking key (`home`)."""
    load = (length("payload") / 8 + _SET_LOAD).cast("long").alias("load")
    postings = shingle_sets.select(
        "id", "spare", load, explode("sample").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(asc_nulls_first("count"), "shingle")
    )
    prefix_postings = materialize(
        null_safe_join(postings, shared_shingles, ["shingle"], "left")
        .withColumn("rarity", frequency_rank)
        .filter("rarity <= spare + 1 AND count IS NOT NULL")
        .select("id", "load", "shingle")
    )
    min_ids = prefix_postings.groupBy("shingle").agg(F.min("id").alias("head"))
    initial_keys = materialize(
        null_safe_join(prefix_postings, min_ids, ["shingle"])
        .select("id", "load", "head")
        .distinct()
    )
    # Remap each posting list's minimum id (`head`) to its own smallest key, merging the lists of a duplicate cluster.
    key_mapping = (
        initial_keys.groupBy("id")
        .agg(F.min("head").alias("home"))
        .withColumnRenamed("id", "head")
    )
    return (
        null_safe_join(initial_keys, key_mapping, ["head"])
        .select("id", "home", "load")
        .distinct()
    )


def _ceil(ratio: Fraction, sizes):
    return -(-ratio.numerator * sizes // ratio.denominator)


def _sample_margin(sizes: np.ndarray) -> np.ndarray:
    """Return how many shingles to sample beyond those a match may lack, chosen to exceed chance overlap."""
    return 12 + sizes // 14


@dataclass(frozen=True)
class _Rule:
    """Jaccard match criteria and the Arrow batch transforms that depend on them."""

    shingle_words: int
    threshold: Fraction

    def sample_sizes(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            sizes, sizes - _ceil(self.threshold, sizes) + _sample_margin(sizes)
        )

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's sampled shingles that can be missing from a matching set's sample.

        Both samples contain the first common shingles in hash order, each at least as many as its margin.
        """
        min_overlap = _ceil(self.threshold, sizes)
        return self.sample_sizes(sizes) - np.minimum(
            min_overlap, _sample_margin(min_overlap)
        )

    def profiles(self, batches: Batches) -> Batches:
        for batch, hashes, offsets in self._sorted_sets(batches):
            sizes = np.diff(offsets)
            checksums = [
                np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
                for values in (hashes, mix64(hashes))
            ]
            digests = [
                digest.tobytes() if size else None
                for digest, size in zip(np.column_stack(checksums), sizes)
            ]
            columns = {
                "n_shingles": sizes,
                "spare": self.spare(sizes),
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch({"id": batch["doc_id"], **columns})

    def samples(self, batches: Batches) -> Batches:
        for batch, hashes, offsets in self._sorted_sets(batches):
            sampled, counts = self._sample(hashes, offsets)
            yield pa.record_batch(
                {
                    "shingle": sampled,
                    "id": np.repeat(batch["doc_id"].to_numpy(), counts),
                }
            )

    def sets(self, batches: Batches) -> Batches:
        for batch, hashes, offsets in self._sorted_sets(batches):
            sampled, counts = self._sample(hashes, offsets)
            sample = pa.ListArray.from_arrays(lengths_to_offsets(counts), sampled)
            columns = {
                "spare": self.spare(np.diff(offsets)),
                "sample": sample,
                "payload": pack(hashes, offsets),
            }
            yield pa.record_batch(
                {"id": batch["doc_id"], "copies": batch["copies"], **columns}
            )

    def compare(
        self, payloads: pa.Array, n_probes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        return SkippingJoin(*unpack(payloads, np.uint64), self.threshold).answers(
            n_probes
        )

    def _sample(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.sample_sizes(np.diff(offsets))
        return hashes[concat_ranges(offsets[:-1], counts)].view(np.int64), counts

    def _sorted_sets(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in slice_batches(batches):
            hashes, offsets = shingles(split_words(batch["text"]), self.shingle_words)
            for start, stop in pairwise(offsets.tolist()):
                hashes[start:stop].sort()
            is_first = run_starts(hashes)
            is_first[offsets[offsets < len(hashes)]] = True
            yield batch, hashes[is_first], lengths_to_offsets(is_first)[offsets]


class SkippingJoin:
    """Similarity self-join over the non-empty sets in one tile, with two levels of skipping.

    Index-level: each token's posting list is split into blocks by set size, and each block is sorted by token
    position. A block scan stops at the first entry whose position is too late to reach the required overlap.
    Answer-level: a set that is close to an already probed set (the anchor) skips the index probe. Its overlaps are
    derived from the anchor's by adjusting for the few tokens in which the two differ.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self._overlap_share = threshold / (1 + threshold)
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        # Rank tokens by ascending frequency and sort each set by rank.
        _, tokens, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        ranks = np.empty_like(frequencies)
        ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(ranks))
        self._tokens = (
            np.sort(parent_indices(offsets) << 32 | ranks[tokens]) & 0xFFFFFFFF
        )
        self._marks = np.zeros(len(ranks), bool)
        self._postings = None

        self._prefixes = self._sizes - _ceil(threshold, self._sizes) + 1
        self._stride = int(self._sizes.max()) + 1
        prefix_indices = concat_ranges(offsets[:-1], self._prefixes)
        set_indices = parent_indices(lengths_to_offsets(self._prefixes))
        self._blocks, block_indices = np.unique(
            self._tokens[prefix_indices] * self._stride + self._sizes[set_indices],
            return_inverse=True,
        )
        sort_keys = block_indices * self._stride + prefix_indices - offsets[set_indices]
        order = np.argsort(sort_keys)
        self._places = sort_keys[order]
        self._entries = set_indices[order]
        self._block_starts = lengths_to_offsets(np.bincount(block_indices))

    def answers(self, n_probes: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, matching set indices) for each of the first `n_probes` sets, including self-matches."""
        is_pending = np.arange(len(self._sizes)) < n_probes
        for anchor in np.argsort(self._sizes[:n_probes], kind="stable"):
            if not is_pending[anchor]:
                continue
            is_pending[anchor] = False
            candidates = self._candidates(anchor)
            overlaps = np.full(len(self._sizes), -1)
            overlaps[candidates] = self._verify(anchor, candidates)
            yield anchor, self._similar(anchor, candidates, overlaps[candidates])
            hamming_distances = (
                self._sizes[anchor] + self._sizes[candidates] - 2 * overlaps[candidates]
            )
            for neighbour in candidates[
                is_pending[candidates]
                & (2 * hamming_distances <= self._sizes[candidates])
            ]:
                is_pending[neighbour] = False
                yield neighbour, self._derive(neighbour, anchor, overlaps)

    def _candidates(self, probe: int) -> np.ndarray:
        """Return the sets that pass the length, prefix and positional filters for `probe`."""
        probe_size = self._sizes[probe]
        token_keys = self._members(probe)[: self._prefixes[probe]] * self._stride
        max_size = min(
            probe_size * self._threshold.denominator // self._threshold.numerator,
            self._stride - 1,
        )
        first_blocks = self._blocks.searchsorted(
            token_keys + _ceil(self._threshold, probe_size)
        )
        counts = (
            self._blocks.searchsorted(token_keys + max_size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, counts)
        positions = np.repeat(np.arange(len(token_keys)), counts)
        sizes = self._blocks[blocks] % self._stride
        min_overlap = _ceil(self._overlap_share, probe_size + sizes)
        can_match = probe_size - positions >= min_overlap
        starts = self._block_starts[blocks[can_match]]
        stops = self._places.searchsorted(
            (blocks * self._stride + sizes - min_overlap)[can_match], "right"
        )
        return np.flatnonzero(
            np.bincount(self._entries[concat_ranges(starts, stops - starts)])
        )

    def _derive(self, neighbour: int, anchor: int, overlaps: np.ndarray) -> np.ndarray:
        """Derive the matches of `neighbour` from the anchor's `overlaps`, where -1 means not yet computed.

        The neighbour is at least as large as the anchor, so only a set whose overlap increases can be a new match.
        """
        self._postings = self._postings or InvertedIndex(self._tokens, self._offsets)
        tokens = self._members(neighbour)
        anchor_tokens = self._members(anchor)
        added = tokens[~self._holds(anchor, tokens)]
        removed = anchor_tokens[~self._holds(neighbour, anchor_tokens)]
        deltas = self._postings.hits(added) - self._postings.hits(removed)
        if len(unverified := np.flatnonzero((deltas > 0) & (overlaps < 0))):
            overlaps[unverified] = self._verify(anchor, unverified)
        verified = np.flatnonzero(overlaps >= 0)
        return self._similar(neighbour, verified, overlaps[verified] + deltas[verified])

    def _verify(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        is_shared = self._holds(
            probe, self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def _similar(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps
            >= _ceil(self._overlap_share, self._sizes[probe] + self._sizes[candidates])
        ]

    def _holds(self, set_index: int, tokens: np.ndarray) -> np.ndarray:
        members = self._members(set_index)
        self._marks[members] = True
        is_member = self._marks[tokens]
        self._marks[members] = False
        return is_member

    def _members(self, set_index: int) -> np.ndarray:
        return self._tokens[self._offsets[set_index] : self._offsets[set_index + 1]]

"""Find near-duplicate passages that match an earlier variant, but not the first occurrences of their MinHash values.

A *piece* is a run of passages that fall in the same windows under `min_collisions` hash functions, and its `key`
is a hash of those MinHash values. Identical pieces are deduplicated into one *variant*. A variant with words that
may still be removed is a *probe*. Each probe is compared with the earlier variants that share its key, in tiles of
bounded size, until no remaining candidate could remove another word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spinledger.llm.batches import (
    Batches,
    flatten,
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    run_starts,
    slice_batches,
    unpack,
)
from spinledger.llm.stretches import (
    WORD,
    PassageDedupConfig,
    covered_intervals,
    similar_spans,
)
from spinledger.llm.words import GOLDEN, mix64, sliding_hashes, split_words
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

_PIECES_SCHEMA = (
    "doc_id long, key long, first int, centre int, length int, uncut binary"
)
_MATCH_COLUMNS = ("variant", "doc_id", "start", "end", "source_id")
_MATCHES_SCHEMA = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
# Prefilter candidates in batches, so that an early match can skip the remaining batches.
_SCREEN_BATCH_SIZE = 256


def match_variants(
    texts: DataFrame,
    windows: DataFrame,
    removed_spans: DataFrame,
    exact_spans: DataFrame,
    repeats: PassageDedupConfig,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return spans [`start_word`, `end_word`) of `doc_id` that match a `source_id` and extend beyond `removed_spans`.

    In `exact_spans`, every passage is an exact duplicate of an earlier one, which can replace it as a source.
    """

    def collect_spans(spans: DataFrame, name: str) -> DataFrame:
        return spans.groupBy("doc_id").agg(
            collect_list(struct("start_word", "end_word")).alias(name)
        )

    annotated = windows.join(
        collect_spans(removed_spans, "cuts"), "doc_id", "left"
    ).join(collect_spans(exact_spans, "copies"), "doc_id", "left")
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in ("cuts", "copies")}
    )
    pieces = materialize(
        annotated.mapInArrow(partial(_list_pieces, repeats), _PIECES_SCHEMA)
    )
    last_probe_id = F.max(when(col("uncut").isNotNull(), col("doc_id")))
    key_bounds = pieces.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), last_probe_id.alias("last_id")
    )
    candidates_by_doc = (
        null_safe_join(pieces, key_bounds.filter("first_id < last_id"), ["key"])
        .filter("doc_id <= last_id")
        .groupBy("doc_id")
        .agg(
            collect_list(struct("key", "first", "centre", "length", "uncut")).alias(
                "pieces"
            )
        )
    )
    hashed_pieces = texts.join(candidates_by_doc, "doc_id").mapInArrow(
        _add_words, f"{_PIECES_SCHEMA}, words binary"
    )
    hashed_pieces = hashed_pieces.withColumn(
        "content", xxhash64("key", "centre", "words")
    )
    hashed_pieces = materialize(
        hashed_pieces.withColumn("variant", xxhash64("content", "uncut"))
    )
    probes = hashed_pieces.filter("uncut IS NOT NULL").select(
        "content", "variant", "doc_id", "first", "length"
    )

    content_bounds = hashed_pieces.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    exact_matches = null_safe_join(
        probes, content_bounds.filter("source_id < last_id"), ["content"]
    ).filter("source_id < doc_id")
    tile_matches = materialize(
        _assign_tiles(hashed_pieces, block_size, materialize).mapInArrow(
            partial(_match_tiles, repeats), _MATCHES_SCHEMA
        )
    )
    near_matches = null_safe_join(probes, tile_matches, ["variant", "doc_id"])
    return near_matches.selectExpr(
        "doc_id", "first + start AS start_word", "first + end AS end_word", "source_id"
    ).union(exact_matches.selectExpr("doc_id", "first", "first + length", "source_id"))


def _list_pieces(repeats: PassageDedupConfig, batches: Batches) -> Batches:
    """Yield pieces of `length` words with a MinHash at `centre`. For probes, `uncut` flags words not yet removed."""
    for batch in batches:
        window_offsets = flatten(batch["windows"])[1][:-1]
        starts = np.flatnonzero(run_starts(window_offsets >> 15))
        for start, count in zip(starts, np.diff(starts, append=len(batch))):
            yield from _build_pieces(batch.slice(start, count), repeats)


def _build_pieces(
    batch: pa.RecordBatch, repeats: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Split documents into pieces at window boundaries, giving each document a disjoint range of global positions."""

    def to_global_positions(column: str, *fields: str) -> list[np.ndarray]:
        values, offsets = flatten(batch[column])
        return [
            parent_indices(offsets) << 32 | values.field(name).to_numpy()
            for name in fields
        ]

    doc_ids = batch["doc_id"].to_numpy()
    windows = flatten(batch["windows"])[0]
    window_starts, window_ends, centres = to_global_positions(
        "windows", "first", "stop", "centre"
    )
    hash_indices, source_ids, shifts = (
        windows.field(name).to_numpy() for name in ("function", "source_id", "shift")
    )
    # Identify each MinHash by the document and position of its first occurrence.
    minhash_ids = mix64(source_ids.view(np.uint64) + GOLDEN) + (
        (centres & 0xFFFFFFFF) + shifts
    ).view(np.uint64)
    removed_spans = covered_intervals(
        *to_global_positions("cuts", "start_word", "end_word"), 1
    )
    exact_starts, exact_ends = to_global_positions("copies", "start_word", "end_word")
    exact_spans = covered_intervals(exact_starts, exact_ends - repeats.min_words + 1, 1)
    points, point_indices = np.unique(
        np.concatenate([window_starts, window_ends]), return_inverse=True
    )
    start_indices, end_indices = point_indices.reshape(2, -1)
    covering_windows = np.full((repeats.hashes, len(points)), -1)
    window_ids = parent_indices(lengths_to_offsets(end_indices - start_indices))
    covering_windows[
        hash_indices[window_ids],
        concat_ranges(start_indices, end_indices - start_indices),
    ] = window_ids

    for hash_subset in map(
        list, combinations(range(repeats.hashes), repeats.min_collisions)
    ):
        boundaries = np.flatnonzero(run_starts(*covering_windows[hash_subset]))
        piece_windows = covering_windows[hash_subset][:, boundaries[:-1]]
        starts = points[boundaries[:-1]]
        ends = points[boundaries[1:]]
        has_earlier_sources = (source_ids[piece_windows] < doc_ids[starts >> 32]).all(
            axis=0
        )
        is_probe = has_earlier_sources & ~_within(
            starts, ends + repeats.min_words - 1, *removed_spans
        )
        is_needed = (piece_windows >= 0).all(axis=0) & (
            is_probe | ~_within(starts, ends, *exact_spans)
        )
        piece_windows = piece_windows[:, is_needed]
        starts = starts[is_needed]
        ends = ends[is_needed]
        is_probe = is_probe[is_needed]
        keys = np.zeros(len(starts), np.uint64)
        lengths = ends - starts + repeats.min_words - 1
        for hash_index, window_ids in zip(hash_subset, piece_windows):
            keys = mix64(mix64(keys + minhash_ids[window_ids]) + hash_index)
        word_positions = concat_ranges(starts, lengths * is_probe)
        retained_masks = pack(
            ~_within(word_positions, word_positions + 1, *removed_spans),
            lengths_to_offsets(lengths * is_probe),
        )
        position_columns = {
            "first": starts & 0xFFFFFFFF,
            "centre": centres[piece_windows[0]] - starts,
            "length": lengths,
        }
        yield pa.record_batch(
            {
                "doc_id": doc_ids[starts >> 32],
                "key": keys.view(np.int64),
                **{
                    name: values.astype(np.int32)
                    for name, values in position_columns.items()
                },
                "uncut": retained_masks.take(
                    pa.array(np.arange(len(retained_masks)), mask=~is_probe)
                ),
            }
        )


def _within(
    starts: np.ndarray,
    ends: np.ndarray,
    outer_starts: np.ndarray,
    outer_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each interval is contained in an outer interval. Outer intervals must be sorted and disjoint."""
    return ends <= np.append(-1, outer_ends)[outer_starts.searchsorted(starts, "right")]


def _add_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words, (pieces, offsets) = split_words(batch["text"]), flatten(batch["pieces"])
        doc_indices = parent_indices(offsets)
        lengths = pieces.field("length").to_numpy()
        word_hashes = words.hashes.astype(WORD)[
            concat_ranges(
                words.offsets[doc_indices] + pieces.field("first").to_numpy(), lengths
            )
        ]
        columns = {
            name: pieces.field(name)
            for name in ("key", "first", "centre", "length", "uncut")
        }
        columns["words"] = pack(word_hashes, lengths_to_offsets(lengths))
        yield pa.record_batch({"doc_id": batch["doc_id"].take(doc_indices), **columns})


def _assign_tiles(
    hashed_pieces: DataFrame, block_size: int, materialize: Materializer
) -> DataFrame:
    """Replicate each key's variants into one `tile` per (source block, probe block) pair, sorted by `doc_id`."""

    def block_indices(count_column: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_column) - 1)

    variants = hashed_pieces.groupBy("variant", "key", "centre", "words", "uncut").agg(
        F.min("doc_id").alias("doc_id")
    )
    block_counts = (
        hashed_pieces.select(
            "key", "variant", col("uncut").isNotNull().alias("is_open")
        )
        .distinct()
        .groupBy("key")
        .agg(
            ceil(F.count("*") / block_size).alias("blocks"),
            ceil(count_if("is_open") / block_size).alias("open_blocks"),
        )
    )
    assigned = null_safe_join(
        variants, materialize(block_counts.filter("blocks > 1")), ["key"], "left"
    ).fillna(1, ["blocks", "open_blocks"])
    assigned = assigned.withColumns(
        {
            "block": pmod("variant", "blocks"),
            "open_block": pmod("variant", "open_blocks"),
        }
    )
    source_pairs = transform(
        block_indices("open_blocks"), lambda probe_block: array("block", probe_block)
    )
    probe_pairs = transform(
        block_indices("blocks"), lambda source_block: array(source_block, "open_block")
    )
    block_pairs = when(col("uncut").isNull(), source_pairs).otherwise(
        array_union(source_pairs, probe_pairs)
    )
    return (
        assigned.withColumn("pair", explode(block_pairs))
        .withColumn("uncut", when(col("pair")[1] == col("open_block"), col("uncut")))
        .withColumns(
            {"tile": xxhash64("key", "pair"), "offered": col("pair")[0] == col("block")}
        )
        .select("tile", "doc_id", "variant", "centre", "words", "uncut", "offered")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id", "variant")
    )


def _match_tiles(repeats: PassageDedupConfig, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        matches = np.array(list(_find_matches(batch, repeats)), np.int64).reshape(
            -1, len(_MATCH_COLUMNS)
        )
        yield pa.record_batch(dict(zip(_MATCH_COLUMNS, matches.T)))


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Align batches to tile boundaries. Most tiles have only two or three rows, so many are prefiltered at once."""
    remainder = []
    for batch in slice_batches(batches, "words"):
        batch = pa.concat_batches([*remainder, batch])
        last_tile_start = np.flatnonzero(run_starts(batch["tile"].to_numpy()))[-1]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
        remainder = [batch.slice(last_tile_start)]
    yield from remainder


def _find_matches(
    batch: pa.RecordBatch, repeats: PassageDedupConfig
) -> Iterator[tuple[int, ...]]:
    """Prefilter each probe against all earlier shingles in its tile, then against each earlier variant, then verify."""
    variants, doc_ids, centres = (
        batch[name].to_numpy() for name in ("variant", "doc_id", "centre")
    )
    (words, offsets), (retained_masks, mask_offsets) = unpack(
        batch["words"], WORD
    ), unpack(batch["uncut"])
    is_tile_start = run_starts(batch["tile"].to_numpy())
    lengths = np.diff(offsets)
    tiles = is_tile_start.cumsum() - 1
    tile_starts = np.flatnonzero(is_tile_start)
    passage_counts = lengths - repeats.min_words + 1
    source_rows = np.flatnonzero(batch["offered"].to_numpy(zero_copy_only=False))
    shingle_ids, is_seen_earlier, is_first_occurrence = _number_shingles(
        words, offsets, tiles, doc_ids, repeats
    )
    min_distinct = np.maximum(is_first_occurrence.sum(axis=1) - passage_counts + 1, 1)
    positions = np.arange(repeats.width)
    sentinel = shingle_ids.shape[1]
    tile_min_distinct = np.minimum.reduceat(min_distinct, tile_starts)[tiles]
    lower_bounds, upper_bounds = _candidate_span_bounds(
        is_seen_earlier,
        is_first_occurrence,
        positions < passage_counts[:, None],
        tile_min_distinct,
        repeats,
    )
    probe_rows = np.flatnonzero(np.diff(mask_offsets))
    retained_cumsum = lengths_to_offsets(retained_masks)
    probe_offsets = mask_offsets[probe_rows]
    column_by_shingle = np.full(shingle_ids.max() + 1, sentinel, np.int32)

    for row in probe_rows[
        retained_cumsum[probe_offsets + upper_bounds[probe_rows]]
        > retained_cumsum[probe_offsets + lower_bounds[probe_rows]]
    ]:
        probe_shingles = shingle_ids[row]
        retained_mask = retained_masks[mask_offsets[row] : mask_offsets[row + 1]].copy()
        earlier_rows = source_rows[
            slice(*source_rows.searchsorted([tile_starts[tiles[row]], row]))
        ]
        earlier_rows = earlier_rows[doc_ids[earlier_rows] < doc_ids[row]]
        column_by_shingle[probe_shingles], column_by_shingle[0] = (
            np.arange(sentinel),
            sentinel,
        )
        while (
            len(earlier_rows)
            and retained_mask[lower_bounds[row] : upper_bounds[row]].any()
        ):
            candidates = earlier_rows[:_SCREEN_BATCH_SIZE]
            earlier_rows = earlier_rows[_SCREEN_BATCH_SIZE:]
            has_shingle = np.zeros((len(candidates), sentinel + 1), bool)
            has_shingle[
                np.arange(len(candidates))[:, None],
                column_by_shingle[shingle_ids[candidates]],
            ] = True
            has_shingle[:, sentinel] = False
            shifts = centres[candidates] - centres[row]
            is_aligned = (positions >= -shifts[:, None]) & (
                positions < (passage_counts[candidates] - shifts)[:, None]
            )
            is_aligned &= positions < passage_counts[row]
            starts, ends = _candidate_span_bounds(
                has_shingle[:, column_by_shingle[probe_shingles]],
                is_first_occurrence[row],
                is_aligned,
                min_distinct[candidates],
                repeats,
            )
            while len(
                to_verify := np.flatnonzero(
                    (prefix_sums := lengths_to_offsets(retained_mask))[ends]
                    > prefix_sums[starts]
                )
            ):
                candidate, shift, ends[to_verify[0]] = (
                    candidates[to_verify[0]],
                    shifts[to_verify[0]],
                    0,
                )
                overlap = np.arange(
                    max(0, -shift), min(lengths[row], lengths[candidate] - shift)
                )
                spans = similar_spans(
                    words[offsets[row] + overlap],
                    words[offsets[candidate] + shift + overlap],
                    repeats,
                )
                for start, end in np.array(spans, np.int64) + overlap[0]:
                    retained_mask[start:end] = 0
                    yield variants[row], doc_ids[row], start, end, doc_ids[candidate]
        column_by_shingle[probe_shingles] = sentinel


def _number_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    tiles: np.ndarray,
    doc_ids: np.ndarray,
    repeats: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign integer ids to the shingles in each tile.

    Return three matrices with one zero-padded row per variant: the shingle ids, whether each shingle occurs in an
    earlier document in the tile, and whether it is the first occurrence within the variant.
    """
    counts = np.diff(offsets) - repeats.shingle_words + 1
    row = parent_indices(lengths_to_offsets(counts))
    column = concat_ranges(np.zeros_like(counts), counts)
    hashes = sliding_hashes(words, repeats.shingle_words)[
        offsets[row] + column
    ] + tiles[row].view(np.uint64)
    order = np.argsort(hashes)
    is_new_hash = run_starts(hashes[order])
    flat_ids = np.empty(len(order), np.int32)
    flat_ids[order] = is_new_hash.cumsum()
    first_doc_ids = np.minimum.reduceat(
        doc_ids[row[order]], np.flatnonzero(is_new_hash)
    )
    shingle_ids = np.zeros((len(counts), 2 * repeats.width - 1), np.int32)
    is_seen_earlier, is_first_occurrence = np.zeros((2, *shingle_ids.shape), bool)
    shingle_ids[row, column], is_seen_earlier[row, column] = (
        flat_ids,
        first_doc_ids[flat_ids - 1] < doc_ids[row],
    )
    sorted_keys = np.sort(
        shingle_ids.astype(np.int64) << 32 | np.arange(shingle_ids.shape[1])
    )
    np.put_along_axis(
        is_first_occurrence,
        sorted_keys & 0xFFFFFFFF,
        np.diff(sorted_keys >> 32, prepend=0) > 0,
        axis=1,
    )
    return shingle_ids, is_seen_earlier, is_first_occurrence


def _candidate_span_bounds(
    is_shared: np.ndarray,
    is_first_occurrence: np.ndarray,
    is_start: np.ndarray,
    min_distinct: np.ndarray,
    repeats: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of shingles, return a possibly empty word span containing every match `similar_spans` can find.

    This uses an upper bound on Jaccard similarity: intersections are never underestimated and unions are never
    overestimated. `min_distinct` is a lower bound on the number of distinct shingles in a source passage.
    """

    def sliding_sums(mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros((len(mask), mask.shape[1] + 1), np.int32)
        mask.cumsum(axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
        return prefix_sums[:, repeats.width :] - prefix_sums[:, : -repeats.width]

    def nonzero_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return mask.argmax(axis=1), mask.shape[1] - mask[:, ::-1].argmax(axis=1)

    intersection_sizes = sliding_sums(is_shared)
    union_sizes = np.maximum(intersection_sizes, min_distinct[:, None]) + sliding_sums(
        is_first_occurrence & ~is_shared
    )
    is_similar = is_start & (intersection_sizes / union_sizes >= repeats.similarity)
    positions = np.arange(is_shared.shape[1])
    similar_starts, similar_ends = nonzero_bounds(is_similar)
    starts, ends = nonzero_bounds(
        is_shared
        & (positions >= similar_starts[:, None])
        & (positions < similar_ends[:, None] + repeats.width - 1)
    )
    is_candidate = is_similar.any(axis=1) & (ends - starts >= repeats.width)
    return starts, np.where(is_candidate, ends + repeats.shingle_words - 1, starts)

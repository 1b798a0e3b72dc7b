"""Shared similarity join steps: exact deduplication, blocked comparison and connected components.

A join first collapses rows with identical content into one *item*. It then assigns each item a few blocking keys
(`home`), such that every candidate pair shares one. The items under a key are split into blocks of bounded size,
and each task compares one pair of blocks (a *tile*) at a time. Tiles emit link counts and a spanning forest, never
the matching pairs themselves.

Counting links requires comparing all blocks under a key. If only components are needed, items already known to be
connected can be skipped, so a large cluster of near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spinledger.llm.batches import (
    Batches,
    flatten,
    group_batches,
    parent_indices,
    concat_ranges,
)
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer

# Takes a tile's payloads and the row count of its first block, and yields (row index, matching row indices) for
# rows in that block. If the tile has two different blocks, only cross-block matches are required.
Compare = Callable[[pa.Array, int], Iterator[tuple[int, np.ndarray]]]

_TILE = ("home", "first_block", "second_block")


def collapse_duplicates(digests: DataFrame) -> DataFrame:
    """Return the minimum `id` and the row count (`copies`) for each non-null `digest`."""
    non_null = digests.filter(col("digest").isNotNull())
    return non_null.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def expand_duplicates(
    digests: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to every row of `digests`. Exact duplicates count as linked to each other."""
    linked_items = items.join(links, "id", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    per_digest = linked_items.select(
        "digest",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    return null_safe_join(digests, per_digest, ["digest"], "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )


def link_items(
    items: DataFrame,
    homes: DataFrame,
    compare: Compare,
    block_load: int,
    keep: Materializer,
) -> DataFrame:
    """Return `id`, `n_links` and `component_id` for each item that matches another item.

    `items` has `id`, `copies` and `payload`. `homes` has distinct rows of `id`, the blocking key `home` and the
    item's `load`. Each link is weighted by the other item's `copies` and counted only under the smallest shared key.
    """
    return _resolve_components(
        keep(
            _build_link_forest(
                items, homes.withColumn("is_open", lit(True)), compare, block_load
            )
        ),
        keep,
    )


def connect_items(
    items: DataFrame,
    homes: DataFrame,
    compare: Compare,
    block_load: int,
    keep: Materializer,
) -> DataFrame:
    """Return the same components as `link_items`, with `n_links` counting only the links found along the way.

    The first pass compares every item with a sample of about one block per blocking key, which fully covers most
    keys. For skewed keys, a second pass compares only the items outside the largest component with the rest.
    """
    block_counts = homes.groupBy("home").agg(
        ceil(F.sum("load") / block_load).alias("shares")
    )
    is_sampled = pmod(xxhash64("id"), "shares") == 0
    homes = keep(
        null_safe_join(homes, block_counts, ["home"]).withColumn("is_open", is_sampled)
    )
    forest = keep(_build_link_forest(items, homes, compare, block_load))
    linked = _resolve_components(forest, keep)
    remaining = homes.filter("NOT is_open")
    if remaining.isEmpty():
        return linked
    remaining = keep(
        remaining.join(linked, "id", "left").withColumn(
            "component_id", coalesce("component_id", "id")
        )
    )
    sizes = remaining.groupBy("home", "component_id").count()
    largest = sizes.groupBy("home").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest")
    )
    remaining = null_safe_join(remaining, largest, ["home"]).withColumn(
        "is_open", col("component_id") != col("largest")
    )
    return _resolve_components(
        forest.union(keep(_build_link_forest(items, remaining, compare, block_load))),
        keep,
    )


def _build_link_forest(
    items: DataFrame, homes: DataFrame, compare: Compare, block_load: int
) -> DataFrame:
    """Return the spanning forests of all tiles as `id`, `n_links` and `root` rows.

    Two items that share a blocking key are compared if at least one has `is_open` set for that key. Those items
    are assigned to the key's first blocks, which are paired with every block.
    """

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("load"))) / block_load), count_if(condition)
        )

    is_open = col("is_open")
    n_open = col("n_open")
    n_closed = col("n_closed")
    item_hash = xxhash64("id", "home")
    group_sizes = homes.groupBy("home").agg(
        count("*").alias("items"),
        count_blocks(is_open).alias("n_open"),
        count_blocks(~is_open).alias("n_closed"),
    )
    block_assignment = struct(
        "home",
        when(is_open, pmod(item_hash, n_open))
        .otherwise(n_open + pmod(item_hash, n_closed))
        .alias("block"),
        when(is_open, n_open + n_closed).otherwise(n_open).alias("blocks_met"),
    )
    candidates = null_safe_join(
        homes, group_sizes.filter("items > 1 AND n_open > 0"), ["home"]
    )
    tiles = (
        items.join(
            candidates.groupBy("id").agg(
                collect_list(block_assignment).alias("places")
            ),
            "id",
        )
        .select(
            "id",
            "copies",
            "payload",
            col("places.home").alias("homes"),
            inline("places"),
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks_met") - 1)))
        .withColumns(
            {
                "first_block": least("block", "other"),
                "second_block": greatest("block", "other"),
            }
        )
        .drop("blocks_met", "other")
    )

    def link_tiles(batches: Batches) -> Batches:
        return filter(
            len, (_link_tile(tile, compare) for tile in group_batches(batches, _TILE))
        )

    sorted_tiles = tiles.repartition(*_TILE).sortWithinPartitions(*_TILE, "block", "id")
    return sorted_tiles.mapInArrow(link_tiles, "id long, n_links long, root long")


def _resolve_components(forest: DataFrame, keep: Materializer) -> DataFrame:
    """Merge per-tile trees into connected components.

    Most trees are already complete components, so the iterative algorithm runs only on roots that share an item.
    """
    linked = keep(
        forest.groupBy("id").agg(
            F.sum("n_links").alias("n_links"), F.min("root").alias("node")
        )
    )
    root_edges = forest.join(linked, "id").select(
        col("root").alias("source"), col("node").alias("target")
    )
    labels = connected_components(
        root_edges.filter("source != target").distinct(), keep
    )
    component_ids = null_safe_join(
        labels, labels.groupBy("label").agg(F.min("node").alias("smallest")), ["label"]
    )
    return null_safe_join(linked, component_ids, ["node"], "left").select(
        "id", "n_links", coalesce("smallest", "node").alias("component_id")
    )


class InvertedIndex:
    """An inverted index over ragged rows of values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        order = np.argsort(values)
        self._values = values[order]
        self._rows = parent_indices(offsets)[order]
        self._count = len(offsets) - 1

    def hits(self, values: np.ndarray) -> np.ndarray:
        """Count how many of `values` each row contains."""
        starts = self._values.searchsorted(values)
        lengths = self._values.searchsorted(values, "right") - starts
        return np.bincount(
            self._rows[concat_ranges(starts, lengths)], minlength=self._count
        )


def _link_tile(tile: pa.RecordBatch, compare: Compare) -> pa.RecordBatch:
    """For each matched item, return the link count attributed to this tile and its local component's minimum id."""
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    tile_key, first_block, second_block = (tile[name][0].as_py() for name in _TILE)
    blocking_keys, key_offsets = flatten(tile["homes"])
    blocking_keys = blocking_keys.to_numpy()
    key_index = InvertedIndex(blocking_keys, key_offsets)
    n_probes = np.count_nonzero(blocks == first_block)
    n_links = np.zeros_like(ids)
    roots = ids.copy()
    is_linked = np.zeros(len(ids), bool)
    for row, matches in compare(tile["payload"], n_probes):
        matches = matches[
            matches > (row if first_block == second_block else n_probes - 1)
        ]
        if not len(matches):
            continue
        is_linked[row] = is_linked[matches] = True
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        row_keys = blocking_keys[key_offsets[row] : key_offsets[row + 1]]
        if len(smaller_keys := row_keys[row_keys < tile_key]):
            matches = matches[key_index.hits(smaller_keys)[matches] == 0]
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
    return pa.record_batch(
        {"id": ids[is_linked], "n_links": n_links[is_linked], "root": roots[is_linked]}
    )

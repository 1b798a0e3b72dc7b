"""Semantic deduplication: find near-duplicate vectors within spherical k-means cells (Abbas et al., 2023)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    forall,
    lit,
    mode,
    pmod,
    size,
    when,
    xxhash64,
)

from spinledger.llm.batches import Batches, CachedBroadcast, flatten, parent_indices
from spinledger.llm.frames import StepScratch, deduplicate_by_id
from spinledger.llm.linking import collapse_duplicates, link_items, expand_duplicates
from spinledger.sources.scratch import Materializer

# Maximum element counts for the broadcast centroids and for a task's dot product matrix.
_MAX_CENTROID_VALUES = 1 << 24
_MAX_PRODUCTS = 1 << 21
# Fixed-point scale for centroid sums, so that they don't depend on task order.
_PRECISION = 1 << 24


def deduplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    cells: int | None = None,
    probes: int | None = None,
    samples_per_cell: int = 64,
    iterations: int = 4,
    block_size: int = 2048,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for input rows of `vec_id` and `embedding`.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at least
    `threshold`. The smallest id in each connected component is kept. Each vector is assigned to its `probes`
    nearest cells. `cells` defaults to the square root of the distinct vector count, and `probes` to
    ceil(log2(cells) / 2) + 1. Centroids are fitted on about `samples_per_cell` vectors per cell. Each cell is
    compared exhaustively regardless of size, in blocks of about `block_size`. A pair is missed only if it shares
    no cell, so `cells=1` is an exact search.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Otherwise,
    identical vectors are always linked, and vectors of different dimensions never are. Rows with a null id are
    dropped, duplicate ids resolve to the maximum vector, other columns are ignored, and empty input returns an
    empty result.
    """
    embeddings = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("payload")
    )
    embeddings = deduplicate_by_id(embeddings, "id", "payload")
    is_finite = forall("payload", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("payload", lambda value: value != 0)
    digest = when(is_valid, array(xxhash64("payload"), xxhash64(lit(1), "payload")))
    with StepScratch(vectors.sparkSession) as scratch:
        digests = scratch.keep(embeddings.select("id", digest.alias("digest")))
        distinct_vectors = scratch.keep(
            collapse_duplicates(digests).join(embeddings, "id")
        )
        num_vectors, dim = distinct_vectors.agg(
            count("*"), mode(size("payload"), deterministic=True)
        ).first()
        dim = dim or 1
        cells = max(
            min(
                cells or math.isqrt(num_vectors),
                num_vectors,
                _MAX_CENTROID_VALUES // dim,
            ),
            1,
        )
        centroids = _fit_centroids(
            distinct_vectors,
            num_vectors,
            cells,
            dim,
            samples_per_cell,
            iterations,
            scratch.keep,
        )
        assignments = scratch.keep(
            _assign_cells(
                distinct_vectors,
                centroids,
                probes or math.ceil(math.log2(cells) / 2) + 1,
            )
        )
        links = link_items(
            distinct_vectors,
            assignments,
            partial(_similar_rows, threshold),
            block_size,
            scratch.keep,
        )
        labelled = expand_duplicates(
            digests, distinct_vectors, links
        ).withColumnRenamed("id", "vec_id")
        is_kept = (col("vec_id") == col("component_id")).alias("kept")
        return scratch.result(
            labelled.select("vec_id", "n_links", "component_id", is_kept)
        )


def _to_scaled_matrix(payloads: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dim` and scale each by a power of two to prevent overflow in products."""
    values, offsets = flatten(payloads)
    rows = parent_indices(offsets)
    columns = np.arange(len(rows)) - offsets[rows]
    in_bounds = columns < dim
    matrix = np.zeros((len(payloads), dim))
    matrix[rows[in_bounds], columns[in_bounds]] = values.cast(pa.float64()).to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms, norms, 1)).astype(np.float32)


def _score_against_centroids(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their unit vectors and cosine similarities to all centroids."""
    chunk_size = _MAX_PRODUCTS // max(centroids.shape) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = _normalize_rows(
                _to_scaled_matrix(chunk["payload"], centroids.shape[1])
            )
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _fit_centroids(
    vectors: DataFrame,
    num_vectors: int,
    cells: int,
    dim: int,
    samples_per_cell: int,
    iterations: int,
    materialize: Materializer,
) -> np.ndarray:
    """Fit spherical k-means with Lloyd's algorithm. Tasks sum vectors per cell, and empty cells keep their centroids."""
    if cells == 1:
        return np.ones((1, dim), np.float32)
    sample_key = pmod(xxhash64("id"), lit(num_vectors))
    sample = materialize(
        vectors.filter(sample_key < max(cells * samples_per_cell, 100)).select(
            "id", "payload"
        )
    )
    seeds = (
        sample.filter(sample_key < 2 * cells + 100)
        .orderBy(sample_key, "id")
        .limit(cells)
        .toArrow()["payload"]
    )
    centroids = _normalize_rows(_to_scaled_matrix(seeds.combine_chunks(), dim))
    for _ in range(iterations):
        partial_sums = sample.mapInArrow(
            partial(_cell_sums, CachedBroadcast(vectors.sparkSession, centroids)),
            "place long, sum long",
        )
        flat_indices, values = (
            column.to_numpy()
            for column in partial_sums.groupBy("place").sum("sum").toArrow().columns
        )
        totals = np.bincount(flat_indices, values, centroids.size).reshape(
            centroids.shape
        )
        centroids = np.where(
            totals.any(axis=1, keepdims=True), _normalize_rows(totals), centroids
        )
    return centroids


def _cell_sums(shared: CachedBroadcast, batches: Batches) -> Batches:
    sums = np.zeros(shared.get().shape, np.int64)
    for _, unit_vectors, similarities in _score_against_centroids(
        batches, shared.get()
    ):
        np.add.at(
            sums,
            similarities.argmax(axis=1),
            np.rint(unit_vectors * _PRECISION).astype(np.int64),
        )
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": flat_indices, "sum": sums.ravel()[flat_indices]})


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    """Assign each vector to its nearest cells, using separate `home` keys for vectors of different dimensions."""
    broadcast_centroids = CachedBroadcast(vectors.sparkSession, centroids)
    cells = len(centroids)
    probes = min(probes, cells)

    def find_nearest_cells(batches: Batches) -> Batches:
        for chunk, _, similarities in _score_against_centroids(
            batches, broadcast_centroids.get()
        ):
            dims = np.diff(flatten(chunk["payload"])[1])
            cell_keys = (
                np.argpartition(-similarities, probes - 1)[:, :probes]
                + cells * dims[:, None]
            )
            yield pa.record_batch(
                {
                    "id": np.repeat(chunk["id"].to_numpy(), probes),
                    "home": cell_keys.ravel(),
                }
            )

    return (
        vectors.select("id", "payload")
        .mapInArrow(find_nearest_cells, "id long, home long")
        .withColumn("load", lit(1))
    )


def _similar_rows(
    threshold: float, payloads: pa.ListArray, probes: int
) -> Iterator[tuple[int, np.ndarray]]:
    matrix = _to_scaled_matrix(payloads, len(payloads[0]))
    norms = np.linalg.norm(matrix, axis=1)
    first_target = probes % len(matrix)
    chunk_size = _MAX_PRODUCTS // len(matrix) + 1
    for start in range(0, probes, chunk_size):
        chunk = slice(start, min(start + chunk_size, probes))
        similarities = (
            matrix[chunk]
            @ matrix[first_target:].T
            / np.outer(norms[chunk], norms[first_target:])
        )
        is_match = similarities >= threshold
        if not first_target:
            is_match = np.triu(is_match, start + 1)
        for row in np.flatnonzero(is_match.any(axis=1)):
            yield start + row, first_target + np.flatnonzero(is_match[row])

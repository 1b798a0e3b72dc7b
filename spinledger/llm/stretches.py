"""Configuration and Jaccard similarity checks for near-duplicate passages."""

from dataclasses import dataclass

import numpy as np

from spinledger.llm.batches import run_starts
from spinledger.llm.words import sliding_hashes

# Word hashes are truncated to this type for verification.
WORD = np.dtype(np.uint32)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for passage deduplication.

    A passage of `min_words` words is a duplicate if its shingles have a Jaccard similarity of at least `similarity`
    with a passage in an earlier text.

    A passage is a candidate for verification if `min_collisions` of its `hashes` MinHash values occur earlier. The
    defaults catch every exact duplicate and 97% of passages at the similarity threshold. Unless already removed, a
    candidate is compared with every earlier passage that shares that many values, aligned on a shared MinHash.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_collisions: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_collisions <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and no more hashes can collide than there are"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least `min_depth` input intervals."""
    points, point_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    is_covered = (
        np.bincount(point_indices, np.repeat([1, -1], len(starts))).cumsum()
        >= min_depth
    )
    boundaries = points[np.diff(is_covered, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def similar_spans(
    target: np.ndarray, source: np.ndarray, config: PassageDedupConfig
) -> list[tuple[int, int]]:
    """Find similar passages in two aligned word sequences, merge them, and trim each span to its shared shingles."""
    width = config.width
    target = sliding_hashes(target, config.shingle_words)
    source = sliding_hashes(source, config.shingle_words)
    sorted_source = np.sort(source)
    shared = np.flatnonzero(
        sorted_source.take(sorted_source.searchsorted(target), mode="clip") == target
    )
    if not len(shared) or shared[-1] - shared[0] + 1 < width:
        return []
    union_sizes = _sliding_distinct(width, target, source)
    intersection_sizes = (
        _sliding_distinct(width, target)
        + _sliding_distinct(width, source)
        - union_sizes
    )
    match_starts = np.flatnonzero(intersection_sizes / union_sizes >= config.similarity)
    if not len(match_starts):
        return []
    starts, ends = covered_intervals(match_starts, match_starts + width, 1)
    trimmed = zip(
        shared[shared.searchsorted(starts)],
        shared[shared.searchsorted(ends) - 1] + config.shingle_words,
    )
    return [(start, end) for start, end in trimmed if end - start >= config.min_words]


def _sliding_distinct(width: int, *rows: np.ndarray) -> np.ndarray:
    """Count distinct values in each sliding window of `width` columns, counting each at its first occurrence."""
    values = np.column_stack(rows).ravel()
    num_columns = len(rows[0])
    order = np.argsort(values, kind="stable")
    column = order // len(rows)
    prev_column = np.where(run_starts(values[order]), -1, np.roll(column, 1))
    increments = np.bincount(
        np.maximum(prev_column, column - width) + 1, minlength=num_columns + 1
    )
    return (increments - np.bincount(column + 1)).cumsum()[: num_columns - width + 1]

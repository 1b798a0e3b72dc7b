"""Find Cartesian tree nodes that span a minimum width, vectorised over many texts.

The root of a text's tree is its minimum hash, and the hashes on either side form the two subtrees. Any window that
contains a node and lies within that node's span therefore has the node as its min-hash.
"""

import numpy as np

from spinledger.llm.batches import parent_indices


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left, centre and right positions of each text's Cartesian tree nodes spanning at least `min_width`.

    These nodes form the top of the tree, and each is the minimum of some window of `min_width` hashes. A sliding
    minimum selects them, so the tree is built over those candidates only. On ties, the left hash is the ancestor.
    """
    text_indices = parent_indices(offsets)
    window_mins = _sliding_extreme(np.minimum, hashes, min_width)
    window_mins[text_indices[: len(window_mins)] != text_indices[min_width - 1 :]] = 0
    padding = np.zeros(min_width - 1, np.uint64)
    max_window_mins = _sliding_extreme(
        np.maximum, np.concatenate([padding, window_mins, padding]), min_width
    )
    centres = np.flatnonzero(max_window_mins[: len(hashes)] == hashes)

    values = hashes[centres]
    text_indices = text_indices[centres]
    node_offsets = centres.searchsorted(offsets)
    num_nodes = len(centres)
    starts = node_offsets[text_indices]
    stops = node_offsets[text_indices + 1]
    next_ancestors = _next_ancestor(values, stops, np.greater_equal)
    prev_ancestors = (
        num_nodes
        - 1
        - _next_ancestor(values[::-1], num_nodes - starts[::-1], np.greater)[::-1]
    )
    left_bounds = np.where(
        prev_ancestors >= starts,
        centres.take(prev_ancestors, mode="clip") + 1,
        offsets[text_indices],
    )
    right_bounds = (
        np.where(
            next_ancestors < stops,
            centres.take(next_ancestors, mode="clip"),
            offsets[text_indices + 1],
        )
        - 1
    )
    meets_min_width = right_bounds - left_bounds + 1 >= min_width
    return (
        left_bounds[meets_min_width],
        centres[meets_min_width],
        right_bounds[meets_min_width],
    )


def _next_ancestor(
    values: np.ndarray, stops: np.ndarray, is_descendant: np.ufunc
) -> np.ndarray:
    """Find each node's first non-descendant to the right by binary lifting, or its stop index if there is none."""
    positions = np.arange(len(values)) + 1
    sparse_table = [values]
    while (step := 1 << len(sparse_table) - 1) * 2 <= (stops - positions).max(
        initial=0
    ):
        sparse_table.append(
            np.minimum(sparse_table[-1][:-step], sparse_table[-1][step:])
        )
    for level in reversed(range(len(sparse_table))):
        can_advance = is_descendant(
            sparse_table[level].take(positions, mode="clip"), values
        ) & (positions + (1 << level) <= stops)
        positions += can_advance * (1 << level)
    return positions


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over `width` values by repeatedly doubling the window."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values

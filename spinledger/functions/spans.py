"""Multi-range filters that stay small enough for predicate pushdown."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit

from spinledger.functions.dates import literal

_MAX_PREDICATES = 16


def in_spans(
    start: Column, spans: Iterable[tuple], end: Column | None = None
) -> Column:
    """Build a predicate matching rows where `start`, or the range from `start` to `end`, overlaps any of `spans`.

    Spans are inclusive ranges of numbers or dates. Beyond `_MAX_PREDICATES` spans, those separated by the smallest
    gaps are merged, so the predicate can also match rows in those gaps (false positives).
    """
    merged = []
    for lower, upper in sorted(span for span in spans if span[0] <= span[1]):
        if merged and lower <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], upper)
        else:
            merged.append([lower, upper])
    split_indices = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )[: _MAX_PREDICATES - 1]
    predicates = [
        (start <= literal(merged[stop_idx - 1][1]))
        & ((start if end is None else end) >= literal(merged[start_idx][0]))
        for start_idx, stop_idx in pairwise(sorted({0, *split_indices, len(merged)}))
    ]
    return reduce(or_, predicates, lit(False))

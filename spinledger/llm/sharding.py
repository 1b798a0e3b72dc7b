"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    struct,
)

from spinledger.llm.frames import (
    StepScratch,
    deduplicate_by_id,
    quoted_columns,
    running_total,
    temp_column_name,
)
from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    weight: Column | None = None,
    bits: int = 10,
) -> DataFrame:
    """Return `doc_id`, `curve_index`, `shard` and `slot`, the document's zero-based position within its shard.

    Each dimension, of any orderable type, is quantised to `bits` bits by exact rank, so skewed values still fill
    the grid. Documents are sorted by Hilbert index, then by id, and split into contiguous ranges. Without a
    `weight`, shard row counts differ by at most one. With one, such as size, each shard deviates from its target
    by less than the largest document weight. Null and negative weights count as 0. A dense cell can span shards.

    Nulls sort first in each dimension. Text is used only if a dimension or the weight references it. Rows with a
    null id are dropped, duplicate ids resolve to the maximum dimension values, other columns are ignored, and
    empty input returns an empty result.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard and a dimension, and a curve index has at most 63 bits"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    row_weight = lit(1) if weight is None else greatest(weight, lit(0))
    points = documents.select(
        col("doc_id").cast("long"), *dimensions, row_weight.cast("long")
    )
    points = points.toDF("doc_id", *axes, "load")
    with StepScratch(documents.sparkSession) as scratch:
        points = scratch.keep(
            deduplicate_by_id(
                points.withColumn("all", struct(*axes, "load")), content="all"
            ).drop("all")
        )
        num_rows, total_weight = points.agg(count("*"), F.sum("load")).first()
        cells = points
        for axis in axes:
            cell_lookup = _quantize_axis(
                points, axis, max(num_rows, 1), bits, scratch.keep
            )
            cells = (
                null_safe_join(cells, cell_lookup, [axis])
                .withColumn(axis, col("cell"))
                .drop("cell")
            )

        @arrow_udf("long")
        def curve_index(*coordinates: pa.Array) -> pa.Array:
            return pa.array(
                hilbert_index(
                    np.array([column.to_numpy() for column in coordinates]), bits
                )
            )

        indexed = scratch.keep(
            cells.select("doc_id", "load", curve_index(*axes).alias("curve_index"))
        )
        return scratch.result(
            _split_into_shards(
                indexed, shards, total_weight or 1, weight is not None, scratch.keep
            )
        )


def write_shards(
    documents: DataFrame, assignments: DataFrame, path: str, shard_column: str = "shard"
) -> None:
    """Write documents as Parquet to a new `path`, partitioned by shard, with each file sorted in Hilbert order.

    Multiple tasks write each shard. `shard_column` is the partition column and replaces any input column of that name.
    """
    temp_shard_col = temp_column_name()
    temp_slot_col = temp_column_name()
    documents = deduplicate_by_id(documents).drop(shard_column)
    joined = documents.join(
        assignments.select("doc_id", "shard", "slot").toDF(
            "doc_id", temp_shard_col, temp_slot_col
        ),
        "doc_id",
    )
    ordered = joined.repartitionByRange(
        temp_shard_col, temp_slot_col
    ).sortWithinPartitions(temp_shard_col, temp_slot_col)
    ordered.select(
        *quoted_columns(documents), col(temp_shard_col).alias(shard_column)
    ).write.parquet(path, partitionBy=shard_column)


def shard_bounds(
    documents: DataFrame, assignments: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute data-skipping statistics for each `shard`: `min_<column>` and `max_<column>`, ignoring nulls."""
    values = documents.select("doc_id", struct(*columns).alias("values")).join(
        assignments, "doc_id"
    )
    aggregations = {"min": F.min, "max": F.max}
    return values.groupBy("shard").agg(
        *(
            agg_fn(col("values")[name]).alias(f"{prefix}_{name}")
            for name in columns
            for prefix, agg_fn in aggregations.items()
        )
    )


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one row of coordinates per axis (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            should_invert = (axis & level) > 0
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(should_invert, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for level in levels:
        axes ^= np.where(last_axis & level, level - 1, 0)
    index = np.zeros_like(last_axis)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


def _quantize_axis(
    points: DataFrame, axis: str, num_rows: int, bits: int, materialize: Materializer
) -> DataFrame:
    """Map each distinct value of an axis to a grid `cell` based on the midpoint rank of its rows."""
    ranked = running_total(points.groupBy(axis).count(), [axis], "count", materialize)
    return ranked.select(
        axis,
        floor((col("before") + col("count") / 2) / num_rows * (1 << bits)).alias(
            "cell"
        ),
    )


def _split_into_shards(
    indexed: DataFrame,
    shards: int,
    total_weight: int,
    weighted: bool,
    materialize: Materializer,
) -> DataFrame:
    sort_keys = ["curve_index", "doc_id"]
    shard = expr(
        f"least(cast(before AS decimal(20)) * {shards} div {total_weight}, {shards - 1})"
    ).cast("int")
    assignments = running_total(indexed, sort_keys, "load", materialize).withColumn(
        "shard", shard
    )
    if weighted:
        assignments = running_total(
            assignments.withColumn("load", lit(1)), sort_keys, "load", materialize
        )
    assignments = materialize(assignments)
    shard_offsets = assignments.groupBy("shard").agg(F.min("before").alias("start"))
    slot = (col("before") - col("start")).alias("slot")
    return assignments.join(broadcast(shard_offsets), "shard").select(
        "doc_id", "curve_index", "shard", slot
    )

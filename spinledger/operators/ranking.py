"""Top-k selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from spinledger.operators.joins import null_safe_join
from spinledger.sources.scratch import Materializer


def top_n(
    df: DataFrame,
    limit: int,
    measure: str,
    ties: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` rows by `measure`, overall or `per` group, with a 1-based `position`.

    Ties are broken by the `ties` columns in code point order, nulls last. Spark applies the limit in every task
    before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    sort_columns = [desc(measure), *(asc_nulls_last(name) for name in ties)]
    if not per:
        # Limit first, so the unpartitioned window below processes only a few rows.
        df = df.orderBy(*sort_columns).limit(limit)
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*per).orderBy(*sort_columns))
    )
    return ranked.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("long")
    )


def top_value_by(value: str, measure: str) -> Column:
    """Aggregate to the `value` of the row with the highest `measure`, breaking ties by the smallest value."""
    return F.min(struct((-col(measure)).alias("rank"), col(value).alias("value")))[
        "value"
    ]


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    materialize: Materializer,
) -> DataFrame:
    """Add a 1-based row number in the total order `order_by`, without moving all rows to one partition.

    Each sorted partition numbers its own rows, and offsets come from a cumulative sum of the partition sizes.
    """
    # The generated id holds the partition id in its upper bits and the row index within it in the lower 33 bits.
    with_ids = materialize(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    indexed = with_ids.withColumns(
        {"block": shiftright("place", 33), "place": col("place").bitwiseAND(2**33 - 1)}
    )
    preceding_rows = F.sum("count").over(Window.orderBy("block")) - col("count")
    offsets = (
        indexed.groupBy("block").count().select("block", preceding_rows.alias("offset"))
    )
    return null_safe_join(indexed, offsets, ["block"]).select(
        *df.columns, (col("offset") + col("place") + 1).alias(name)
    )

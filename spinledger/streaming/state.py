"""Stateful deduplication shared by the streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from spinledger.operators.scrobbles import flatten
from spinledger.operators.staging import filter_timed
from spinledger.schemas import SCROBBLE_KEY


def first_sightings(
    stream_df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with `agg_exprs` over its rows in that batch.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas partial aggregation combines them
    before the shuffle. A key is new if its first-seen and last-seen batch timestamps are equal. In a streaming
    query, `current_timestamp` is the batch timestamp, which stays the same on replay.
    """
    return (
        stream_df.withColumn("trigger", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min("trigger").alias("first_seen"),
            F.max("trigger").alias("last_seen"),
            *agg_exprs
        )
        .filter(col("first_seen") == col("last_seen"))
        .drop("first_seen", "last_seen")
    )


def new_scrobbles(landed: DataFrame) -> DataFrame:
    """Emit the key of each scrobble with a valid timestamp once, regardless of late or duplicate arrivals."""
    return first_sightings(filter_timed(flatten(landed)), SCROBBLE_KEY)

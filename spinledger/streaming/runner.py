"""Stream Parquet files from an inbox directory into a warehouse with exactly-once semantics.

Each micro-batch is one warehouse commit that also records the batch ID. If the job stops after that commit
but before Spark's checkpoint commit, Spark replays the batch, and the recorded ID prevents a duplicate write.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.clock import to_timestamp_ntz, epoch_seconds
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.warehouse import Transaction, Warehouse

# Scrobbles can arrive arbitrarily late, so state never expires and must be stored on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A Structured Streaming job over input rows with the given `schema`.

    `track` is the streaming transformation, run in update mode. `store` writes one micro-batch's output, at a
    cost proportional to the batch size. `settle` runs maintenance that may process an entire table: after
    every `settle_every` micro-batches, and at the end of a bounded run.
    """

    name: str
    schema: str
    store: Callable[[Transaction, DataFrame], None]
    track: Callable[[DataFrame], DataFrame] = lambda df: df
    settle: Callable[[Warehouse], None] = lambda warehouse: None
    settle_every: int = 10

    def watch(self, inbox: str, warehouse: Warehouse, interval: str) -> StreamingQuery:
        """Start or resume the stream and leave it running, with a trigger every `interval`."""
        return self._start(inbox, warehouse, processingTime=interval)

    def take_in(self, inbox: str, warehouse: Warehouse) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self._start(inbox, warehouse, availableNow=True).awaitTermination()

    def catch_up(self, inbox: str, warehouse: Warehouse) -> None:
        """Process all available input, run table maintenance, then stop."""
        self.take_in(inbox, warehouse)
        self.settle(warehouse)

    def backfill(
        self,
        archive_df: DataFrame,
        arrival_col: str,
        inbox: str,
        warehouse: Warehouse,
        num_chunks: int = 3,
    ) -> None:
        """Replay an archive through the stream in equal time ranges, ordered by `arrival_col`.

        Rows with the same arrival time stay in one chunk. The stream resumes from its checkpoint for each chunk.
        """
        for chunk_df in _split_by_time(archive_df, col(arrival_col), num_chunks):
            write_to_inbox(chunk_df, inbox)
            self.take_in(inbox, warehouse)
        self.settle(warehouse)

    def _start(self, inbox: str, warehouse: Warehouse, **trigger) -> StreamingQuery:
        """Start the query. Batch size is unlimited, so files from one `write_to_inbox` call share a micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._commit(warehouse, batch_df, batch_id)
            if (batch_id + 1) % self.settle_every == 0:
                self.settle(warehouse)

        spark = warehouse.spark
        input_df = (
            spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox)
        )
        writer = (
            self.track(input_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_default_conf(spark, _STATE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{warehouse.root}/_streams/{self.name}"
            ).start()

    def _commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        metadata_key = f"last_trigger_of_{self.name}"
        with warehouse.change() as txn:
            last_committed_id = txn.notes.get(metadata_key, -1)
            if batch_id > last_committed_id:
                self.store(txn, batch_df)
                txn.notes[metadata_key] = batch_id
            elif batch_id == last_committed_id:
                # A replayed batch must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is older than the tables in {warehouse.root}"
                )


def write_to_inbox(df: DataFrame, inbox: str) -> None:
    """Write `df` to an inbox atomically. The directory is hidden from streams until the write completes."""
    dir_name = f"arrival-{uuid.uuid4().hex}"
    df.write.parquet(f"{inbox}/_{dir_name}")
    HadoopFileSystem(df.sparkSession, inbox).rename(
        f"{inbox}/_{dir_name}", f"{inbox}/{dir_name}"
    )


def _split_by_time(
    df: DataFrame, timestamp: Column, num_chunks: int
) -> list[DataFrame]:
    min_ts, max_ts = df.agg(
        epoch_seconds(F.min(timestamp)), epoch_seconds(F.max(timestamp))
    ).first()
    if min_ts is None:
        return []
    boundary_seconds = sorted(
        {
            min_ts + (max_ts + 1 - min_ts) * i // num_chunks
            for i in range(num_chunks + 1)
        }
    )
    boundaries = [to_timestamp_ntz(lit(second)) for second in boundary_seconds]
    return [
        df.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(boundaries)
    ]


@contextmanager
def _use_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A stream copies the config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

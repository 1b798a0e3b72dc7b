"""Store a tokenised corpus as raw binary shards, with constant-time lookup by document id.

    store.json       token id dtype and number of index partitions; written last as the commit marker
    ids/<n>.bin      shard n: raw little-endian token ids. Documents are sorted by id across shards.
    keys/<n>.bin     the 64-bit ids of that shard's documents
    shards/          Parquet: each shard's `n_documents`, `n_tokens` and `start` offset in the token stream
    index/<p>.bin    index partition p: its key count, the pilots of a minimal perfect hash, then its slots

A lookup reads the partition's key count, one pilot, one slot and the token ids. The slot's fingerprint is used to
detect missing keys.
"""

import json
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from spinledger.llm.batches import Batches, lengths_to_offsets, pack, run_starts
from spinledger.llm.frames import StepScratch, running_total
from spinledger.llm.perfect_hash import (
    PILOT,
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from spinledger.llm.tokens import ID, Encoder, TokenStream
from spinledger.llm.words import mix64
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.task_files import (
    create_file,
    open_file,
    read_file,
    repartition_for_io,
)

_KEY_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_TOKENS_PER_READ = 1 << 20
# Lehmer generator constants, used to hash keys to index partitions identically in Spark and Python.
_PART_MODULUS = 2_147_483_647
_PART_MULTIPLIER = 950_706_376


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 1 << 24,
    keys_per_part: int = 1 << 16,
) -> "TokenStore":
    """Encode every document, append `end_id`, and write the store to a new `folder` accessible to all executors.

    A shard holds about `shard_bytes` of text, and an index partition about `keys_per_part` documents. Both are
    written by tasks, and the writes are idempotent: a retried task produces the same bytes.

    A null or empty text is stored as just `end_id`, and long texts are never truncated or split across shards. Rows
    with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty input
    gives an empty store.
    """
    spark = documents.sparkSession
    folder = HadoopFileSystem(spark, folder).unused(folder)
    stream = TokenStream(documents, Encoder(tokenizer_path), end_id, shard_bytes)
    with StepScratch(spark) as scratch:
        locations = scratch.keep(
            stream.map_stretches(partial(_write_shard, folder), _LOCATIONS_SCHEMA)
        )
        shards = locations.groupBy("shard").agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        shards = running_total(
            shards, ["shard"], "n_tokens", scratch.keep
        ).withColumnRenamed("before", "start")
        shards.write.parquet(f"{folder}/shards")
        store = TokenStore(
            folder, stream.id_type.str, parts=locations.count() // keys_per_part + 1
        )
        # Write empty index partitions too, so that a missing file always indicates corruption.
        parts = spark.range(store.parts, numPartitions=1).toDF("part").groupBy("part")
        cogrouped = parts.cogroup(
            locations.withColumn("part", store.part_of(col("doc_id"))).groupBy("part")
        )
        scratch.keep(
            cogrouped.applyInArrow(
                lambda part, locations: _write_index(folder, part, locations),
                "part long",
            )
        )
    metadata = json.dumps({"id_type": store.id_type, "parts": store.parts})
    HadoopFileSystem(spark, folder).create_text(f"{folder}/store.json", metadata)
    return store


@dataclass(frozen=True)
class TokenStore:
    """Token store reader, supporting bulk reads with Spark and point lookups without it."""

    folder: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at an absolute path or URI."""
        return cls(folder, **json.loads(read_file(f"{folder}/store.json")))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        fingerprint = _fingerprints(np.array([doc_id], _KEY_DTYPE))
        part = doc_id % _PART_MODULUS * _PART_MULTIPLIER % _PART_MODULUS % self.parts
        with open_file(_file_path(self.folder, "index", part)) as index_file:
            num_keys = int(_read_array(index_file, _KEY_DTYPE, 0, 1)[0])
            if not num_keys:
                return None
            pilot = _read_array(
                index_file,
                PILOT,
                bucket_indices(fingerprint, num_keys)[0],
                1,
                _KEY_DTYPE.itemsize,
            )
            slot = _read_array(
                index_file,
                _SLOT_DTYPE,
                slot_indices(fingerprint, pilot, num_keys)[0],
                1,
                _slots_start(num_keys),
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with open_file(_file_path(self.folder, "ids", slot["shard"])) as shard:
            return _read_array(
                shard, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""

        def read_keys(batches: Batches) -> Batches:
            for shard in (
                shard for batch in batches for shard in batch["shard"].to_pylist()
            ):
                yield pa.record_batch(
                    {
                        "doc_id": np.frombuffer(
                            read_file(_file_path(self.folder, "keys", shard)),
                            _KEY_DTYPE,
                        )
                    }
                )

        return repartition_for_io(self._shards(spark)).mapInArrow(
            read_keys, "doc_id long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one row for each distinct id in `keys` that exists in the store.

        The columns are `doc_id`, `start` (the offset in the token stream), `n_tokens` and 32-bit token `ids`.
        """
        spark = keys.sparkSession
        requested = keys.select(col("doc_id").cast("long")).dropna().distinct()
        requested = (
            requested.withColumn("part", self.part_of(col("doc_id")))
            .repartition("part")
            .sortWithinPartitions("part")
        )
        locations = requested.mapInArrow(self._look_up, _LOCATIONS_SCHEMA).join(
            self._shards(spark).select("shard", "start"), "shard"
        )
        partitioned = repartition_for_io(
            locations, "shard", expr(f"offset div {_TOKENS_PER_READ}")
        )
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            self._read_ids, "doc_id long, start long, n_tokens long, ids binary"
        )

    def part_of(self, doc_id: Column) -> Column:
        return (
            pmod(doc_id, lit(_PART_MODULUS))
            * _PART_MULTIPLIER
            % _PART_MODULUS
            % self.parts
        )

    def _shards(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/shards")

    def _look_up(self, batches: Batches) -> Batches:
        loaded_part = None
        for rows in _split_by_key(batches, lambda batch: [batch["part"].to_numpy()]):
            if loaded_part != (part := rows["part"][0].as_py()):
                with open_file(_file_path(self.folder, "index", part)) as index_file:
                    loaded_part, num_keys = part, int(
                        _read_array(index_file, _KEY_DTYPE, 0, 1)[0]
                    )
                    pilots = _read_array(
                        index_file,
                        PILOT,
                        0,
                        bucket_count(num_keys),
                        _KEY_DTYPE.itemsize,
                    )
                    slots = _read_array(
                        index_file, _SLOT_DTYPE, 0, num_keys, _slots_start(num_keys)
                    )
            if num_keys:
                fingerprints = _fingerprints(rows["doc_id"].to_numpy())
                entries = slots[
                    slot_indices(
                        fingerprints,
                        pilots[bucket_indices(fingerprints, num_keys)],
                        num_keys,
                    )
                ]
                locations = {
                    name: entries[name].astype(_KEY_DTYPE) for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch({"doc_id": rows["doc_id"], **locations}).filter(
                    entries["fingerprint"] == fingerprints
                )

    def _read_ids(self, batches: Batches) -> Batches:
        """Read token ids, coalescing contiguous documents into a single read."""

        def get_read_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
            shard, offset, n_tokens = (
                batch[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            return [
                shard,
                offset // _TOKENS_PER_READ,
                offset - lengths_to_offsets(n_tokens)[:-1],
            ]

        for rows in _split_by_key(batches, get_read_keys):
            shard, offset, n_tokens = (
                rows[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            with open_file(_file_path(self.folder, "ids", shard[0])) as shard_file:
                ids = _read_array(
                    shard_file, np.dtype(self.id_type), offset[0], n_tokens.sum()
                ).astype(ID)
            columns = {"start": rows["start"].to_numpy() + offset, "n_tokens": n_tokens}
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **columns,
                    "ids": pack(ids, lengths_to_offsets(n_tokens)),
                }
            )


def _split_by_key(batches: Batches, key_fn) -> Batches:
    for batch in batches:
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(*key_fn(batch))), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _file_path(folder: str, subdir: str, file_number: int) -> str:
    return f"{folder}/{subdir}/{file_number:07d}.bin"


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids. The hash is collision-free, so a missing id never matches a stored one."""
    return mix64(doc_ids.view(np.uint64))


def _slots_start(num_keys: int) -> int:
    return _KEY_DTYPE.itemsize + bucket_count(num_keys) * PILOT.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read `count` values from index `start` of the array at `byte_offset`. Raise if the file is truncated."""
    data = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


def _write_shard(
    folder: str, shard: int, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> Batches:
    for subdir, values in (("ids", ids), ("keys", doc_ids.astype(_KEY_DTYPE))):
        with create_file(_file_path(folder, subdir, shard)) as file:
            file.write(values.data)
    columns = {
        "shard": np.full_like(doc_ids, shard),
        "offset": offsets[:-1],
        "n_tokens": np.diff(offsets),
    }
    yield pa.record_batch({"doc_id": doc_ids, **columns})


def _write_index(folder: str, part: pa.Table, locations: pa.Table) -> pa.Table:
    fingerprints = _fingerprints(locations["doc_id"].to_numpy())
    num_keys = len(locations)
    pilots = find_pilots(fingerprints)
    slots = np.empty(num_keys, _SLOT_DTYPE)
    positions = slot_indices(
        fingerprints, pilots[bucket_indices(fingerprints, num_keys)], num_keys
    )
    slots["fingerprint"][positions] = fingerprints
    for name in _LOCATION_COLUMNS:
        slots[name][positions] = locations[name].to_numpy()
    with create_file(_file_path(folder, "index", part["part"][0].as_py())) as file:
        for section in (np.array([num_keys], _KEY_DTYPE), pilots, slots):
            file.write(section.tobytes())
    return part

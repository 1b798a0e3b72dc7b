"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spinledger.sources.files import HadoopFileSystem

# Callback for operators that iterate or reuse a result: either `keep` or `Scratch.keep`.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate tables.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained, because the
    caller still holds DataFrames that read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and read them back, truncating their lineage."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        HadoopFileSystem(self._spark, self._folder).remove(self._folder)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize `rows` so that they can be read repeatedly or later without recomputation."""
    return Scratch(rows.sparkSession).keep(rows)


def materialize_result(
    operator: Callable[[DataFrame, Materializer], DataFrame], rows: DataFrame
) -> DataFrame:
    """Apply `operator`, materialize its output, and delete its intermediate results."""
    with Scratch(rows.sparkSession) as scratch:
        return keep(operator(rows, scratch.keep))

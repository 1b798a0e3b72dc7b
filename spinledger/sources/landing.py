"""Read and write landed scrobbles as JSON: the nested API record plus the listener ID and landing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error, struct
from pyspark.sql.types import StructType

from spinledger.schemas import BATCH_KEY, SCROBBLE_RECORD
from spinledger.sources.warehouse import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS

FILE_SCHEMA = f"listener_id bigint, landed_at timestamp_ntz, {SCROBBLE_RECORD}"


def flatten_records(landed: DataFrame) -> DataFrame:
    """Expand the `track` struct into top-level columns, matching the records in API responses."""
    return landed.select(*BATCH_KEY, "track.*")


def nest_records(records: DataFrame) -> DataFrame:
    """Nest the record fields in a `track` struct. This is the inverse of `flatten_records`."""
    return records.select(
        *BATCH_KEY, struct(*StructType.fromDDL(SCROBBLE_RECORD).names).alias("track")
    )


def write_landed(landed: DataFrame, path: str) -> None:
    """Write batches to a new directory as JSON Lines, which is splittable regardless of file size."""
    flatten_records(landed).write.options(**JSON_WRITE_OPTIONS).json(path)


def read_landed(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Read landed batches from JSON Lines or, if `arrays` is set, one JSON array per file (optionally indented).

    `listener_id` and `landed_at` may be record fields or partition directories like `listener_id=7/landed_at=...`.
    The format must be explicit, because in array mode Spark would read only the first line of a JSON Lines file.
    The read fails on malformed JSON and on records with no listener ID or landing time.
    """
    records = (
        spark.read.schema(FILE_SCHEMA)
        .options(multiLine=arrays, **JSON_READ_OPTIONS)
        .json(path)
    )
    error_hint = "plain files are imported with their listener and arrival time"
    required_cols = {
        key: coalesce(
            key, raise_error(f"a record in {path} has no {key}; {error_hint}")
        )
        for key in BATCH_KEY
    }
    return nest_records(records.withColumns(required_cols))

"""Reader for delivered export files. Listing and reading run on the executors, and only music files are opened."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode_outer,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from spinledger.operators.exports import MUSIC_FILE_PATTERN
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.scratch import keep
from spinledger.sources.task_files import (
    apply_file_udf,
    names_in,
    read_file,
    repartition_for_io,
)

# Captures the listener ID, arrival timestamp and file name from a delivered file's path.
_PATH_PATTERN = r"/listener_id=(-?[0-9]+)/received_at=([^/]+)/([^/]+)\z"

log = logging.getLogger(__name__)


def read_music_file(path: Column, file_name: Column) -> Column:
    """Read a music file as text. Return null for other files and for empty files, which are treated as truncated."""
    content = apply_file_udf(
        read_file, "binary", when(file_name.rlike(MUSIC_FILE_PATTERN), path)
    )
    return nullif(content.cast("string"), lit(""))


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """One row of `schemas.EXPORT_FILES` per file under `folder/listener_id=.../received_at=.../`.

    A music file that lies anywhere else is an error, since nobody can tell whose it is. Other stray files are
    logged, apart from hidden ones.
    """
    files = keep(
        _parse_path_columns(
            _list_file_paths(
                spark, HadoopFileSystem(spark, export_dir).qualified(export_dir)
            )
        )
    )
    has_delivery_key = col("listener_id").isNotNull() & col("received_at").isNotNull()
    misplaced_files = files.filter(~has_delivery_key & ~col("file_name").rlike("^[._]"))
    music_path = when(col("file_name").rlike(MUSIC_FILE_PATTERN), col("path"))
    count, sample_path, misplaced_music_path = misplaced_files.agg(
        F.count("*"), F.min("path"), F.min(music_path)
    ).first()
    if misplaced_music_path:
        raise ValueError(
            f"{misplaced_music_path} is not under listener_id=.../received_at=.../; import it with its listener"
        )
    if count:
        log.warning(
            "%d files belong to no delivery and are not loaded, such as %s",
            count,
            sample_path,
        )
    body = read_music_file(col("path"), col("file_name")).alias("body")
    return repartition_for_io(files.filter(has_delivery_key)).select(
        "listener_id", "received_at", "file_name", body
    )


def _list_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Return every file's `path`. One task lists the top level, then its subdirectories are listed in parallel."""

    def list_entries(directories: DataFrame, recursive: bool) -> DataFrame:
        listings = directories.withColumn(
            "names",
            apply_file_udf(names_in, "array<string>", col("path"), lit(recursive)),
        )
        entries = listings.select("path", explode_outer("names").alias("name"))
        return entries.select(concat_ws("", "path", "name").alias("path"))

    root_df = spark.range(1, numPartitions=1).select(lit(f"{root}/").alias("path"))
    return list_entries(repartition_for_io(list_entries(root_df, False)), True).filter(
        ~col("path").endswith("/")
    )


def _parse_path_columns(files: DataFrame) -> DataFrame:
    listener_id, received_at = (
        regexp_extract("path", _PATH_PATTERN, group) for group in (1, 2)
    )
    return files.withColumns(
        {
            "listener_id": listener_id.try_cast("long"),
            # Colons are URL-encoded in partition directory names.
            "received_at": try_url_decode(
                replace(received_at, lit("+"), lit("%2B"))
            ).try_cast("timestamp_ntz"),
            "file_name": substring_index("path", "/", -1),
        }
    )

"""Import job: load listeners' files in the native download formats of the two services.

An *import* is a flat folder of export files, or a single file with a top-level JSON array of scrobbles. Neither
includes the listener or arrival time, so the caller supplies them as rows of `schemas.IMPORTS`. Paths are listed
and read on the executors.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    lit,
    when,
    zeroifnull,
)

from spinledger import schemas
from spinledger.functions.text import parse_json
from spinledger.operators import exports, scrobbles
from spinledger.operators.joins import null_safe_join, bloom_anti_join
from spinledger.operators.staging import count_plays
from spinledger.plans import export_load, scrobble_load, transform
from spinledger.plans.steps import append_unseen
from spinledger.schemas import (
    BATCH_KEY,
    DELIVERY_KEY,
    EXPORT_FEED,
    SCROBBLE_FEED,
    STAGED_PLAYS,
)
from spinledger.sources.export_folder import read_music_file
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.scratch import Scratch, keep
from spinledger.sources.task_files import (
    apply_file_udf,
    names_in,
    read_file,
    repartition_for_io,
)
from spinledger.sources.warehouse import Transaction, Warehouse

REJECTED_SCROBBLE_FILES = "rejected_scrobble_files"

_IMPORT_KEY = ("listener_id", "arrived_at", "source")
_OUTCOME_COLUMNS = (*_IMPORT_KEY, "status", "files_ignored", "rows_loaded")
_FILE_COLUMNS = (*_IMPORT_KEY, "file_name", "status")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Per-import outcomes (`imports`) and per-file statuses (`files`: `read`, `unreadable` or `ignored`).

    An import's `status` is `rejected`, `superseded` by a later delivery, or `loaded`. `rows_loaded` counts the rows
    it contributed to the raw table, and `staged_plays` counts all of the listener's plays from that source.
    """

    imports: DataFrame
    files: DataFrame


def create_imports_df(
    spark: SparkSession, paths: Sequence[str], listener_id: int, arrived_at: datetime
) -> DataFrame:
    """Create a `schemas.IMPORTS` DataFrame from one listener's paths. `arrived_at` is a UTC wall-clock time."""
    rows = [
        (HadoopFileSystem(spark, path).qualified(path), listener_id, arrived_at)
        for path in paths
    ]
    return spark.createDataFrame(rows, schemas.IMPORTS)


def import_files(warehouse: Warehouse, imports: DataFrame) -> ImportReport:
    """Load scrobbles past the watermark and export folders as deliveries in one commit, then refresh the models.

    Rejected imports are quarantined with a reason and leave the listener's rows unchanged. A missing path, listener
    or arrival time fails the job before anything is written. The import is idempotent.
    """
    invalid_import = imports.filter(
        "path IS NULL OR listener_id IS NULL OR arrived_at IS NULL"
    ).first()
    if invalid_import:
        raise ValueError(
            f"an import needs a path, a listener and an arrival time, but one has {invalid_import.asDict()}"
        )
    with Scratch(warehouse.spark) as scratch:
        file_names = apply_file_udf(names_in, "array<string>", col("path"))
        listings = scratch.keep(
            repartition_for_io(imports.distinct()).withColumn("names", file_names)
        )
        with warehouse.change() as change:
            scrobble_report = _load_scrobble_files(
                change, listings.filter("names IS NULL"), scratch
            )
            export_report = _load_export_folders(
                change, listings.filter("names IS NOT NULL"), scratch
            )
        transform.refresh_models(warehouse)

        play_counts = count_plays(
            transform.read_model(warehouse.current(), STAGED_PLAYS),
            "listener_id",
            "source",
        )
        outcomes = null_safe_join(
            scrobble_report.imports.union(export_report.imports),
            play_counts,
            ["listener_id", "source"],
            "left",
        ).select(
            "listener_id",
            "source",
            "arrived_at",
            "status",
            "files_ignored",
            "rows_loaded",
            zeroifnull("play_count").alias("staged_plays"),
        )
        return ImportReport(
            keep(outcomes), keep(scrobble_report.files.union(export_report.files))
        )


def _load_scrobble_files(
    change: Transaction, paths: DataFrame, scratch: Scratch
) -> ImportReport:
    contents = repartition_for_io(paths).withColumn(
        "text", apply_file_udf(read_file, "binary", col("path")).cast("string")
    )
    records = parse_json(
        col("text"), f"array<struct<{schemas.SCROBBLE_RECORD}>>"
    ).alias("records")
    files = scratch.keep(
        contents.select(
            "listener_id", col("arrived_at").alias("landed_at"), "path", records
        )
    )
    is_readable = col("records").isNotNull()
    unreadable_files = files.filter(~is_readable).select(
        *BATCH_KEY, "path", lit("not a JSON array of objects").alias("reason")
    )
    all_readable = unreadable_files.isEmpty()
    loadable_files = (
        files
        if all_readable
        else bloom_anti_join(files, unreadable_files.select(*BATCH_KEY))
    )
    landed_records = loadable_files.select(
        *BATCH_KEY, explode("records").alias("track")
    )
    audit = scratch.keep(
        scrobbles.audit_load(scrobble_load.current_watermarks(change), landed_records)
    )
    scrobble_load.append_incremental(change, landed_records)
    if not all_readable:
        log.warning(
            "some files of scrobbles are unreadable; see the table %s in %s",
            REJECTED_SCROBBLE_FILES,
            change.root,
        )
        append_unseen(change, REJECTED_SCROBBLE_FILES, unreadable_files, BATCH_KEY)

    batches = (
        files.groupBy(*BATCH_KEY)
        .agg(bool_and(is_readable).alias("is_read"))
        .join(audit, list(BATCH_KEY), "left")
    )
    status = when(col("is_read") & (zeroifnull("malformed") == 0), "loaded").otherwise(
        "rejected"
    )
    file_status = when(is_readable, "read").otherwise("unreadable")
    return ImportReport(
        batches.select(
            *BATCH_KEY, lit(SCROBBLE_FEED), status, lit(0), zeroifnull("rows_added")
        ).toDF(*_OUTCOME_COLUMNS),
        files.select(*BATCH_KEY, lit(SCROBBLE_FEED), "path", file_status).toDF(
            *_FILE_COLUMNS
        ),
    )


def _load_export_folders(
    change: Transaction, folders: DataFrame, scratch: Scratch
) -> ImportReport:
    # An empty folder counts as a delivery with no music files, so it gets one row with an empty file name.
    listings = (
        folders.withColumn("file_name", explode_outer("names"))
        .drop("names")
        .fillna("", "file_name")
    )
    body = read_music_file(concat_ws("/", "path", "file_name"), col("file_name")).alias(
        "body"
    )
    files = repartition_for_io(listings).select(
        "listener_id", col("arrived_at").alias("received_at"), "file_name", body
    )
    audit = export_load.accept_deliveries(change, scratch.keep(files), scratch)
    export_load.rewrite_exports(change)

    is_file = col("file_name") != ""
    totals = audit.groupBy(*DELIVERY_KEY).agg(
        count_if(is_file & (col("status") == "ignored")).alias("ignored"),
        F.sum("kept").alias("kept"),
    )
    latest_deliveries = export_load.current_deliveries(change).toDF(
        "listener_id", "in_force_at"
    )
    validated = exports.validate_deliveries(audit).join(totals, list(DELIVERY_KEY))
    deliveries = null_safe_join(validated, latest_deliveries, ["listener_id"], "left")
    is_loaded = col("reason").isNull() & (col("received_at") == col("in_force_at"))
    status = (
        when(is_loaded, "loaded")
        .when(col("reason").isNull(), "superseded")
        .otherwise("rejected")
    )
    rows_loaded = when(is_loaded, col("kept")).otherwise(0)
    file_status = when(col("rows_read").isNotNull(), "read").otherwise(col("status"))
    return ImportReport(
        deliveries.select(
            *DELIVERY_KEY, lit(EXPORT_FEED), status, "ignored", rows_loaded
        ).toDF(*_OUTCOME_COLUMNS),
        audit.filter(is_file)
        .select(*DELIVERY_KEY, lit(EXPORT_FEED), "file_name", file_status)
        .toDF(*_FILE_COLUMNS),
    )

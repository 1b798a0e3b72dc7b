"""Load jobs for the raw scrobble table.

Each job commits once, so loaded rows, quarantined records and watermarks become visible atomically.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from spinledger import schemas
from spinledger.operators import scrobbles
from spinledger.plans.export_load import raw_exports
from spinledger.plans.steps import append_unseen, run_concurrently
from spinledger.schemas import BATCH_KEY, RAW_EXPORTS, RAW_SCROBBLES
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Transaction, Version, Warehouse

WATERMARKS = "scrobble_watermarks"
REJECTED_BATCHES = "rejected_scrobble_batches"
REJECTED_RECORDS = "rejected_scrobble_records"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCounts:
    batches: int
    rejected_batches: int
    rows_read: int


@dataclass(frozen=True)
class LoadReport(BatchCounts):
    rows_stored: int


def raw_scrobbles(version: Version) -> DataFrame:
    """Read the raw scrobble table, which is empty before the first load."""
    return version.read(RAW_SCROBBLES, schemas.SCROBBLES)


def current_watermarks(version: Version) -> DataFrame:
    """Compute each listener's watermark incrementally from the stored watermarks and the rows appended since."""
    appended_rows = version.appended_since(WATERMARKS, RAW_SCROBBLES)
    if appended_rows is None:
        return scrobbles.compute_watermarks(raw_scrobbles(version))
    return scrobbles.compute_watermarks(appended_rows, version.read(WATERMARKS))


def load_scrobbles(warehouse: Warehouse, landed_records: DataFrame) -> LoadReport:
    """Create the raw table from landed batches if it is missing; otherwise append records past the watermarks."""
    with warehouse.change() as change:
        counts = (
            append_incremental(change, landed_records)
            if RAW_SCROBBLES in change
            else _bootstrap(change, landed_records)
        )
    report = LoadReport(**vars(counts), rows_stored=raw_scrobbles(change).count())
    log.info("loaded scrobbles: %s", report)
    return report


def _bootstrap(change: Transaction, landed_records: DataFrame) -> BatchCounts:
    records = scrobbles.flatten(landed_records)
    with Scratch(change.spark) as scratch:
        batches = scratch.keep(scrobbles.summarise_batches(records))
        return _append_and_quarantine(
            change,
            records,
            batches,
            scrobbles.select_initial_rows(records, batches),
            worth_writing=lit(True),
        )


def append_incremental(change: Transaction, landed_records: DataFrame) -> BatchCounts:
    """Apply each listener's batches in arrival order, appending records newer than the watermark as of each batch."""
    records = scrobbles.flatten(landed_records)
    watermarks = current_watermarks(change)
    with Scratch(change.spark) as scratch:
        batches = scratch.keep(
            scrobbles.with_watermark(scrobbles.summarise_batches(records), watermarks)
        )
        has_new_rows = scrobbles.is_after("watermark", time="newest_ts")
        return _append_and_quarantine(
            change,
            records,
            batches,
            scrobbles.select_incremental_rows(records, batches),
            worth_writing=has_new_rows,
        )


def _append_and_quarantine(
    change: Transaction,
    records: DataFrame,
    batches: DataFrame,
    rows: DataFrame,
    worth_writing: Column,
) -> BatchCounts:
    """Append `rows` if any accepted batch satisfies the `worth_writing` predicate, and quarantine rejected batches."""
    is_accepted = col("malformed") == 0
    num_batches, num_rejected, num_to_write, rows_read = batches.agg(
        count("*"),
        count_if(~is_accepted),
        count_if(is_accepted & worth_writing),
        F.sum("rows_read"),
    ).first()
    steps = []
    if num_to_write:
        steps.append(partial(_append_raw, change, rows))
    if num_rejected:
        log.warning(
            "%d batches were rejected; see the table %s in %s",
            num_rejected,
            REJECTED_BATCHES,
            change.root,
        )
        rejected_records = scrobbles.select_rejected_records(records, batches)
        steps.append(
            partial(
                append_unseen, change, REJECTED_BATCHES, rejected_records, BATCH_KEY
            )
        )
    if RAW_SCROBBLES not in change:
        change.create(RAW_EXPORTS, raw_exports(change).schema)
    run_concurrently(change.spark, *steps)
    return BatchCounts(num_batches, num_rejected, rows_read or 0)


def _append_raw(change: Transaction, rows: DataFrame) -> None:
    change.append(RAW_SCROBBLES, rows)
    change.replace(WATERMARKS, current_watermarks(change))
    change.mark_built_from(WATERMARKS, RAW_SCROBBLES)


def merge_late_scrobbles(warehouse: Warehouse, landed_records: DataFrame) -> DataFrame:
    """Upsert landed records into the raw table by natural key, and return the table with a `change` column.

    This recovers late-arriving records dropped by the watermark, but rewrites the whole table, so it suits
    occasional backfills. Malformed records are quarantined individually and do not block the rest of their batch.
    """
    records = scrobbles.flatten(landed_records)
    malformed = scrobbles.with_rejection_reason(
        records.filter(scrobbles.is_malformed())
    )
    with Scratch(warehouse.spark) as scratch, warehouse.change() as change:
        merged = scrobbles.merge_by_key(
            raw_scrobbles(change),
            scratch.keep(scrobbles.select_latest_versions(records)),
        )
        run_concurrently(
            warehouse.spark,
            lambda: change.replace(RAW_SCROBBLES, merged),
            lambda: append_unseen(change, REJECTED_RECORDS, malformed, BATCH_KEY),
        )
        written_rows = change.read(RAW_SCROBBLES)
        change.hide_column(RAW_SCROBBLES, "change")
    return written_rows

"""Load job for the raw export table: a listener's latest valid delivery replaces all their rows.

The cost of accepting deliveries scales with their size, while a rewrite scales with the whole table. The
steps are separate so that a stream can accept frequently and rewrite rarely. `raw_exports` includes accepted
deliveries whether or not the table has been rewritten.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from spinledger import schemas
from spinledger.operators import exports
from spinledger.operators.joins import (
    null_safe_join,
    split_by_bloom_filter,
    bloom_anti_join,
)
from spinledger.plans.steps import append_unseen, run_concurrently
from spinledger.schemas import DELIVERY_KEY, RAW_EXPORTS
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Transaction, Version, Warehouse

ACCEPTED_DELIVERIES = "accepted_deliveries"
INCOMING_EXPORTS = "incoming_exports"
REJECTED_DELIVERIES = "rejected_deliveries"
FILE_LOG = "export_file_log"

_DELIVERY_SCHEMA = "listener_id bigint, received_at timestamp_ntz"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Export load result. `files` has one row per delivered file, with counts of records read and their outcomes."""

    files: DataFrame
    rows_stored: int


def current_deliveries(version: Version) -> DataFrame:
    """Return the time at which each listener's latest accepted delivery was received."""
    return exports.get_latest_deliveries(
        version.read(ACCEPTED_DELIVERIES, _DELIVERY_SCHEMA)
    )


def raw_exports(version: Version) -> DataFrame:
    """Read the raw exports with all accepted deliveries applied. The feed is optional: a missing table is empty."""
    stored_rows = version.read(RAW_EXPORTS, schemas.EXPORTS)
    if INCOMING_EXPORTS not in version:
        return exports.as_raw_table(stored_rows)
    pending_deliveries = version.appended_since(RAW_EXPORTS, ACCEPTED_DELIVERIES)
    latest_deliveries = exports.get_latest_deliveries(
        version.read(ACCEPTED_DELIVERIES)
        if pending_deliveries is None
        else pending_deliveries
    )
    unchanged_rows = bloom_anti_join(
        stored_rows, latest_deliveries.select("listener_id")
    )
    incoming_rows = null_safe_join(
        version.read(INCOMING_EXPORTS), latest_deliveries, DELIVERY_KEY, "left_semi"
    )
    return exports.as_raw_table(unchanged_rows).unionByName(
        exports.as_raw_table(incoming_rows)
    )


def accept_deliveries(
    change: Transaction, files: DataFrame, scratch: Scratch
) -> DataFrame:
    """Validate whole deliveries, quarantine invalid ones, and accept those newer than the listener's current one.

    Returns the per-file audit, which is readable only for the lifetime of `scratch`.
    """
    parsed = scratch.keep(exports.parse_files(files))
    validated = scratch.keep(
        exports.choose_deliveries(
            exports.validate_deliveries(parsed), current_deliveries(change)
        )
    )
    num_accepted, num_rejected = validated.agg(
        count_if("chosen"), count("reason")
    ).first()

    audit = exports.audit_files(parsed)
    steps = [partial(append_unseen, change, FILE_LOG, audit, exports.FILE_KEY)]
    if num_accepted:
        accepted_keys = validated.filter("chosen").select(*DELIVERY_KEY)
        steps.append(partial(change.append, ACCEPTED_DELIVERIES, accepted_keys))
        steps.append(
            partial(
                change.append,
                INCOMING_EXPORTS,
                exports.get_loadable_rows(parsed, accepted_keys),
            )
        )
    if num_rejected:
        log.warning(
            "%d deliveries are unsound; see the table %s in %s",
            num_rejected,
            REJECTED_DELIVERIES,
            change.root,
        )
        rejection_reasons = validated.filter(col("reason").isNotNull()).drop("chosen")
        candidate_files, _ = split_by_bloom_filter(
            files, rejection_reasons.select(*DELIVERY_KEY)
        )
        rejected_files = null_safe_join(
            candidate_files, rejection_reasons, DELIVERY_KEY
        )
        steps.append(
            partial(
                append_unseen, change, REJECTED_DELIVERIES, rejected_files, DELIVERY_KEY
            )
        )
    run_concurrently(change.spark, *steps)
    return audit


def rewrite_exports(change: Transaction) -> None:
    """Rewrite the raw export table if deliveries were accepted since it was last written."""
    if INCOMING_EXPORTS in change:
        change.replace(RAW_EXPORTS, raw_exports(change))
        change.mark_built_from(RAW_EXPORTS, ACCEPTED_DELIVERIES)
        change.forget(INCOMING_EXPORTS)


def load_exports(warehouse: Warehouse, files: DataFrame) -> ExportReport:
    """Refresh the raw export table from delivered files. Readers see the old table until the job commits."""
    with Scratch(warehouse.spark) as scratch, warehouse.change() as change:
        accept_deliveries(change, files, scratch)
        rewrite_exports(change)
    file_log = change.read(FILE_LOG).join(
        files.select(*exports.FILE_KEY), list(exports.FILE_KEY), "left_semi"
    )
    report = ExportReport(file_log, raw_exports(change).count())
    log.info("loaded exports: %d rows stored", report.rows_stored)
    return report

"""Streaming versions of the extract and load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spinledger import schemas
from spinledger.operators import runs
from spinledger.operators.joins import null_safe_join
from spinledger.plans import export_load, scrobble_load, transform
from spinledger.plans.compact import compact_when_due
from spinledger.plans.steps import run_concurrently
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Transaction, Version, Warehouse
from spinledger.streaming.runner import StreamJob
from spinledger.streaming.state import first_sightings

COMPLETE_RUNS = "complete_runs"
PENDING_PAGES = "waiting_pages"

_COMPLETE_RUN_SCHEMA = "listener_id bigint, run_at timestamp_ntz, pages bigint, records bigint, min_uts bigint, max_uts bigint"


def _load_batches(change: Transaction, landed: DataFrame) -> None:
    with Scratch(change.spark) as scratch:
        scrobble_load.append_incremental(change, scratch.keep(landed))


def _refresh_and_compact(warehouse: Warehouse) -> None:
    transform.refresh_models(warehouse)
    compact_when_due(warehouse)


# Loads each landed batch's rows newer than the listener's watermark, then refreshes the staging table and marts.
INCREMENTAL_REFRESH = StreamJob(
    "incremental_refresh",
    schemas.LANDED_SCROBBLES,
    store=_load_batches,
    settle=_refresh_and_compact,
    settle_every=1,
)


def _accept_deliveries(change: Transaction, files: DataFrame) -> None:
    with Scratch(change.spark) as scratch:
        export_load.accept_deliveries(change, scratch.keep(files), scratch)


def _rewrite_exports(warehouse: Warehouse) -> None:
    with warehouse.change() as change:
        export_load.rewrite_exports(change)


# Replaces a listener's export rows whenever a valid delivery arrives that is newer than the current one.
EXPORT_REFRESH = StreamJob(
    "export_refresh",
    schemas.EXPORT_FILES,
    store=_accept_deliveries,
    settle=_rewrite_exports,
)


def export_status(version: Version) -> DataFrame:
    """Return each listener's current delivery (null if none was accepted) and export history totals."""
    totals = (
        export_load.raw_exports(version)
        .groupBy("listener_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("ms_played").alias("ms_total"),
            F.max("played_at").alias("last_played_at"),
        )
    )
    current_deliveries = export_load.current_deliveries(version)
    return current_deliveries.join(totals, "listener_id", "full").fillna(
        0, ["row_count", "ms_total"]
    )


def _deduplicate_valid_pages(pages: DataFrame) -> DataFrame:
    summaries = runs.summarise_pages(runs.parse_pages(pages).filter("good"))
    return first_sightings(summaries, summaries.columns)


def _write_completed_runs(change: Transaction, pages: DataFrame) -> None:
    """Append newly completed runs and buffer the new pages of incomplete ones. Only runs with new pages are checked.

    Pages are deduplicated upstream and the page that completes a run is never stored, so no run can complete twice.
    """
    with Scratch(change.spark) as scratch:
        pages = scratch.keep(pages)
        affected_runs = pages.select(*schemas.RUN_KEY).distinct()
        pending_pages = null_safe_join(
            change.read(PENDING_PAGES, pages.schema),
            affected_runs,
            schemas.RUN_KEY,
            "left_semi",
        )
        complete_runs = scratch.keep(
            runs.find_complete_runs(pages.unionByName(pending_pages))
        )
        run_concurrently(
            change.spark,
            lambda: change.append(COMPLETE_RUNS, complete_runs),
            lambda: change.append(
                PENDING_PAGES,
                null_safe_join(pages, complete_runs, schemas.RUN_KEY, "left_anti"),
            ),
        )


def _drop_released_pages(warehouse: Warehouse) -> None:
    with warehouse.change() as change:
        if len(change.folders(PENDING_PAGES)) > 1:
            pending_pages = null_safe_join(
                change.read(PENDING_PAGES),
                released_runs(change),
                schemas.RUN_KEY,
                "left_anti",
            )
            change.replace(PENDING_PAGES, pending_pages)


# Assembles runs from out-of-order pages and emits each run once all its required pages have arrived.
EXTRACT_RUNS = StreamJob(
    "extract_runs",
    schemas.API_PAGES,
    track=_deduplicate_valid_pages,
    store=_write_completed_runs,
    settle=_drop_released_pages,
)


def released_runs(version: Version) -> DataFrame:
    """Return one row per complete run, with its page count, record count and time range."""
    return version.read(COMPLETE_RUNS, _COMPLETE_RUN_SCHEMA)

"""End-to-end pipelines: the daily refresh and a full rebuild from the sources.

Each step is idempotent and commits independently, so an interrupted pipeline can simply be rerun.
Scheduling is left to the cluster's scheduler.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spinledger import schemas
from spinledger.plans import extract, publish, scrobble_load, transform
from spinledger.plans.compact import compact_when_due
from spinledger.plans.export_load import load_exports
from spinledger.plans.steps import run_concurrently, with_retry
from spinledger.sources.pages import PagedSource, lower_bounds
from spinledger.sources.warehouse import Warehouse

RETRIES = 1
RETRY_DELAY_SECONDS = 300

_LOADED_NOTE = "loaded_landing_folders"


@dataclass(frozen=True)
class RefreshReport:
    extracted: extract.ExtractReport
    loaded: scrobble_load.BatchCounts
    published: bool


def register_raw_tables(
    warehouse: Warehouse, scrobbles: str | None = None, exports: str | None = None
) -> None:
    """Initialise a warehouse from existing raw Parquet tables without moving or modifying them."""
    with warehouse.change() as change:
        if change.tables:
            raise FileExistsError(f"{warehouse.root} has tables already")
        if scrobbles:
            change.attach(schemas.RAW_SCROBBLES, scrobbles, schemas.SCROBBLES)
        if exports:
            change.attach(schemas.RAW_EXPORTS, exports, schemas.EXPORTS)


def extract_incremental(
    source: PagedSource, landing: Warehouse, warehouse: Warehouse
) -> extract.ExtractReport:
    """Extract incrementally, with lower bounds derived from the warehouse's watermarks."""
    return extract.extract(
        source,
        landing,
        lower_bounds(scrobble_load.current_watermarks(warehouse.current())),
    )


def load_landing(landing: Warehouse, warehouse: Warehouse) -> scrobble_load.BatchCounts:
    """Load the landing files this warehouse has not yet processed, applying each listener's runs in order."""
    landing_version = landing.current()
    with warehouse.change() as change:
        counts = scrobble_load.append_incremental(
            change,
            extract.read_landed_batches(
                landing_version, change.notes.get(_LOADED_NOTE, ())
            ),
        )
        change.notes[_LOADED_NOTE] = landing_version.folders(extract.RECORDS)
    return counts


def daily_refresh(
    source: PagedSource,
    landing: Warehouse,
    warehouse: Warehouse,
    listeners: DataFrame,
    destination: str | None = None,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> RefreshReport:
    """Extract, load, transform and publish. Each step starts only after the previous one succeeds.

    Failed runs and rejected batches are reported and do not block other listeners. A final step compacts
    the small files from daily loads once enough have accumulated.
    """
    run_step = partial(with_retry, retries=retries, delay_seconds=retry_delay_seconds)
    extracted = run_step(
        "extract", lambda: extract_incremental(source, landing, warehouse)
    )
    loaded = run_step("load", lambda: load_landing(landing, warehouse))
    run_step("transform", lambda: transform.refresh_models(warehouse))
    published = run_step(
        "publish", lambda: publish.publish(warehouse, listeners, destination)
    )
    run_step("compact", lambda: compact_when_due(warehouse))
    return RefreshReport(extracted, loaded, published)


def rebuild_from_sources(
    source: PagedSource,
    export_files: DataFrame | None,
    landing: Warehouse,
    warehouse: Warehouse,
) -> RefreshReport:
    """Populate an empty warehouse with both raw tables and all models. Export files are optional."""
    steps = [partial(extract.extract, source, landing)]
    if export_files is not None:
        steps.append(partial(load_exports, warehouse, export_files))
    extracted = run_concurrently(warehouse.spark, *steps)[0]
    loaded = load_landing(landing, warehouse)
    transform.build_models(warehouse)
    return RefreshReport(extracted, loaded, published=False)

"""Extract job: write a paginated source's complete runs to the landing zone as JSON and report failed runs.

The landing zone is a separate warehouse with two tables, both partitioned by day: `records` holds the JSON
files and `runs` holds each run's status. Runs share files, since one file per run would mean millions a day.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.operators.joins import null_safe_join
from spinledger.plans.steps import run_concurrently
from spinledger.schemas import BATCH_KEY, RUN_KEY
from spinledger.sources.landing import nest_records, flatten_records
from spinledger.sources.pages import PagedSource
from spinledger.sources.scratch import Scratch
from spinledger.sources.warehouse import Transaction, Version, Warehouse

RECORDS = "records"
RUNS = "runs"
_PARTITION_COLUMN = "landed_on"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    landed_runs: int
    failed_runs: int


def extract(
    source: PagedSource, landing: Warehouse, bounds: DataFrame | None = None
) -> ExtractReport:
    """Write each complete run to the landing zone, overwriting its previous output. Failed runs write no records."""
    with Scratch(landing.spark) as scratch, landing.change() as change:
        extraction = source.extract(scratch, bounds)
        runs = extraction.audit.withColumn(
            _PARTITION_COLUMN, col("run_at").cast("date")
        )
        records = flatten_records(extraction.records).withColumn(
            _PARTITION_COLUMN, col("landed_at").cast("date")
        )
        landed_keys = (
            runs.filter(col("status") != "failed").select(*RUN_KEY).toDF(*BATCH_KEY)
        )

        status_counts, days = Counter(), set()
        for day, status, count in (
            runs.groupBy(_PARTITION_COLUMN, "status").count().collect()
        ):
            status_counts[status] += count
            days.add(day)

        change.create(RECORDS, records.schema, _PARTITION_COLUMN, "json")
        change.create(RUNS, runs.schema, _PARTITION_COLUMN)
        rerun_days = _days_with_reruns(change, days, runs)
        run_concurrently(
            landing.spark,
            lambda: _upsert_partitions(
                change, RECORDS, rerun_days, landed_keys, records
            ),
            lambda: _upsert_partitions(
                change, RUNS, rerun_days, runs.select(*RUN_KEY), runs
            ),
        )
    num_failed = status_counts.pop("failed", 0)
    if num_failed:
        log.warning(
            "%d runs failed and landed nothing; see the table %s in %s",
            num_failed,
            RUNS,
            landing.root,
        )
    return ExtractReport(status_counts.total(), num_failed)


def _days_with_reruns(
    change: Transaction, days: set[date], runs: DataFrame
) -> set[date]:
    existing_runs = change.read(RUNS).filter(col(_PARTITION_COLUMN).isin(days))
    return {
        day
        for (day,) in null_safe_join(
            existing_runs, runs.select(*RUN_KEY), RUN_KEY, "left_semi"
        )
        .select(_PARTITION_COLUMN)
        .distinct()
        .collect()
    }


def _upsert_partitions(
    change: Transaction,
    table_name: str,
    days: set[date],
    keys: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Upsert `new_rows` by `keys`. Only the partitions for `days` are rewritten, so loads do not reread the others."""
    existing_rows = change.read(table_name).filter(col(_PARTITION_COLUMN).isin(days))
    unchanged_rows = null_safe_join(existing_rows, keys, keys.columns, "left_anti")
    change.replace_partitions(table_name, days, new_rows.unionByName(unchanged_rows))


def read_landed_batches(
    landing: Version, processed_folders: Sequence[str] = ()
) -> DataFrame:
    """Read records from the landing zone, skipping `processed_folders`."""
    return nest_records(landing.read_beyond(RECORDS, processed_folders))

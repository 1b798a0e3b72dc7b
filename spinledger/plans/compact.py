"""Maintenance job: compact the small files created by frequent loads, without changing the table's data."""

import logging
from dataclasses import dataclass

from spinledger.plans import transform
from spinledger.schemas import RAW_SCROBBLES
from spinledger.sources.files import HadoopFileSystem
from spinledger.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """Compaction result. The table no longer references the `replaced` folders, but older versions still may."""

    files_merged: int
    replaced: list[str]


def compact(
    warehouse: Warehouse,
    table_name: str = RAW_SCROBBLES,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_folders: int = 1,
) -> CompactionReport:
    """Rewrite folders whose average file size is at most half the target, if there are at least `min_folders`.

    Other folders are not read, so the cost scales with the data loaded since the last compaction. Up-to-date
    watermarks and models are not invalidated. The table must be unpartitioned and have a `listener_id` column.
    """
    with warehouse.change() as change:
        if table_name in change and change.tables[table_name].partition_by:
            raise ValueError(
                f"{table_name} is partitioned; its partitions are merged by the job that writes them"
            )
        locations = {
            folder: change.location(folder) for folder in change.folders(table_name)
        }
        sizes = {
            folder: HadoopFileSystem(change.spark, path).data_size(path)
            for folder, path in locations.items()
        }
        small_folders = {
            folder: size
            for folder, size in sizes.items()
            if size.bytes <= size.files * target_file_bytes / 2
        }
        num_input_files = sum(size.files for size in small_folders.values())
        num_output_files = max(
            round(
                sum(size.bytes for size in small_folders.values()) / target_file_bytes
            ),
            1,
        )
        if len(small_folders) < min_folders or num_input_files <= num_output_files:
            return CompactionReport(0, [])
        df = change.read_beyond(table_name, list(sizes.keys() - small_folders.keys()))
        # Round-robin repartitioning produces evenly sized files even when the data is skewed by listener.
        change.merge_folders(
            table_name,
            list(small_folders),
            df.repartition(num_output_files),
            sort_by="listener_id",
        )
    report = CompactionReport(
        num_input_files, [locations[folder] for folder in small_folders]
    )
    log.info(
        "merged %d files of %s into %d", num_input_files, table_name, num_output_files
    )
    return report


def compact_when_due(warehouse: Warehouse) -> None:
    """Compact the raw scrobbles once enough folders hold small files. Runs last in jobs that append frequently."""
    if len(warehouse.current().folders(RAW_SCROBBLES)) >= transform.MOST_FOLDERS:
        compact(warehouse, min_folders=transform.MOST_FOLDERS)

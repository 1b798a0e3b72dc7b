from pathlib import Path

import pytest

from spinledger import schemas
from spinledger.plans.compact import compact
from spinledger.plans.scrobble_load import WATERMARKS, load_scrobbles
from spinledger.plans.transform import build_models, find_stale_models
from spinledger.schemas import RAW_SCROBBLES, STAGED_PLAYS
from spinledger.sources.warehouse import Warehouse
from tests import made_up
from tests.made_up import make_batch, record, make_scrobble
from tests.support import SimulatedJobFailure, collect_sorted_rows, fail_before_commit


def load(warehouse, *timestamps):
    rows = make_batch(1, "2025-04-01", *map(record, timestamps))
    load_scrobbles(
        warehouse, made_up.table(warehouse.spark, schemas.LANDED_SCROBBLES, rows)
    )


def test_compaction_preserves_rows_models_and_watermarks(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(
            RAW_SCROBBLES,
            made_up.table(spark, schemas.SCROBBLES, [make_scrobble(2, None, "")] * 2),
        )
    for timestamp in (100, 200):
        load(warehouse, timestamp, timestamp)
    build_models(warehouse, only=[STAGED_PLAYS])
    version_before = warehouse.current()
    rows_before = collect_sorted_rows(warehouse.read(RAW_SCROBBLES))
    with fail_before_commit(), pytest.raises(SimulatedJobFailure):
        compact(warehouse)
    assert warehouse.current() == version_before

    assert len(compact(warehouse).replaced) == 3 and compact(warehouse).replaced == []
    assert (
        collect_sorted_rows(warehouse.read(RAW_SCROBBLES))
        == rows_before
        == collect_sorted_rows(version_before.read(RAW_SCROBBLES))
    )
    assert len(warehouse.read(RAW_SCROBBLES).inputFiles()) == 1
    assert warehouse.current().is_current(WATERMARKS, RAW_SCROBBLES)
    assert find_stale_models(warehouse.current(), [STAGED_PLAYS]) == []

    load(warehouse, 200, 300)
    assert collect_sorted_rows(
        warehouse.current()
        .appended_since(STAGED_PLAYS, RAW_SCROBBLES)
        .select("played_at_ts")
    ) == [(300,)]


def test_compaction_skips_large_files_and_cleanup_deletes_only_current_run_dirs(
    spark, warehouse
):
    def append(target: Warehouse, num_rows: int, num_files: int) -> Path:
        noise_df = spark.range(0, num_rows, 1, num_files).selectExpr(
            "0L AS listener_id", "xxhash64(id) AS noise"
        )
        with target.change() as txn:
            txn.append("log", noise_df)
        return Path(txn.location(txn.folders("log")[-1]))

    earlier_run = Warehouse(spark, warehouse.root)
    large_file_dir = append(earlier_run, 9000, 1)
    earlier_run_dir = append(earlier_run, 6000, 6)
    current_run_dir = append(warehouse, 6000, 6)
    assert compact(warehouse, "log", 40_000, min_folders=3).replaced == []
    assert sorted(compact(warehouse, "log", 40_000).replaced) == [
        str(earlier_run_dir),
        str(current_run_dir),
    ]
    warehouse.free_own_folders()
    assert (
        large_file_dir.exists(),
        earlier_run_dir.exists(),
        current_run_dir.exists(),
    ) == (True, True, False)
    assert warehouse.unused_folders(1) == [str(earlier_run_dir)]
    assert (len(warehouse.read("log").inputFiles()), warehouse.read("log").count()) == (
        1 + 3,
        21_000,
    )

import shutil
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from spinledger.sources import scratch
from spinledger.sources.warehouse import TableNotFoundError, Warehouse
from tests import made_up
from tests.support import SimulatedJobFailure, collect_sorted_rows, fail_before_commit

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_multi_table_commit_is_atomic_and_old_snapshots_stay_readable(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("a", spark.range(1))
        txn.replace("b", spark.range(2))
    old_snapshot = warehouse.current()
    with warehouse.change() as txn:
        txn.append("a", spark.range(3))
        txn.replace("b", spark.range(5))
        assert (txn.read("a").count(), warehouse.read("a").count()) == (4, 1)
    assert [
        snapshot.read(name).count()
        for snapshot in (old_snapshot, warehouse.current())
        for name in "ab"
    ] == [1, 2, 4, 5]


def test_failed_or_empty_transaction_creates_no_version(spark, warehouse):
    with fail_before_commit(), pytest.raises(
        SimulatedJobFailure
    ), warehouse.change() as txn:
        txn.replace("a", spark.range(1))
    with warehouse.change():
        pass
    assert warehouse.current().number == 0
    assert warehouse.read("a", "id bigint").collect() == []
    with pytest.raises(TableNotFoundError):
        warehouse.read("a")


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as outer_txn:
        outer_txn.replace("a", spark.range(1))
        with warehouse.change() as inner_txn:
            inner_txn.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    def create_df(*rows):
        return made_up.table(spark, "month date, n int", rows)

    with warehouse.change() as txn:
        txn.replace(
            "t",
            create_df((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3), (None, 4)),
            partition_by="month",
        )
        txn.replace_partitions("t", [FEBRUARY, MARCH], create_df((FEBRUARY, 5)))
    assert collect_sorted_rows(warehouse.read("t")) == [
        (None, 4),
        (JANUARY, 1),
        (FEBRUARY, 5),
    ]


def test_incremental_read_returns_appended_rows_until_source_is_overwritten(
    spark, warehouse
):
    with warehouse.change() as txn:
        txn.append("source", spark.range(2))
        txn.replace("derived", txn.read("source"))
        txn.mark_built_from("derived", "source")
        assert txn.is_current("derived", "source")
        txn.append("source", spark.range(7, 8))
        assert not txn.is_current("derived", "source")
        assert collect_sorted_rows(txn.appended_since("derived", "source")) == [(7,)]
        txn.replace("source", spark.range(2))
        assert txn.appended_since("derived", "source") is None


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    with warehouse.change() as txn:
        txn.replace(
            "t",
            made_up.table(spark, "month date, n int", [(JANUARY, 1)]),
            partition_by="month",
        )
    copied_df = Warehouse(
        spark, shutil.copytree(warehouse.root, tmp_path / "elsewhere")
    ).read("t")
    assert collect_sorted_rows(copied_df) == [(JANUARY, 1)]
    assert all("/elsewhere/" in path for path in copied_df.inputFiles())


def test_lists_unreferenced_dirs_from_expired_versions_and_failed_jobs(
    spark, warehouse
):
    for i in range(3):
        with warehouse.change() as txn:
            txn.replace(
                "t",
                made_up.table(spark, "month date, n int", [(JANUARY, i)]),
                partition_by="month",
            )
            txn.append("log", spark.range(1))
    with fail_before_commit(), pytest.raises(
        SimulatedJobFailure
    ), warehouse.change() as txn:
        txn.append("log", spark.range(1))
    unreferenced_dirs = [
        path.removeprefix(warehouse.root).partition("-")[0]
        for path in warehouse.unused_folders(2)
    ]
    assert unreferenced_dirs == ["/log/write=v4", "/t/write=v1"]


def test_scratch_writes_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    session_scoped_df = scratch.keep(spark.range(3))
    with scratch.Scratch(spark) as scratch_space:
        scratch_file = Path(
            urlparse(scratch_space.keep(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(
            urlparse(scratch.get_checkpoint_dir(spark)).path
        )
    assert not scratch_file.exists()
    assert session_scoped_df.count() == 3


def session_without_shared_folder(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_without_shared_folder(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    scratch.get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()

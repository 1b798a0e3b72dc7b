from datetime import date
from unittest import mock

import pytest

from spinledger import schemas
from spinledger.operators import marts
from spinledger.operators.staging import stage_plays, with_month
from spinledger.plans import transform
from spinledger.plans.daily import register_raw_tables
from spinledger.plans.export_load import load_exports, raw_exports
from spinledger.plans.scrobble_load import load_scrobbles, raw_scrobbles
from spinledger.plans.transform import (
    ModelSettings,
    build_models,
    read_model,
    refresh_models,
    find_stale_models,
)
from spinledger.queries import models_sql
from spinledger.queries.inputs import create_seeded_warehouse
from spinledger.schemas import LISTENING_DURATION, STAGED_PLAYS, TOP_ARTISTS, TOP_TRACKS
from spinledger.session import session_settings
from spinledger.sources.dataset import Dataset
from spinledger.sources.warehouse import Transaction, TableNotFoundError
from tests import made_up
from tests.made_up import (
    at,
    make_batch,
    make_delivery,
    make_export,
    listen,
    record,
    make_scrobble,
    seconds,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_same_rows,
    failing,
    get_file_mtimes,
    count_operator_output_rows,
    count_shuffled_rows,
    count_rows_written,
    shuffles_per_table,
    fail_before_commit,
)


@pytest.fixture
def loaded(spark, warehouse, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    register_raw_tables(
        warehouse, dataset.path("stored_scrobbles"), dataset.path("stored_exports")
    )
    return warehouse


def load(warehouse, listener_id, *timestamps):
    rows = make_batch(
        listener_id, "2025-05-01", *(record(seconds(ts)) for ts in timestamps)
    )
    load_scrobbles(
        warehouse, made_up.table(warehouse.spark, schemas.LANDED_SCROBBLES, rows)
    )


def assert_matches_full_rebuild(warehouse, **timezones):
    version = warehouse.current()
    plays_df = stage_plays(raw_scrobbles(version), raw_exports(version), **timezones)
    assert find_stale_models(version) == []
    assert_same_rows(read_model(version, STAGED_PLAYS), with_month(plays_df))
    for name, mart in transform.MARTS.items():
        assert_same_rows(read_model(version, name), mart.build(plays_df))


def test_export_table_is_optional_but_empty_warehouse_raises(
    spark, warehouse, awkward_tables
):
    with pytest.raises(TableNotFoundError):
        build_models(warehouse)
    register_raw_tables(
        warehouse, Dataset(spark, awkward_tables).path("stored_scrobbles")
    )
    build_models(warehouse, only=[STAGED_PLAYS])
    assert warehouse.read(STAGED_PLAYS).select("source").distinct().collect() == [
        (schemas.SCROBBLE_FEED,)
    ]


def test_export_timezone_is_configurable(spark):
    exports_df = made_up.table(
        spark, schemas.EXPORTS, [make_export(1, "2024-01-31 23:30")]
    )
    play = stage_plays(
        made_up.table(spark, schemas.SCROBBLES, []),
        exports_df,
        export_zone="Europe/Berlin",
    ).first()
    assert play[4:7] == (
        seconds("2024-01-31 23:30"),
        at("2024-02-01 00:30"),
        date(2024, 2, 1),
    )


def test_views_are_not_materialized_and_settings_persist(loaded):
    build_models(
        loaded,
        ModelSettings(views=[STAGED_PLAYS, TOP_TRACKS], scrobble_zone="Asia/Tokyo"),
    )
    load(loaded, 1, "2025-04-30 16:00")
    refresh_models(loaded)
    assert {name for name in transform.MODELS if name in loaded.current()} == {
        TOP_ARTISTS,
        LISTENING_DURATION,
    }
    assert_matches_full_rebuild(loaded, scrobble_zone="Asia/Tokyo")

    build_models(
        loaded, ModelSettings(views=[STAGED_PLAYS, TOP_TRACKS]), only=[TOP_ARTISTS]
    )
    assert find_stale_models(loaded.current()) == [LISTENING_DURATION]
    with pytest.raises(ValueError, match="top_genres"):
        build_models(loaded, ModelSettings(views=["top_genres"]))


def test_failed_model_keeps_its_table_and_blocks_only_downstream_models(loaded):
    build_models(loaded)
    load(loaded, 1, "2025-04-30 16:00")
    version_before = loaded.current()
    with failing(
        Transaction, "replace", lambda _, name, *args: name == STAGED_PLAYS
    ), pytest.raises(SimulatedJobFailure):
        build_models(loaded)
    assert loaded.current() == version_before

    with failing(
        Transaction, "replace", lambda _, name, *args: name == TOP_TRACKS
    ), pytest.raises(ExceptionGroup):
        build_models(loaded)
    assert loaded.current().tables[TOP_TRACKS] == version_before.tables[TOP_TRACKS]
    assert find_stale_models(loaded.current()) == [TOP_TRACKS]

    load(loaded, 1, "2025-04-30 17:00")
    refresh_models(loaded)
    assert_matches_full_rebuild(loaded)


def test_mart_is_never_built_from_stale_plays(loaded):
    build_models(loaded)
    load(loaded, 1, "2025-04-30 16:00")
    build_models(loaded, only=[TOP_ARTISTS])
    refresh_models(loaded)
    assert_matches_full_rebuild(loaded)


@pytest.mark.parametrize("rewrite_months", [False, True])
def test_refresh_writes_only_affected_partitions_and_recovers_from_failure(
    loaded, rewrite_months
):
    build_models(loaded)
    load(loaded, 1, "2025-03-25 20:00", "2025-03-25 20:00", "2025-03-31 22:30")
    version_before = loaded.current()
    mtimes_before = get_file_mtimes(loaded.root)
    with fail_before_commit(), pytest.raises(SimulatedJobFailure):
        refresh_models(loaded, rewrite_months=rewrite_months)
    for _ in range(2):
        refresh_models(loaded, rewrite_months=rewrite_months)

    def diff_month_partitions(version, other_version):
        return {
            folder[-10:]
            for folder in set(version.folders(STAGED_PLAYS))
            - set(other_version.folders(STAGED_PLAYS))
        }

    version_after = loaded.current()
    assert version_after.number == version_before.number + 1
    assert diff_month_partitions(version_after, version_before) == {
        "2025-03-01",
        "2025-04-01",
    }
    assert diff_month_partitions(version_before, version_after) == (
        {"2025-03-01"} if rewrite_months else set()
    )
    assert mtimes_before.items() <= get_file_mtimes(loaded.root).items()
    assert_matches_full_rebuild(loaded)


def test_refresh_rebuilds_after_exports_are_replaced(spark, loaded):
    build_models(loaded)
    load_exports(
        loaded,
        made_up.table(
            spark, schemas.EXPORT_FILES, make_delivery(1, "2025-05-01", [listen()])
        ),
    )
    refresh_models(loaded)
    assert_matches_full_rebuild(loaded)


def test_one_new_scrobble_writes_one_row_to_each_model(loaded):
    build_models(loaded)
    load(loaded, 1, "2025-03-25 20:00")
    mtimes_before = get_file_mtimes(loaded.root)
    refresh_models(loaded)
    assert count_rows_written(loaded.root, mtimes_before) == {
        STAGED_PLAYS: 1,
        **{f"{name}_changes": 1 for name in transform.MARTS},
    }
    assert_matches_full_rebuild(loaded)
    with pytest.raises(ValueError, match="read_model"):
        loaded.read(TOP_ARTISTS)


def test_change_logs_and_staged_partitions_are_compacted_to_stay_within_folder_limit(
    loaded,
):
    build_models(loaded)
    with mock.patch.object(transform, "MOST_FOLDERS", 2):
        for hour in (10, 11, 12):
            load(loaded, 1, f"2025-04-30 {hour}:00")
            refresh_models(loaded)
    version = loaded.current()
    assert [len(version.folders(f"{name}_changes")) for name in transform.MARTS] == [
        1,
        1,
        1,
    ]
    assert version.crowded_partitions(STAGED_PLAYS, 2) == []
    assert_matches_full_rebuild(loaded)


def test_upsert_shuffles_only_affected_rows(spark, warehouse, tmp_path):
    scrobbles = [
        make_scrobble(1, seconds("2025-03-01 12:00"), track=str(i)) for i in range(1000)
    ]
    register_raw_tables(
        warehouse,
        f"{made_up.write_tables(tmp_path, stored_scrobbles=scrobbles)}/stored_scrobbles.parquet",
    )
    build_models(warehouse, only=[TOP_TRACKS])
    load(warehouse, 1, "2025-03-25 20:00")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refresh_models(warehouse, only=[TOP_TRACKS])
        merged_df = transform.with_last_change(warehouse.current(), TOP_TRACKS)
        assert sum(count_shuffled_rows(merged_df)) < 10
    assert dict(merged_df.groupBy("change").count().collect()) == {
        "kept": 1000,
        "inserted": 1,
    }


def test_build_shuffles_once_per_mart_and_never_for_staging(loaded):
    with shuffles_per_table() as shuffle_counts:
        build_models(loaded)
    assert shuffle_counts == {STAGED_PLAYS: 0, **dict.fromkeys(transform.MARTS, 1)}
    assert_matches_full_rebuild(loaded)


def test_days_listened_avoids_sort_based_aggregation_fallback(spark):
    plays_df = made_up.create_plays_df(
        spark,
        [make_scrobble(1, day * 86400, track=str(day % 500)) for day in range(1500)],
    )
    tracks_df = marts.top_tracks(plays_df.coalesce(1))
    assert set(
        count_operator_output_rows(tracks_df, "HashAggregate", "numTasksFallBacked")
    ) == {0}
    assert [row.days_listened for row in tracks_df.collect()] == [3] * 500


def test_marts_match_sql_with_skewed_listener(spark, tmp_path):
    days_by_listener = {
        1: [*range(200), *range(0, 200, 3)],
        2: [0, 63, 63, 64, 127, 128],
    }
    tables = made_up.write_tables(
        tmp_path,
        stored_scrobbles=[
            make_scrobble(listener_id, day * 86400, track=str(day % 2))
            for listener_id in days_by_listener
            for day in days_by_listener[listener_id]
        ],
        stored_exports=[
            make_export(listener_id, end_time)
            for listener_id in days_by_listener
            for end_time in (None, "1969-12-31 12:00", "1969-10-28 12:00")
        ],
    )
    warehouse = create_seeded_warehouse(spark, tables)
    with mock.patch.object(marts, "PLAYS_PER_TASK", 100):
        build_models(warehouse, only=[TOP_ARTISTS, TOP_TRACKS])
    assert_matches_sql(warehouse.read(TOP_ARTISTS), models_sql.TOP_ARTISTS, tables)
    assert_matches_sql(warehouse.read(TOP_TRACKS), models_sql.TOP_TRACKS, tables)


def test_partition_size_stays_bounded_as_input_grows(spark, warehouse):
    scrobbles_df = made_up.table(
        spark,
        schemas.SCROBBLES,
        [make_scrobble(listener_id, 100) for listener_id in range(6400)],
    )
    with warehouse.change() as transaction:
        transaction.replace(schemas.RAW_SCROBBLES, scrobbles_df.repartition(64))
    with mock.patch.object(marts, "PLAYS_PER_TASK", 200), mock.patch.object(
        transform, "PLAYS_PER_SORT", 200
    ):
        build_models(warehouse, only=[TOP_TRACKS])
    for name in (STAGED_PLAYS, TOP_TRACKS):
        rows_per_file = (
            warehouse.read(name)
            .selectExpr("input_file_name() AS file")
            .groupBy("file")
            .count()
            .collect()
        )
        assert max(row_count for _, row_count in rows_per_file) < 300
        assert sum(row_count for _, row_count in rows_per_file) == 6400

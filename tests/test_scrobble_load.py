import json

import pytest

from spinledger import schemas
from spinledger.operators.scrobbles import flatten
from spinledger.plans import scrobble_load
from spinledger.plans.scrobble_load import (
    LoadReport,
    load_scrobbles,
    merge_late_scrobbles,
    raw_scrobbles,
)
from spinledger.schemas import RAW_EXPORTS, RAW_SCROBBLES
from spinledger.sources.landing import read_landed, write_landed
from tests import made_up
from tests.made_up import at, make_batch, record
from tests.support import SimulatedJobFailure, collect_sorted_rows, fail_before_commit


def create_landed_df(spark, *batches):
    return made_up.table(
        spark, schemas.LANDED_SCROBBLES, [row for batch in batches for row in batch]
    )


def read_stored_timestamps(warehouse):
    return [
        ts
        for (ts,) in collect_sorted_rows(
            raw_scrobbles(warehouse.current()).select("played_at_ts")
        )
    ]


def test_multiline_json_arrays_and_json_lines_yield_same_rows(spark, tmp_path):
    records = [
        record(100, "Çedar\n", ""),
        {"name": "Bare", "date": {"uts": 200}, "extra": 1},
        record(None),
    ]
    partition_dir = (
        tmp_path / "arrays" / "listener_id=7" / "landed_at=2025-04-01 08%3A00%3A00"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "records.json").write_text(json.dumps(records, indent=2))
    json_array_df = read_landed(spark, str(tmp_path / "arrays"), arrays=True)
    write_landed(json_array_df, str(tmp_path / "lines"))

    for landed_df in (json_array_df, read_landed(spark, str(tmp_path / "lines"))):
        assert collect_sorted_rows(
            flatten(landed_df).select(
                "listener_id", "landed_at", "track_name", "artist_name", "uts"
            )
        ) == [
            (7, at("2025-04-01 08:00"), *fields)
            for fields in (
                ("", "Çedar\n", "100"),
                ("Bare", None, "200"),
                ("Intro", "Alder", None),
            )
        ]


def test_truncated_file_fails_load(spark, warehouse, tmp_path):
    # Synthetic JSON, deliberately truncated.
    (tmp_path / "cut.json").write_text(
        '[{"listener_id": 1, "date": {"uts": "5"}}, {"listener_id": 1, "da'
    )
    with pytest.raises(Exception, match="cut.json"):
        load_scrobbles(
            warehouse, read_landed(spark, str(tmp_path / "cut.json"), arrays=True)
        )
    assert RAW_SCROBBLES not in warehouse.current()


def test_empty_initial_load_creates_only_typed_export_table(spark, warehouse):
    assert load_scrobbles(warehouse, create_landed_df(spark)) == LoadReport(0, 0, 0, 0)
    assert RAW_SCROBBLES not in warehouse.current()
    exports_df = warehouse.read(RAW_EXPORTS)
    assert exports_df.isEmpty() and ("seconds_played", "double") in exports_df.dtypes


def test_loads_all_scrobbles_when_table_has_no_watermark(spark, warehouse):
    load_scrobbles(
        warehouse, create_landed_df(spark, make_batch(1, "2025-04-01", record(None)))
    )
    assert warehouse.read(RAW_SCROBBLES).isEmpty()
    load_scrobbles(
        warehouse,
        create_landed_df(spark, make_batch(1, "2025-04-02", record(0), record(5))),
    )
    assert read_stored_timestamps(warehouse) == [0, 5]


def test_loads_are_atomic_and_idempotent(spark, warehouse):
    initial_df = create_landed_df(
        spark, make_batch(1, "2025-04-01", record(10), record(10))
    )
    incremental_df = create_landed_df(
        spark,
        make_batch(1, "2025-04-02", record(9), record(10), record(12), record(12)),
        make_batch(1, "2025-04-03", record(99), record("soon")),
        make_batch(1, "2025-04-04", record(11), record(13)),
    )
    for landed_df, timestamps_before in ((initial_df, []), (incremental_df, [10, 10])):
        with fail_before_commit(), pytest.raises(SimulatedJobFailure):
            load_scrobbles(warehouse, landed_df)
        assert read_stored_timestamps(warehouse) == timestamps_before
        report = load_scrobbles(warehouse, landed_df)
    assert report == LoadReport(
        batches=3, rejected_batches=1, rows_read=8, rows_stored=5
    )

    load_scrobbles(warehouse, incremental_df)
    assert read_stored_timestamps(warehouse) == [10, 10, 12, 12, 13]
    assert collect_sorted_rows(
        warehouse.read(scrobble_load.REJECTED_BATCHES).select("uts", "reason")
    ) == [
        ("99", "its batch has a malformed uts"),
        ("soon", "malformed uts 'soon'"),
    ]
    version_number = warehouse.current().number
    load_scrobbles(warehouse, create_landed_df(spark))
    assert warehouse.current().number == version_number


def test_merge_upserts_late_scrobbles_and_is_idempotent(spark, warehouse):
    load_scrobbles(
        warehouse,
        create_landed_df(
            spark, make_batch(1, "2025-04-01", record(10), record(20, album="Kept"))
        ),
    )
    late_df = create_landed_df(
        spark,
        make_batch(
            1,
            "2025-04-02",
            record(5),
            record(10, album="Older"),
            record(20, album="Ignored"),
            record("soon"),
        ),
        make_batch(
            1,
            "2025-04-03",
            {**record(10), "album": {"#text": "Newer", "mbid": "n-1"}},
            {**record(30), "url": "u"},
        ),
    )
    with fail_before_commit(), pytest.raises(SimulatedJobFailure):
        merge_late_scrobbles(warehouse, late_df)
    assert read_stored_timestamps(warehouse) == [10, 20]

    for expected_changes in (["inserted", "updated", "kept", "inserted"], ["kept"] * 4):
        merged_df = merge_late_scrobbles(warehouse, late_df).orderBy("played_at_ts")
        assert [row.change for row in merged_df.collect()] == expected_changes
        stored_df = warehouse.read(RAW_SCROBBLES)
        assert ", ".join(map(" ".join, stored_df.dtypes)) == schemas.SCROBBLES
        assert collect_sorted_rows(
            stored_df.select("played_at_ts", "album_name", "album_mbid", "url")
        ) == [
            (5, None, None, None),
            (10, "Newer", "n-1", None),
            (20, "Kept", None, None),
            (30, None, None, "u"),
        ]
    assert collect_sorted_rows(
        warehouse.read(scrobble_load.REJECTED_RECORDS).select("uts")
    ) == [("soon",)]
    load_scrobbles(
        warehouse,
        create_landed_df(spark, make_batch(1, "2025-04-04", record(30), record(31))),
    )
    assert read_stored_timestamps(warehouse) == [5, 10, 20, 30, 31]

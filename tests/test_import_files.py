"""Tests for importing plain files. All inputs, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.errors import PythonException

from spinledger import schemas
from spinledger.plans.daily import register_raw_tables
from spinledger.plans.export_load import REJECTED_DELIVERIES
from spinledger.plans.import_files import REJECTED_SCROBBLE_FILES, import_files
from spinledger.plans.scrobble_load import REJECTED_BATCHES
from spinledger.plans.transform import MARTS, MODELS, read_model
from spinledger.sources.task_files import create_file
from tests import made_up
from tests.made_up import at, make_export, listen, record
from tests.support import (
    SimulatedJobFailure,
    collect_sorted_rows,
    rows_shuffled_with,
    shuffles_per_table,
)

MUSIC_FILE_NAME = "StreamingHistory_music_0.json"


def manifest(spark, folder, *imports):
    """Write (listener, April day, content) imports and return their manifest; content is text or {file name: text}."""
    rows = []
    for number, (listener, day, content) in enumerate(imports):
        path = folder / f"import {number}"
        if isinstance(content, str):
            path.write_text(content)
        elif content is not None:
            path.mkdir()
            for name, text in content.items():
                (path / name).write_text(text)
        rows.append((str(path), listener, at(f"2025-04-0{day}")))
    return made_up.table(spark, schemas.IMPORTS, rows)


def test_import_reports_all_inputs_and_is_idempotent(spark, warehouse, tmp_path):
    imports = manifest(
        spark,
        tmp_path,
        (1, 1, json.dumps([record(None), record(100), record(100)], indent=2)),
        (1, 2, json.dumps([record(100), record(200)])),
        (1, 3, json.dumps([record(300), record("soon")])),
        (1, 4, '[{"name": "cut off'),
        (1, 5, "[]"),
        (1, 1, {MUSIC_FILE_NAME: json.dumps([listen()] * 5)}),
        (
            1,
            2,
            {
                MUSIC_FILE_NAME: json.dumps([listen(artist="Birch"), listen(ms=10)]),
                "Read me.txt": "x",
                ".hidden": "",
            },
        ),
        (1, 3, {MUSIC_FILE_NAME: ""}),
        (2, 1, {}),
    )
    report = import_files(warehouse, imports)
    assert [
        (*row[:2], row[2].day, *row[3:]) for row in collect_sorted_rows(report.imports)
    ] == [
        (1, "lastfm", 1, "loaded", 0, 2, 3),
        (1, "lastfm", 2, "loaded", 0, 1, 3),
        (1, "lastfm", 3, "rejected", 0, 0, 3),
        (1, "lastfm", 4, "rejected", 0, 0, 3),
        (1, "lastfm", 5, "loaded", 0, 0, 3),
        (1, "spotify", 1, "superseded", 0, 0, 1),
        (1, "spotify", 2, "loaded", 2, 1, 1),
        (1, "spotify", 3, "rejected", 0, 0, 1),
        (2, "spotify", 1, "rejected", 0, 0, 0),
    ]
    assert collect_sorted_rows(report.files.groupBy("status").count()) == [
        ("ignored", 2),
        ("read", 6),
        ("unreadable", 2),
    ]

    import_files(warehouse, imports)
    artists = read_model(warehouse.current(), schemas.TOP_ARTISTS)
    assert collect_sorted_rows(artists.select("artist_name", "play_count")) == [
        ("Alder", 3),
        ("Birch", 1),
    ]
    quarantine_tables = (REJECTED_BATCHES, REJECTED_SCROBBLE_FILES, REJECTED_DELIVERIES)
    assert [
        warehouse.read(name).filter("reason IS NOT NULL").count()
        for name in quarantine_tables
    ] == [2, 1, 2]


@pytest.mark.parametrize(
    ("faulty", "error", "message"),
    [
        ((None, 1, "[]"), ValueError, "listener"),
        ((1, 2, None), PythonException, "import 1"),
    ],
)
def test_missing_listener_or_file_fails_without_committing(
    spark, warehouse, tmp_path, faulty, error, message
):
    with pytest.raises(error, match=message):
        import_files(
            warehouse,
            manifest(spark, tmp_path, (1, 1, json.dumps([record(100)])), faulty),
        )
    assert warehouse.current().number == 0


def test_create_file_is_atomic_and_idempotent(tmp_path):
    path = tmp_path / "file.bin"
    with pytest.raises(SimulatedJobFailure), create_file(str(path)) as file:
        file.write(b"ha")
        raise SimulatedJobFailure
    assert not path.exists()
    for _ in range(2):
        with create_file(path.as_uri()) as file:
            file.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_import_rebuilds_models_with_one_shuffle_per_mart(spark, warehouse, tmp_path):
    with shuffles_per_table() as shuffles:
        report = import_files(
            warehouse,
            manifest(
                spark, tmp_path, (1, 1, {MUSIC_FILE_NAME: json.dumps([listen()] * 2)})
            ),
        )
    assert {name: shuffles[name] for name in MODELS} == {
        schemas.STAGED_PLAYS: 0,
        **dict.fromkeys(MARTS, 1),
    }
    assert collect_sorted_rows(report.imports.select("status", "staged_plays")) == [
        ("loaded", 2)
    ]


def test_import_does_not_shuffle_exports_of_other_listeners(spark, warehouse, tmp_path):
    tables_dir = made_up.write_tables(
        tmp_path / "stored",
        stored_exports=[
            make_export(listener, "2024-05-05 10:03") for listener in range(1000)
        ],
    )
    register_raw_tables(
        warehouse,
        f"{tables_dir}/stored_scrobbles.parquet",
        f"{tables_dir}/stored_exports.parquet",
    )
    with rows_shuffled_with("track_name", schemas.RAW_EXPORTS) as shuffled_row_counts:
        import_files(
            warehouse,
            manifest(
                spark, tmp_path, (1, 1, {MUSIC_FILE_NAME: json.dumps([listen()] * 2)})
            ),
        )
    assert max(shuffled_row_counts) < 10
    counts = warehouse.read(schemas.RAW_EXPORTS).groupBy("listener_id").count()
    assert dict(counts.collect()) == {**dict.fromkeys(range(1000), 1), 1: 2}


def test_quarantine_shuffles_only_invalid_files(spark, warehouse, tmp_path):
    valid_imports = [
        (listener, 1, {MUSIC_FILE_NAME: json.dumps([listen()])})
        for listener in range(1, 20)
    ]
    with rows_shuffled_with("body", REJECTED_DELIVERIES) as shuffled_row_counts:
        import_files(
            warehouse,
            manifest(spark, tmp_path, (0, 1, {MUSIC_FILE_NAME: "[{"}), *valid_imports),
        )
    assert shuffled_row_counts == [1]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_DELIVERIES).select("listener_id", "body")
    ) == [(0, "[{")]

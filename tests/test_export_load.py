import pytest
from pyspark.errors import PySparkException

from spinledger import schemas
from spinledger.plans.export_load import REJECTED_DELIVERIES, load_exports
from spinledger.plans.scrobble_load import load_scrobbles
from spinledger.sources.export_folder import read_export_folder
from spinledger.sources.landing import read_landed
from tests import made_up
from tests.made_up import at, make_delivery, listen
from tests.support import SimulatedJobFailure, collect_sorted_rows, fail_before_commit


def files(spark, *deliveries):
    return made_up.table(
        spark, schemas.EXPORT_FILES, [row for rows in deliveries for row in rows]
    )


def read_track_names(warehouse):
    return collect_sorted_rows(
        warehouse.read(schemas.RAW_EXPORTS).select("listener_id", "track_name")
    )


def test_read_export_folder_includes_empty_files(spark, tmp_path, caplog):
    rows = make_delivery(1, "2025-04-01 08:30", [listen(artist="Çedar")], "")
    rows.append((2, at("2025-04-02"), "a+b 100%.txt", "x\né"))
    folder = made_up.write_export_folder(tmp_path / "new exports", rows)
    (tmp_path / "new exports" / "notes.txt").write_text("not part of a delivery")
    assert collect_sorted_rows(read_export_folder(spark, folder)) == [
        rows[0],
        *((*row[:3], None) for row in rows[1:]),
    ]
    assert "notes.txt" in caplog.text


def test_music_file_without_listener_id_raises(spark, warehouse, tmp_path):
    (tmp_path / "StreamingHistory_music_0.json").write_text('[{"date": {"uts": "5"}}]')
    with pytest.raises(ValueError, match="StreamingHistory_music_0.json is not under"):
        read_export_folder(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="has no listener_id"):
        load_scrobbles(warehouse, read_landed(spark, str(tmp_path), arrays=True))
    assert warehouse.current().number == 0


def test_empty_array_with_trailing_text_does_not_overwrite_history(spark, warehouse):
    load_exports(
        warehouse,
        files(
            spark,
            *(make_delivery(listener, "2025-04-05", [listen()]) for listener in (1, 2))
        ),
    )
    malformed = make_delivery(1, "2025-04-06", '[],"x":1'), make_delivery(
        2, "2025-04-06", '[],"complete":true} garbage'
    )
    load_exports(warehouse, files(spark, *malformed))
    assert read_track_names(warehouse) == [(1, "Intro"), (2, "Intro")]
    assert warehouse.read(REJECTED_DELIVERIES).count() == 2


def test_only_newer_valid_delivery_overwrites_history(spark, warehouse):
    initial_deliveries = [
        make_delivery(listener, "2025-04-05", [listen(track="Old")])
        for listener in (1, 2, 3, 4, 5)
    ]
    load_exports(warehouse, files(spark, *initial_deliveries))
    updates_df = files(
        spark,
        make_delivery(
            1, "2025-04-06", [listen(track="New"), listen(ms=10)], [listen(track="New")]
        ),
        make_delivery(2, "2025-04-06", []),
        make_delivery(3, "2025-04-04", [listen(track="Older")]),
        make_delivery(4, "2025-04-06", [listen(track="Half")], "[{"),
    )
    with fail_before_commit(), pytest.raises(SimulatedJobFailure):
        load_exports(warehouse, updates_df)
    assert read_track_names(warehouse) == [
        (listener, "Old") for listener in (1, 2, 3, 4, 5)
    ]

    for _ in range(2):
        report = load_exports(warehouse, updates_df)
        assert read_track_names(warehouse) == [
            (1, "New"),
            (1, "New"),
            (3, "Old"),
            (4, "Old"),
            (5, "Old"),
        ]
        assert report.rows_stored == 5
        assert collect_sorted_rows(
            report.files.filter("listener_id = 1").select("rows_read", "kept")
        ) == [(1, 1), (2, 1)]
        reasons = warehouse.read(REJECTED_DELIVERIES).select("listener_id", "reason")
        assert (
            collect_sorted_rows(reasons)
            == [(4, "StreamingHistory_music_1.json is unreadable")] * 2
        )

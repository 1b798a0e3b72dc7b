from unittest import mock

import pytest

from spinledger import schemas
from spinledger.plans import daily, scrobble_load
from spinledger.plans.extract import ExtractReport
from spinledger.plans.steps import with_retry
from spinledger.plans.transform import read_model
from spinledger.sources.pages import RecordedPages
from tests import made_up
from tests.made_up import page, make_page_body, record, make_scrobble
from tests.support import SimulatedJobFailure, failing, collect_sorted_rows

PAGES = [
    page(1, "2025-04-07 08:00", 1, make_page_body([record(100), record(200)])),
    page(1, "2025-04-08 08:00", 1, make_page_body([record(200), record(300, "Birch")])),
    page(2, "2025-04-07 08:00", 1, None, status=503),
    page(3, "2025-04-07 08:00", 1, make_page_body([record(100), record("soon")])),
]
EXPECTED_ARTIST_PLAYS = [(1, "Alder", 2), (1, "Birch", 1)]


def read_artist_plays(warehouse):
    artists_df = read_model(warehouse.current(), schemas.TOP_ARTISTS)
    return collect_sorted_rows(
        artists_df.select("listener_id", "artist_name", "play_count")
    )


@pytest.fixture
def refresh(spark, landing, warehouse, tmp_path):
    stored_dir = made_up.write_tables(
        tmp_path / "stored", stored_scrobbles=[make_scrobble(1, 100)]
    )
    daily.register_raw_tables(warehouse, f"{stored_dir}/stored_scrobbles.parquet")
    listeners_df = made_up.table(spark, schemas.LISTENERS, [(1, "ann", None, "shelf")])

    def run_refresh(pages=PAGES, **kwargs):
        source = RecordedPages(made_up.table(spark, schemas.API_PAGES, pages))
        snapshot_dir = str(tmp_path / "snapshot")
        return daily.daily_refresh(
            source,
            landing,
            warehouse,
            listeners_df,
            snapshot_dir,
            retry_delay_seconds=0,
            **kwargs,
        )

    return run_refresh


def test_failed_step_is_retried_once_after_delay():
    step = mock.Mock(
        side_effect=[
            SimulatedJobFailure(),
            "done",
            SimulatedJobFailure(),
            SimulatedJobFailure(),
            "too late",
        ]
    )
    with mock.patch("time.sleep") as mock_sleep:
        assert (
            with_retry("step", step, daily.RETRIES, daily.RETRY_DELAY_SECONDS) == "done"
        )
        with pytest.raises(SimulatedJobFailure):
            with_retry("step", step, daily.RETRIES, daily.RETRY_DELAY_SECONDS)
    assert mock_sleep.call_args_list == [mock.call(300)] * 2


def test_failed_runs_are_reported_and_next_refresh_loads_only_new_files(
    refresh, warehouse
):
    with failing(daily, "load_landing", times=1) as failed_calls:
        report = refresh()
    assert len(failed_calls) == 1
    assert report == daily.RefreshReport(
        ExtractReport(3, 1), scrobble_load.BatchCounts(3, 1, 6), published=True
    )
    assert read_artist_plays(warehouse) == EXPECTED_ARTIST_PLAYS

    next_day_report = refresh(
        [page(2, "2025-04-09 08:00", 1, make_page_body([record(400)]))]
    )
    assert next_day_report.loaded == scrobble_load.BatchCounts(1, 0, 1)
    assert read_artist_plays(warehouse) == [*EXPECTED_ARTIST_PLAYS, (2, "Alder", 1)]

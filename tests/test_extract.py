import json
from pathlib import Path

import pytest

from spinledger import schemas
from spinledger.plans.extract import (
    RECORDS,
    RUNS,
    ExtractReport,
    extract,
    read_landed_batches,
)
from spinledger.sources.pages import RecordedPages, lower_bounds
from spinledger.sources.warehouse import TableNotFoundError
from tests import made_up
from tests.made_up import page, make_page_body, record
from tests.support import SimulatedJobFailure, collect_sorted_rows, fail_before_commit

MONDAY = "2025-04-07 08:00"
TUESDAY = "2025-04-08 08:00"


def make_recorded_pages(spark, *pages):
    return RecordedPages(made_up.table(spark, schemas.API_PAGES, pages))


def make_single_page_run(listener, run_at, *timestamps):
    return page(listener, run_at, 1, make_page_body([record(ts) for ts in timestamps]))


def read_landed_timestamps(landing):
    return collect_sorted_rows(
        read_landed_batches(landing.current()).select("listener_id", "track.date.uts")
    )


def test_records_land_as_json_with_source_schema(spark, landing):
    extract(make_recorded_pages(spark, make_single_page_run(1, MONDAY, 100)), landing)
    (file,) = Path(landing.root, RECORDS).rglob("*.json")
    landed = json.loads(file.read_text())
    assert (landed["listener_id"], landed["artist"], landed["date"]) == (
        1,
        {"#text": "Alder"},
        {"uts": "100"},
    )


def test_failed_run_is_reported_and_lands_no_records(spark, landing):
    failed_run = [
        page(2, MONDAY, 1, make_page_body([record(5)], pages=2)),
        page(2, MONDAY, 2, None, status=503),
    ]
    report = extract(
        make_recorded_pages(spark, make_single_page_run(1, MONDAY, 100), *failed_run),
        landing,
    )
    assert report == ExtractReport(landed_runs=1, failed_runs=1)
    assert read_landed_timestamps(landing) == [(1, "100")]
    assert collect_sorted_rows(landing.read(RUNS).select("listener_id", "status")) == [
        (1, "ok"),
        (2, "failed"),
    ]


def test_rerun_overwrites_only_its_own_records(spark, landing):
    runs = [
        make_single_page_run(1, MONDAY, 100, 101),
        make_single_page_run(2, MONDAY, 200),
        make_single_page_run(3, MONDAY, 300),
    ]
    extract(
        make_recorded_pages(spark, *runs, make_single_page_run(4, TUESDAY, 400)),
        landing,
    )
    reruns = make_recorded_pages(
        spark,
        make_single_page_run(1, MONDAY, 102),
        page(3, MONDAY, 1, None, status=500),
        make_single_page_run(4, TUESDAY),
    )
    with fail_before_commit(), pytest.raises(SimulatedJobFailure):
        extract(reruns, landing)
    assert len(read_landed_timestamps(landing)) == 5
    extract(reruns, landing)
    assert read_landed_timestamps(landing) == [(1, "102"), (2, "200"), (3, "300")]


def test_missing_landing_zone_raises_table_not_found(landing):
    with pytest.raises(TableNotFoundError, match="landing"):
        read_landed_batches(landing.current())


def test_lower_bounds_skips_null_and_zero_watermarks(spark):
    watermarks = made_up.table(
        spark, "listener_id bigint, stored_ts bigint", [(1, 50), (2, 0), (3, None)]
    )
    assert collect_sorted_rows(lower_bounds(watermarks)) == [(1, 50)]


def test_second_extract_on_same_day_appends_only_new_files(spark, landing):
    extract(make_recorded_pages(spark, make_single_page_run(1, MONDAY, 100)), landing)
    seen_folders = landing.current().folders(RECORDS)
    extract(make_recorded_pages(spark, make_single_page_run(2, MONDAY, 200)), landing)
    assert read_landed_timestamps(landing) == [(1, "100"), (2, "200")]
    assert collect_sorted_rows(
        read_landed_batches(landing.current(), seen_folders).select("listener_id")
    ) == [(2,)]

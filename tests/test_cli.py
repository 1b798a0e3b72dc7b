"""End-to-end tests that run the jobs through the CLI on synthetic input files."""

import json

import pytest

from spinledger import schemas
from spinledger.cli import main
from spinledger.plans.transform import read_model
from spinledger.sources.warehouse import Warehouse
from spinledger.streaming.runner import write_to_inbox
from tests import made_up
from tests.made_up import (
    make_batch,
    make_delivery,
    listen,
    page,
    make_page_body,
    record,
    make_scrobble,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    made_up.write_tables(
        tmp_path,
        listeners=[(1, "ann", None, "shelf")],
        stored_scrobbles=[make_scrobble(1, 100)],
        api_pages=[
            page(1, "2025-04-07 08:00", 1, make_page_body([record(100), record(200)]))
        ],
        dashboard_requests=[(7, 1, None, None, None, None)],
    )
    made_up.write_export_folder(
        tmp_path / "exports",
        make_delivery(1, "2025-04-01 08:00", [listen(artist="Birch")]),
    )

    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    return run_command


def total_plays(spark, panels_dir):
    return Warehouse(spark, panels_dir).read("kpis").first().total_plays


def test_individual_commands_run_pipeline_from_sources_to_panels(
    spark, run, tmp_path, capsys
):
    late_metadata = {"listener_id": 1, "landed_at": "2025-04-08T08:00:00"}
    (tmp_path / "late.json").write_text(
        json.dumps(
            [{**late_metadata, **record(50)}, {**late_metadata, **record(300)}],
            indent=2,
        )
    )
    run("adopt @warehouse --scrobbles @stored_scrobbles.parquet")
    run("extract @landing --pages @api_pages.parquet --since @warehouse")
    run("load @landing @warehouse")
    run("load-scrobbles @late.json @warehouse --arrays")
    run("load-exports @exports @warehouse")
    run("build @warehouse --view top_tracks")
    run("merge-late @late.json @warehouse --arrays")
    run("refresh @warehouse")
    run("check @warehouse")
    run("publish @warehouse @listeners.parquet --snapshot @snapshot")
    run(
        "serve @dashboard_requests.parquet @panels --warehouse @absent --snapshot @snapshot"
    )
    run("unused @warehouse --keep-versions 1")
    assert total_plays(spark, tmp_path / "panels") == 5
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in (
            "landed_runs=1",
            "rows_stored=3",
            "play_key",
            "stg_scrobbles/write=",
        )
    )


def test_batch_pipelines_and_streaming_job_share_warehouse(spark, run, tmp_path):
    run("rebuild @landing @warehouse --pages @api_pages.parquet --exports @exports")
    write_to_inbox(
        made_up.table(
            spark, schemas.LANDED_SCROBBLES, make_batch(1, "2025-04-08", record(300))
        ),
        f"{tmp_path}/inbox",
    )
    run("stream incremental_refresh @inbox @warehouse")
    run(
        "daily @landing @warehouse --pages @api_pages.parquet --listeners @listeners.parquet"
    )
    artists_df = read_model(
        Warehouse(spark, tmp_path / "warehouse").current(), schemas.TOP_ARTISTS
    )
    assert collect_sorted_rows(artists_df.select("artist_name", "play_count")) == [
        ("Alder", 3),
        ("Birch", 1),
    ]


def test_named_query_accepts_only_supported_date_options(spark, run, tmp_path):
    run(
        "query artist_leaderboard @ --start 1970-01-01 --end 1970-01-01 --output @result"
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "Alder", 1)
    ]
    with pytest.raises(SystemExit, match="takes no --cut"):
        run("query artist_leaderboard @ --cut 2025-01-01")

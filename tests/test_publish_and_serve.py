import re
import shutil
from datetime import date

import pytest

from spinledger import schemas
from spinledger.plans import serve
from spinledger.plans.scrobble_load import load_scrobbles
from spinledger.plans.transform import MARTS, build_models, refresh_models
from spinledger.queries.inputs import create_seeded_warehouse
from spinledger.sources.scratch import Scratch
from tests import made_up
from tests.made_up import make_batch, record


@pytest.fixture(scope="module")
def built(spark, awkward_tables):
    warehouse = create_seeded_warehouse(spark, awkward_tables)
    build_models(warehouse)
    return warehouse


def listeners(spark, destinations):
    return made_up.table(
        spark,
        schemas.LISTENERS,
        [(n, f"user{n}", None, destination) for n, destination in destinations.items()],
    )


def load_one_scrobble(warehouse, listener_id):
    rows = make_batch(listener_id, "2025-05-01", record(1_800_000_000))
    load_scrobbles(
        warehouse, made_up.table(warehouse.spark, schemas.LANDED_SCROBBLES, rows)
    )
    refresh_models(warehouse)


def test_pruning_handles_widest_and_reversed_date_ranges(spark, built):
    plays_df = built.read(schemas.STAGED_PLAYS)
    for start, end, expected_filter in (
        (date.min, date.max, "listener_id = 1"),
        (date.max, date.min, "false"),
    ):
        requests_df = made_up.table(
            spark, schemas.DASHBOARD_REQUESTS, [(1, 1, start, end, 5, 5)]
        )
        assert (
            serve.filter_plays_for_requests(plays_df, requests_df).count()
            == plays_df.filter(expected_filter).count()
        )

"""Tests for skewed dashboard requests: one listener has hundreds of overlapping date ranges, another has a few."""

import random
from datetime import date, timedelta

import pytest

from spinledger.operators import ranges
from spinledger.operators.dashboard import HIGH_REQUEST_THRESHOLD
from spinledger.operators.staging import count_plays
from spinledger.queries import dashboard, dashboard_sql
from spinledger.queries.inputs import read_stored_plays
from spinledger.sources.scratch import keep
from tests import made_up
from tests.made_up import make_scrobble
from tests.support import assert_matches_sql

EPOCH = date(1970, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(0)

    def generate_name(day: int) -> str | None:
        """Sample a name from a distribution that shifts over time, so adjacent ranges have different top names."""
        rank = int(rng.paretovariate(0.4))
        return None if rank == 2 else f"name {rank + rng.choice([0, day // 9])}"

    days = [
        day
        for day in range(300)
        if not 90 < day < 140
        for _ in range(rng.choice([0, 3, 20, 90]))
    ]
    start_dates = [
        EPOCH + timedelta(rng.randrange(-40, 320))
        for _ in range(6 * HIGH_REQUEST_THRESHOLD)
    ]
    date_ranges = [
        (start, start + timedelta(int(2 ** rng.uniform(0, 9)) - 2))
        for start in start_dates
    ]
    date_ranges += [
        (None, None),
        (date.min, date.max),
        (EPOCH + timedelta(200), date.max),
        *date_ranges[:9],
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("much_viewed"),
        stored_scrobbles=[
            make_scrobble(
                rng.choice([1, 1, 1, 2]),
                day * 86400,
                generate_name(day),
                generate_name(day),
            )
            for day in days
        ],
        dashboard_requests=[
            (n, 2 if n < 20 else 1, *date_range, n % 17, n % 12)
            for n, date_range in enumerate(date_ranges)
        ],
    )


@pytest.mark.parametrize("panel", ["kpis", "artist_trend", "race_frames"])
def test_panels_match_sql_for_grouped_ranges(spark, tables, panel):
    query_name = f"dashboard_{panel}"
    assert_matches_sql(
        getattr(dashboard, query_name)(spark, tables),
        getattr(dashboard_sql, query_name.upper()),
        tables,
    )


def test_top_n_candidates_are_small_fraction_of_full_range_join(spark, tables):
    daily_counts_df = count_plays(
        read_stored_plays(spark, tables), "listener_id", "played_date", "artist_name"
    )
    scope_rows = [
        (1, first_day, last_day)
        for first_day in range(20)
        for last_day in range(280, 300)
    ]
    scopes_df = made_up.table(
        spark, "listener_id bigint, first_day int, last_day int", scope_rows
    )
    candidates_df = ranges.ScopeGroups(scopes_df, keep).contenders(
        daily_counts_df, ["artist_name"], 5
    )
    assert (
        candidates_df.count()
        < ranges.join_to_scopes(daily_counts_df, scopes_df).count() / 10
    )

"""Validate the iterative operators against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from spinledger.operators import affinity, graphs
from spinledger.operators.ranking import add_global_row_number
from spinledger.queries import catalogue
from spinledger.queries.inputs_sql import PLAYS
from spinledger.session import session_settings
from spinledger.sources.scratch import keep
from tests import made_up
from tests.made_up import make_scrobble
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def collect_groups(labelled_nodes):
    groups = defaultdict(set)
    for node, label, *_ in labelled_nodes:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def query_favourite_artists(folder):
    statement = f"""
        WITH {PLAYS},
        counted AS (SELECT listener_id, artist_name, count(*) AS n FROM timed WHERE artist_name <> '' GROUP BY ALL)
        SELECT list(artist_name ORDER BY n DESC, artist_name)[:20] FROM counted GROUP BY listener_id"""
    return [sorted(artists) for (artists,) in run_sql(statement, folder)[1]]


def test_connected_components_converges_quickly_on_long_chain(spark):
    nodes = [f"n{number}" for number in random.Random(0).sample(range(600), 600)]
    chain, star = nodes[:400], nodes[400:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        ("alone", "alone"),
        (chain[1], chain[0]),
    ]
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(keep(df))
        return materialized_dfs[-1]

    labels = graphs.connected_components(
        made_up.table(spark, "source string, target string", edges),
        materialize_and_record,
    )
    assert collect_groups(labels.collect()) == {frozenset(chain), frozenset(star)}
    assert len(materialized_dfs) < 40


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_flow_rank_matches_reference_pagerank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, plays = run_sql(
        "SELECT DISTINCT listener_id, played_at_ts, artist_name FROM stored_scrobbles "
        "WHERE played_at_ts IS NOT NULL AND artist_name <> ''",
        folder,
    )
    edges = defaultdict(Counter)
    for (listener, time, artist), (next_listener, next_time, next_artist) in pairwise(
        sorted(plays)
    ):
        if (
            listener == next_listener
            and artist != next_artist
            and next_time - time <= 1800
        ):
            edges[artist][next_artist] += 1
    artists = {artist for *_, artist in plays}
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        dangling_mass = sum(
            score for artist, score in scores.items() if artist not in edges
        )
        previous_scores, scores = scores, dict.fromkeys(
            artists, (0.15 + 0.85 * dangling_mass) / len(artists)
        )
        for artist, targets in edges.items():
            for target, weight in targets.items():
                scores[target] += (
                    0.85 * previous_scores[artist] * weight / targets.total()
                )
    assert_same_rows(catalogue.artist_flow_rank(spark, folder), scores.items())


def test_detects_planted_communities_regardless_of_partitioning(spark):
    planted = [
        [f"{group}{number}" for number in range(size)]
        for group, size in zip("abcd", (6, 6, 4, 2))
    ]
    edge_rows = [(*pair, 3) for group in planted for pair in combinations(group, 2)] + [
        ("a0", "b0", 1),
        ("b1", "c0", 1),
    ]
    edges = made_up.table(
        spark,
        "source string, target string, weight bigint",
        edge_rows + [(b, a, w) for a, b, w in edge_rows],
    )
    actual = collect_sorted_rows(graphs.communities(edges, keep))
    assert collect_groups(actual) == set(map(frozenset, planted))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(graphs.communities(edges.repartition(2), keep))
            == actual
        )


def test_artist_scenes_meet_modularity_threshold(spark, sample_tables):
    rows = catalogue.artist_scenes(spark, sample_tables).collect()
    weights = Counter(
        pair
        for artists in query_favourite_artists(sample_tables)
        for pair in combinations(artists, 2)
    )
    assert sorted(row.artist_name for row in rows) == sorted(
        {artist for pair in weights for artist in pair}
    )
    assert {(min(group), len(group)) for group in collect_groups(rows)} == {
        (row.scene, row.scene_size) for row in rows
    }

    scene_by_artist = {row.artist_name: row.scene for row in rows}
    volumes = Counter()
    for pair, weight in weights.items():
        for artist in pair:
            volumes[scene_by_artist[artist]] += weight
    intra_scene_fraction = (
        sum(
            weight
            for (a, b), weight in weights.items()
            if scene_by_artist[a] == scene_by_artist[b]
        )
        / weights.total()
    )
    assert (
        intra_scene_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.45
    )


def test_bundles_match_reference_frequent_itemsets(spark, sample_tables):
    baskets = query_favourite_artists(sample_tables)
    expected = []

    def mine_itemsets(prefix, suffixes):
        for artist, support_count in Counter(
            artist for suffix in suffixes for artist in suffix
        ).items():
            if support_count >= max(5, len(baskets) / 100):
                expected.append(
                    (
                        [*prefix, artist],
                        len(prefix) + 1,
                        support_count,
                        support_count / len(baskets),
                    )
                )
                mine_itemsets(
                    [*prefix, artist],
                    [
                        suffix[suffix.index(artist) + 1 :]
                        for suffix in suffixes
                        if artist in suffix
                    ],
                )

    mine_itemsets([], baskets)
    assert_same_rows(
        catalogue.artist_bundles(spark, sample_tables),
        [row for row in expected if row[1] >= 2],
    )


def test_bundles_require_one_percent_support_among_nonempty_baskets(spark):
    baskets = (
        [("\U0001f312", "ｶ", "a", "", None)] * 7
        + [("a", "b")] * 6
        + [("c",)] * 687
        + [("",)] * 50
    )
    plays = made_up.create_plays_df(
        spark,
        [
            make_scrobble(n, 5, artist)
            for n, artists in enumerate(baskets)
            for artist in artists
        ],
    )
    expected = [
        (list(itemset), size, 7, 0.01)
        for size in (2, 3)
        for itemset in combinations("aｶ\U0001f312", size)
    ]
    assert_same_rows(affinity.artist_bundles(plays, keep), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_global_row_number(
            spark.range(1000).selectExpr("id * 7 % 1000 AS n"), ["n"], "rank", keep
        )
        assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(1000)]


@pytest.mark.parametrize(
    "query",
    [catalogue.artist_flow_rank, catalogue.artist_scenes, catalogue.artist_bundles],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()

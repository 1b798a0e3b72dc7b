"""Test the ML models on held-out plays and on inputs with insufficient training data."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from spinledger import schemas
from spinledger.learning import (
    embeddings,
    forecast,
    lapses,
    recommendations,
    segments,
    skips,
)
from spinledger.operators import exports, sessions
from spinledger.queries import predictions
from spinledger.queries.inputs import read_stored_plays
from spinledger.queries.inputs_sql import DELIVERED, PLAYS
from spinledger.sources.dataset import Dataset
from spinledger.sources.scratch import keep
from tests import made_up
from tests.made_up import make_scrobble, seconds
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

NEW_YEAR = date(2025, 1, 1)


def select(statement, folder):
    return run_sql(f"WITH {PLAYS} {statement}", folder)[1]


def area_under_curve(rows, label):
    positive = np.array([row.probability for row in rows if row[label]])
    negative = np.array([row.probability for row in rows if not row[label]])
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def assert_same_predictions(actual, expected):
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )


def query_artists_by_listener(folder, condition):
    statement = f"SELECT listener_id, list(artist_name) FROM timed WHERE artist_name <> '' AND {condition} GROUP BY ALL"
    return {listener: set(artists) for listener, artists in select(statement, folder)}


def assert_recommendations_are_complete(rows, train_artists):
    catalogue = set().union(*train_artists.values())
    recs_by_listener = defaultdict(list)
    for listener, *recommendation in rows:
        recs_by_listener[listener].append(recommendation)
    assert recs_by_listener.keys() <= train_artists.keys()
    for listener, known_artists in train_artists.items():
        positions, artists, scores = (
            [entry[field] for entry in recs_by_listener[listener]] for field in range(3)
        )
        assert positions == list(range(1, min(10, len(catalogue - known_artists)) + 1))
        assert (
            len(set(artists)) == len(artists)
            and set(artists) <= catalogue - known_artists
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, sample_tables, tmp_path):
    result = recommendations.recommend_artists(
        read_stored_plays(spark, sample_tables), NEW_YEAR, str(tmp_path)
    )
    train_artists, holdout_artists = (
        query_artists_by_listener(sample_tables, f"played_date {operator} '2025-01-01'")
        for operator in ("<", ">=")
    )
    rows = collect_sorted_rows(result.rows)
    assert_recommendations_are_complete(rows, train_artists)

    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        listener: [artist for artist in popular_artists if artist not in known_artists][
            :10
        ]
        for listener, known_artists in train_artists.items()
    }
    hits = {
        "model_hits": sum(
            artist in holdout_artists.get(listener, ())
            for listener, _, artist, _ in rows
        ),
        "baseline_hits": sum(
            len(holdout_artists.get(listener, set()).intersection(baseline[listener]))
            for listener in train_artists
        ),
    }
    assert result.quality == json.loads((tmp_path / "quality.json").read_text()) == hits
    assert hits["model_hits"] >= 3 * hits["baseline_hits"]


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, awkward_tables, tmp_path
):
    recommendations_df = predictions.artist_recommendations(spark, awkward_tables)
    assert_recommendations_are_complete(
        collect_sorted_rows(recommendations_df),
        query_artists_by_listener(awkward_tables, "played_date < '2025-01-01'"),
    )
    train_df = read_stored_plays(spark, awkward_tables).filter(
        col("played_date") < NEW_YEAR
    )
    assert_same_predictions(
        recommendations.recommend_artists(train_df, NEW_YEAR, str(tmp_path)).rows,
        recommendations_df,
    )


def test_segments(spark, sample_tables, tmp_path):
    counts = defaultdict(lambda: np.zeros(31))
    play_times = select(
        "SELECT listener_id, hour(played_at), isodow(played_at) FROM timed",
        sample_tables,
    )
    for listener, hour, weekday in play_times:
        counts[listener][[hour, 23 + weekday]] += 1
    rows = collect_sorted_rows(
        segments.segment_listeners(
            read_stored_plays(spark, sample_tables), str(tmp_path)
        )
    )
    totals = Counter(listener for listener, *_ in play_times)
    assert [row[:2] for row in rows] == sorted(
        (listener, plays) for listener, plays in totals.items() if plays >= 50
    )

    profiles = np.array([counts[listener] / plays for listener, plays, *_ in rows])
    assignments = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        sum(row[3] for row in rows)
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    saved_segments = collect_sorted_rows(spark.read.parquet(str(tmp_path / "segments")))
    assert [row[1] for row in saved_segments] == list(
        np.bincount(assignments)
    ) and np.allclose([row[2] for row in saved_segments], centroids)


def test_predicts_skips_without_label_leakage(spark, sample_tables, tmp_path):
    track_starts = keep(
        exports.track_starts(
            exports.parse_files(Dataset(spark, sample_tables).read("export_files"))
        )
    )
    result = skips.predict_skips(track_starts, date(2025, 2, 1), str(tmp_path))
    expected_sql = f"""
        WITH {DELIVERED} SELECT listener_id, artist_name, track_name, played_at, ms_played <= 30000 FROM delivered
        WHERE played_at >= '2025-02-01' AND ms_played IS NOT NULL AND artist_name <> 'Unknown Artist'"""
    assert_same_rows(
        result.rows.drop("probability"), run_sql(expected_sql, sample_tables)[1]
    )
    auc = area_under_curve(result.rows.collect(), "skipped")
    assert auc >= 0.6 and result.quality["auc"] == pytest.approx(auc, abs=0.002)

    flipped_labels_df = result.rows.drop("probability").withColumn(
        "skipped", ~col("skipped")
    )
    assert_same_predictions(
        skips.score(flipped_labels_df, str(tmp_path)).drop("skipped"),
        result.rows.drop("skipped"),
    )


def test_predicts_lapses_without_temporal_leakage(spark, sample_tables, tmp_path):
    plays = read_stored_plays(spark, sample_tables)
    result = lapses.predict_lapses(plays, NEW_YEAR, str(tmp_path / "all"))
    expected_sql = """SELECT listener_id, count(*) FILTER (age BETWEEN 1 AND 90) AS recent, min(age) FILTER (age > 0),
                         count(*) FILTER (age BETWEEN -59 AND 0) = 0
                  FROM (SELECT *, DATE '2025-01-01' - played_date AS age FROM timed) GROUP BY 1 HAVING recent > 0"""
    assert_same_rows(
        result.rows.drop("probability"), select(expected_sql, sample_tables)
    )
    auc = area_under_curve(result.rows.collect(), "lapsed")
    assert auc >= 0.75 and result.quality["auc"] == pytest.approx(auc, abs=0.002)

    pre_cutoff_result = lapses.predict_lapses(
        plays.filter(col("played_date") < NEW_YEAR), NEW_YEAR, str(tmp_path / "past")
    )
    assert_same_predictions(
        pre_cutoff_result.rows.drop("lapsed"), result.rows.drop("lapsed")
    )


def test_forecasts_beat_both_baselines_without_temporal_leakage(
    spark, sample_tables, tmp_path
):
    cutoff = date(2025, 2, 3)
    plays = read_stored_plays(spark, sample_tables)
    result = forecast.forecast_weeks(plays, cutoff, str(tmp_path / "all"))
    play_dates = select("SELECT listener_id, played_date FROM timed", sample_tables)
    weekly_counts = Counter(
        (listener, (day - cutoff).days // 7) for listener, day in play_dates
    )
    active_listeners = sorted(
        {listener for listener, week in weekly_counts if -12 <= week < 0}
    )
    rows = collect_sorted_rows(result.rows)
    expected = [
        (listener, cutoff + timedelta(weeks=n), weekly_counts[listener, n])
        for listener in active_listeners
        for n in range(4)
    ]
    assert [row[:3] for row in rows] == expected
    errors = {
        "model_error": sum((actual - predicted) ** 2 for *_, actual, predicted in rows),
        "zero_error": sum(actual**2 for *_, actual, _ in rows),
        "last_week_error": sum(
            (actual - weekly_counts[listener, -1]) ** 2
            for listener, _, actual, _ in rows
        ),
    }
    assert result.quality == pytest.approx(errors)
    assert errors["model_error"] < min(errors["zero_error"], errors["last_week_error"])

    pre_cutoff_result = forecast.forecast_weeks(
        plays.filter(col("played_date") < cutoff), cutoff, str(tmp_path / "past")
    )
    assert_same_predictions(
        pre_cutoff_result.rows.drop("actual_plays"), result.rows.drop("actual_plays")
    )


def test_embeddings_predict_next_track(spark, sample_tables, tmp_path):
    cutoff = seconds("2025-01-01")
    train_df = (
        Dataset(spark, sample_tables).scrobbles().filter(col("played_at_ts") < cutoff)
    )
    embeddings_df = embeddings.train_embeddings(train_df, str(tmp_path))
    vectors = {
        (row.artist_name, row.track_name): np.array(row.embedding)
        for row in embeddings_df.collect()
    }
    _, holdout_plays = run_sql(
        f"SELECT DISTINCT listener_id, played_at_ts, artist_name, track_name FROM stored_scrobbles "
        f"WHERE played_at_ts >= {cutoff} AND artist_name <> '' AND track_name <> ''",
        sample_tables,
    )
    transitions = [
        (a[2:], b[2:])
        for a, b in pairwise(sorted(holdout_plays))
        if a[0] == b[0]
        and b[1] - a[1] <= 1800
        and a[2] != b[2]
        and a[2:] in vectors
        and b[2:] in vectors
    ]
    negative_samples = random.Random(0).sample(
        [next_track for _, next_track in transitions], len(transitions)
    )
    ranked_correctly = [
        vectors[track] @ (vectors[positive] - vectors[negative]) > 0
        for (track, positive), negative in zip(transitions, negative_samples)
    ]
    assert len(ranked_correctly) > 500 and np.mean(ranked_correctly) >= 0.7

    queue = list(transitions[0])
    similarities = {
        track: np.mean([vector @ vectors[queued] for queued in queue])
        for track, vector in vectors.items()
    }
    top_scores = sorted(
        (score for track, score in similarities.items() if track not in queue),
        reverse=True,
    )[:5]
    assert [
        row[-1]
        for row in collect_sorted_rows(
            embeddings.nearest_tracks(embeddings_df, queue, 5)
        )
    ] == pytest.approx(top_scores, abs=1e-5)


def test_every_named_track_has_unit_norm_embedding(spark, awkward_tables):
    embeddings_df = predictions.track_embeddings(spark, awkward_tables)
    expected_sql = """SELECT artist_name, track_name, count(*) FROM stored_scrobbles
                  WHERE artist_name <> '' AND track_name <> '' GROUP BY ALL"""
    assert_same_rows(
        embeddings_df.drop("embedding"), run_sql(expected_sql, awkward_tables)[1]
    )
    assert np.allclose(
        np.linalg.norm([row.embedding for row in embeddings_df.collect()], axis=1),
        1,
        atol=1e-4,
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (predictions.listener_segments, 4),
        (predictions.skip_prediction, 1),
        (predictions.lapse_prediction, 1),
        (predictions.weekly_plays_forecast, 1000),
    ],
)
def test_predictions_are_bounded_on_edge_case_data(spark, awkward_tables, query, most):
    values = [row[-1] for row in query(spark, awkward_tables).collect()]
    assert values and all(0 <= value <= most for value in values)


@pytest.mark.parametrize(
    "query",
    [
        predictions.artist_recommendations,
        predictions.listener_segments,
        predictions.skip_prediction,
        predictions.lapse_prediction,
        predictions.weekly_plays_forecast,
        predictions.track_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_least_played_artist_is_recommended_to_similar_listeners(spark, tmp_path):
    rows = [
        make_scrobble(listener, 100, f"{listener % 2} {artist}")
        for listener in range(6)
        for artist in range(25)
    ] * 3
    rows += [
        make_scrobble(listener, 100, f"{listener % 2} rare") for listener in (0, 1)
    ]
    recommendations_df = recommendations.recommend_artists(
        made_up.create_plays_df(spark, rows), NEW_YEAR, str(tmp_path)
    ).rows
    assert collect_sorted_rows(
        recommendations_df.filter("score > 0").drop("score")
    ) == [(listener, 1, f"{listener % 2} rare") for listener in range(2, 6)]


@pytest.mark.parametrize("predict", [forecast.forecast_weeks, lapses.predict_lapses])
def test_training_includes_plays_from_earlier_years(spark, tmp_path, predict):
    cutoff, seconds_per_day = date(2025, 2, 3), 86400
    recent_plays = [
        make_scrobble(1, seconds(str(cutoff)) - days * seconds_per_day)
        for days in range(1, 200, 3)
    ]
    old_plays = [
        make_scrobble(2, seconds("2021-06-01") + days * seconds_per_day)
        for days in range(60)
    ]
    recent_only, full_history = (
        collect_sorted_rows(
            predict(
                made_up.create_plays_df(spark, rows),
                cutoff,
                str(tmp_path / str(len(rows))),
            ).rows
        )
        for rows in (recent_plays, recent_plays + old_plays)
    )
    assert recent_only[0][:-1] == full_history[0][:-1] and recent_only[0][
        -1
    ] != pytest.approx(full_history[0][-1])


def test_transitions_by_track_id_match_transitions_by_name(spark, awkward_tables):
    scrobbles = Dataset(spark, awkward_tables).scrobbles()
    tracks = embeddings._assign_track_ids(scrobbles, keep)
    ids = {
        (row.artist_name, row.track_name): (row.id, row.artist_id)
        for row in tracks.collect()
    }
    name_transitions = sessions.transitions(scrobbles, schemas.TRACK_KEY).collect()
    expected = [
        (*ids[artist, title], ids[next_track], count)
        for artist, title, next_track, count in name_transitions
    ]
    assert expected and collect_sorted_rows(
        embeddings._id_transitions(scrobbles, tracks)
    ) == collect_sorted_rows(expected)

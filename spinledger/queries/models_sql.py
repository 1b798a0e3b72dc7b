"""DuckDB reference SQL for the queries in `models`."""

from spinledger.queries.inputs_sql import (
    DELIVERED,
    EXTRACTED,
    LANDED,
    LISTENING_MEASURES,
    PLAYS,
    build_incremental_load_ctes,
    to_home_time,
    build_plays_ctes,
)

STAGE_PLAYS = f"""
WITH {PLAYS}
SELECT listener_id, track_name, artist_name, album_name, played_at_ts, played_at, played_date, ms_played, source
FROM plays
"""

TOP_ARTISTS = f"WITH {PLAYS} SELECT listener_id, artist_name, {LISTENING_MEASURES} FROM plays GROUP BY ALL"

TOP_TRACKS = f"WITH {PLAYS} SELECT listener_id, track_name, artist_name, {LISTENING_MEASURES} FROM plays GROUP BY ALL"

LISTENING_DURATION = f"""
WITH {PLAYS}
SELECT listener_id, played_date, count(*) AS play_count, strftime(played_date, '%A') AS day_of_week,
       extract(week FROM played_date) AS week_number,
       played_date - CAST(isodow(played_date) - 1 AS INTEGER) AS week_start
FROM plays GROUP BY listener_id, played_date
"""

TOP_ALBUMS = f"""
WITH {PLAYS}
SELECT listener_id, artist_name, album_name, count(DISTINCT track_name) AS unique_tracks, {LISTENING_MEASURES}
FROM plays WHERE album_name <> '' GROUP BY ALL
"""

_MODEL_ROWS = """
model_rows AS (
    SELECT listener_id, 'stg_scrobbles' AS model, 1 AS play_count FROM plays
    UNION ALL SELECT listener_id, 'top_artists', count(*) FROM plays GROUP BY listener_id, artist_name
    UNION ALL SELECT listener_id, 'top_tracks', count(*) FROM plays GROUP BY listener_id, track_name, artist_name
    UNION ALL SELECT listener_id, 'listening_duration', count(*) FROM plays GROUP BY listener_id, played_date
)"""

BUILD_MODELS = f"""
WITH {PLAYS}, {_MODEL_ROWS}
SELECT listener_id, model, count(*) AS row_count, CAST(sum(play_count) AS BIGINT) AS play_total
FROM model_rows GROUP BY ALL
"""

QUALITY_REPORT = f"""
WITH {PLAYS},
faults AS (
    SELECT source, 'track_name' AS column_name FROM plays WHERE track_name IS NULL
    UNION ALL SELECT source, 'artist_name' FROM plays WHERE artist_name IS NULL
    UNION ALL SELECT source, 'played_at' FROM plays WHERE played_at IS NULL
    UNION ALL SELECT source, 'play_key' FROM timed WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
              GROUP BY source, listener_id, played_at_ts, artist_name, track_name HAVING count(*) > 1
),
tests AS (
    SELECT source, unnest(['track_name', 'artist_name', 'played_at', 'play_key']) AS column_name
    FROM (SELECT unnest(['lastfm', 'spotify']) AS source)
)
SELECT *, violations = 0 AS passed FROM (
    SELECT source, if(column_name = 'play_key', 'unique', 'not_null') AS check_name, column_name,
           (SELECT count(*) FROM plays p WHERE p.source = t.source) AS rows_checked,
           (SELECT count(*) FROM faults f WHERE f.source = t.source AND f.column_name = t.column_name) AS violations
    FROM tests t
)
"""

TOP_TRACKS_UPSERT = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")}, {build_plays_ctes("loaded")},
mart AS (SELECT listener_id, track_name, artist_name, {LISTENING_MEASURES} FROM plays GROUP BY ALL),
gains AS (SELECT listener_id, track_name, artist_name, count(*) AS gained FROM added GROUP BY ALL)
SELECT m.*, CASE WHEN gained IS NULL THEN 'kept' WHEN gained = play_count THEN 'inserted' ELSE 'updated' END AS change
FROM mart m LEFT JOIN gains g ON m.listener_id = g.listener_id
    AND m.track_name IS NOT DISTINCT FROM g.track_name AND m.artist_name IS NOT DISTINCT FROM g.artist_name
"""

RESTAGE_CHANGED_MONTHS = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")}, {build_plays_ctes("loaded")},
months AS (
    SELECT month, count(*) AS rows_after, count(DISTINCT listener_id) AS listeners_after FROM plays GROUP BY ALL
),
gains AS (
    SELECT CAST(date_trunc('month', {to_home_time("played_at_ts")}) AS DATE) AS month, count(*) AS gained
    FROM added GROUP BY ALL
)
SELECT month, rows_after - coalesce(gained, 0) AS rows_before, rows_after, listeners_after,
       gained IS NOT NULL AS rewritten
FROM months LEFT JOIN gains USING (month)
"""


def _snapshot_counts(scrobbles_table: str) -> str:
    return f"""
WITH {build_plays_ctes(scrobbles_table)}, {_MODEL_ROWS},
table_rows AS (
    SELECT listener_id, model AS table_name FROM model_rows
    UNION ALL SELECT listener_id, 'raw_scrobbles' FROM {scrobbles_table}
    UNION ALL SELECT listener_id, 'raw_spotify' FROM stored_exports
),
expected AS (
    SELECT listener_id, publish_to, unnest(
        ['raw_scrobbles', 'raw_spotify', 'stg_scrobbles', 'top_artists', 'top_tracks', 'listening_duration']
    ) AS table_name
    FROM listeners WHERE publish_to <> ''
)
SELECT listener_id, table_name, publish_to, count(table_rows.listener_id) AS row_count
FROM expected LEFT JOIN table_rows USING (listener_id, table_name) GROUP BY ALL
"""


PUBLISH_SNAPSHOT = _snapshot_counts("stored_scrobbles")

COMPACT_RAW_SCROBBLES = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")}
SELECT listener_id, count(*) AS row_count, count(DISTINCT loaded) AS distinct_rows,
       count(*) - count(played_at_ts) AS untimed_rows, max(played_at_ts) AS watermark
FROM loaded GROUP BY ALL
"""

PUBLISH_TO_DESTINATIONS = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")},
earlier AS ({_snapshot_counts("stored_scrobbles")}),
later AS ({_snapshot_counts("loaded")})
SELECT publish_to, table_name,
       sum(earlier.row_count)::BIGINT AS rows_before, sum(later.row_count)::BIGINT AS rows_after,
       bool_or(listener_id IN (SELECT listener_id FROM added)) AS republished
FROM earlier JOIN later USING (listener_id, table_name, publish_to) GROUP BY publish_to, table_name
"""

READ_SNAPSHOT = f"""
WITH {PLAYS},
copies AS (
    SELECT 'local' AS origin, * FROM plays
    UNION ALL SELECT 'published', * FROM plays SEMI JOIN (FROM listeners WHERE publish_to <> '') USING (listener_id)
)
SELECT origin, listener_id, count(*) AS play_count, min(played_date) AS min_date, max(played_date) AS max_date
FROM copies GROUP BY ALL
"""

DAILY_REFRESH = f"""
WITH {EXTRACTED}, {build_incremental_load_ctes("extracted")}, {build_plays_ctes("loaded")}
SELECT listener_id, artist_name, {LISTENING_MEASURES}, coalesce(publish_to, '') <> '' AS published
FROM plays LEFT JOIN listeners USING (listener_id) GROUP BY ALL
"""

REBUILD_FROM_SOURCES = f"""
WITH {EXTRACTED}, {DELIVERED}, no_table AS (FROM extracted WHERE false),
{build_incremental_load_ctes("extracted", stored="no_table")}, {build_plays_ctes("loaded", "new_exports")}
SELECT listener_id, count(*) FILTER (source = 'lastfm') AS lastfm_plays,
       count(*) FILTER (source = 'spotify') AS spotify_plays, count(DISTINCT artist_name) AS unique_artists,
       count(DISTINCT track_name) AS unique_tracks, count(DISTINCT played_date) AS active_days,
       min(played_date) AS min_date, max(played_date) AS max_date
FROM timed GROUP BY ALL
"""

"""DuckDB reference SQL for the results of the queries in `streams` once all input has been processed."""

from spinledger.queries.inputs_sql import (
    DELIVERED,
    EXTRACTED,
    LANDED,
    LISTENING_MEASURES,
    build_incremental_load_ctes,
    to_home_time,
    build_plays_ctes,
)

_SCROBBLES = f"""{LANDED},
scrobbles AS (
    SELECT listener_id, played_at_ts, artist_name, track_name, min(landed_at) AS first_landed_at,
           make_timestamp(played_at_ts * 1000000) AS utc_time
    FROM landed WHERE played_at_ts IS NOT NULL GROUP BY ALL
)"""

STREAM_INCREMENTAL_REFRESH = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")}, {build_plays_ctes("loaded")}
SELECT listener_id, artist_name, {LISTENING_MEASURES} FROM plays GROUP BY ALL
"""

STREAM_EXTRACT_RUNS = f"""
WITH {EXTRACTED}
SELECT listener_id, run_at, pages, count(landed_at) AS records,
       min(played_at_ts) AS min_uts, max(played_at_ts) AS max_uts
FROM (SELECT DISTINCT listener_id, run_at, pages FROM needed WHERE complete)
LEFT JOIN extracted USING (listener_id, run_at) GROUP BY ALL
"""

STREAM_EXPORT_REFRESH = f"""
WITH {DELIVERED}
SELECT listener_id, received_at, count(refreshed.listener_id) AS row_count,
       CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS ms_total, max(played_at) AS last_played_at
FROM refreshed FULL JOIN latest_sound USING (listener_id) GROUP BY ALL
"""

STREAM_DISTINCT_SCROBBLES = f"""
WITH {_SCROBBLES}
SELECT listener_id, played_at_ts, artist_name, track_name, {to_home_time("played_at_ts")} AS played_at FROM scrobbles
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {_SCROBBLES}
SELECT date_trunc('hour', utc_time) AS hour_start, count(*) AS play_count, count(DISTINCT listener_id) AS listener_count
FROM scrobbles WHERE first_landed_at <= utc_time + INTERVAL 259200 SECOND GROUP BY ALL
"""

STREAM_TRENDING_ARTISTS = f"""
WITH {_SCROBBLES},
windowed AS (
    SELECT CAST(utc_time AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, artist_name
    FROM scrobbles WHERE artist_name IS NOT NULL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_name) AS position,
       artist_name, count(*) AS play_count
FROM windowed GROUP BY window_start, artist_name QUALIFY position <= 20
"""

STREAM_SESSIONS = f"""
WITH {_SCROBBLES},
gaps AS (
    SELECT *, played_at_ts - lag(played_at_ts) OVER (PARTITION BY listener_id ORDER BY played_at_ts) AS gap
    FROM scrobbles
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY listener_id ORDER BY played_at_ts) AS n FROM gaps
)
SELECT listener_id, min(played_at_ts) AS start_ts, max(played_at_ts) AS end_ts, count(*) AS play_count
FROM numbered GROUP BY listener_id, n
"""

STREAM_NOW_PLAYING = f"""
WITH {LANDED},
latest AS (SELECT listener_id, max(landed_at) AS landed_at, max(played_at_ts) AS last_uts FROM landed GROUP BY ALL),
entries AS (
    SELECT * FROM landed WHERE uts IS NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, landed_at ORDER BY artist_name, track_name) = 1
)
SELECT listener_id, landed_at AS last_landed_at, entries.listener_id IS NOT NULL AS is_playing,
       artist_name, track_name, last_uts
FROM latest LEFT JOIN entries USING (listener_id, landed_at)
"""

STREAM_NOW_PLAYING_OUTCOMES = f"""
WITH {_SCROBBLES}
SELECT e.listener_id, e.landed_at, e.artist_name, e.track_name, max(s.played_at_ts) AS scrobble_ts,
       if(scrobble_ts IS NULL, 'unconfirmed', 'scrobbled') AS outcome
FROM (FROM landed WHERE uts IS NULL) e LEFT JOIN scrobbles s
    ON s.listener_id = e.listener_id AND s.artist_name = e.artist_name AND s.track_name = e.track_name
    AND s.utc_time BETWEEN e.landed_at - INTERVAL 3600 SECOND AND e.landed_at
GROUP BY e.listener_id, e.landed_at, e.artist_name, e.track_name
"""

"""DuckDB SQL equivalents of the `ingest` queries."""

from spinledger.queries.inputs_sql import (
    DELIVERED,
    EXTRACTED,
    LANDED,
    RAW_SCROBBLE_COLUMNS,
    build_incremental_load_ctes,
)

EXTRACT_SCROBBLES = f"""
WITH {EXTRACTED}
SELECT listener_id, run_at, track_name, artist_name, artist_mbid, album_name, album_mbid, uts, url FROM extracted
"""

EXTRACT_SINCE_WATERMARK = f"""
WITH {EXTRACTED},
bounds AS (SELECT listener_id, nullif(max(played_at_ts), 0) AS from_ts FROM stored_scrobbles GROUP BY ALL)
SELECT listener_id, run_at, from_ts, played_at_ts, track_name, artist_name
FROM extracted LEFT JOIN bounds USING (listener_id)
WHERE played_at_ts IS NOT NULL AND (from_ts IS NULL OR played_at_ts > from_ts)
"""

EXTRACT_LIVE_SERVICE = f"""
WITH bounds AS (
    SELECT listener_id, user_name, nullif(max(played_at_ts), 0) AS from_ts
    FROM listeners LEFT JOIN stored_scrobbles USING (listener_id) GROUP BY ALL
),
api_pages AS (
    SELECT listener_id, TIMESTAMP '2025-04-11' AS run_at, page_no, http_status, body
    FROM bounds b JOIN service_responses r ON r.user_name = b.user_name AND r.from_ts IS NOT DISTINCT FROM b.from_ts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listener_id, page_no ORDER BY coalesce(http_status = 429 OR http_status >= 500, true), response_id
    )
),
{EXTRACTED}
SELECT {RAW_SCROBBLE_COLUMNS} FROM extracted JOIN bounds USING (listener_id) WHERE played_at_ts > coalesce(from_ts, -1)
"""

EXTRACT_RUN_AUDIT = f"""
WITH {EXTRACTED},
page_facts AS (
    SELECT listener_id, run_at, count(*) AS n, bool_and(complete) AS complete,
           bool_or(total_tracks <> announced) AS moved
    FROM needed GROUP BY ALL
),
record_facts AS (SELECT listener_id, run_at, count(uts) AS timed, count(*) AS seen FROM needed_records GROUP BY ALL)
SELECT listener_id, run_at, total_pages, total_tracks, coalesce(n, 0) AS good_pages,
       coalesce(timed, 0) AS timed_records, coalesce(seen - timed, 0) AS now_playing,
       CASE WHEN complete IS NOT TRUE THEN 'failed'
            WHEN moved OR timed_records <> total_tracks THEN 'mismatch' ELSE 'ok' END AS status
FROM (SELECT DISTINCT listener_id, run_at FROM api_pages)
LEFT JOIN (FROM good WHERE page_no = 1) USING (listener_id, run_at)
LEFT JOIN page_facts USING (listener_id, run_at)
LEFT JOIN record_facts USING (listener_id, run_at)
"""

LOAD_SCROBBLES_BOOTSTRAP = f"""
WITH {LANDED}
SELECT {RAW_SCROBBLE_COLUMNS}
FROM landed ANTI JOIN (FROM landed WHERE uts IS NOT NULL AND played_at_ts IS NULL) USING (listener_id, landed_at)
WHERE played_at_ts IS NOT NULL
"""

LOAD_SCROBBLES_INCREMENTAL = (
    f"WITH {LANDED}, {build_incremental_load_ctes('landed')} SELECT * FROM loaded"
)

SCROBBLE_LOAD_AUDIT = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")},
counted AS (
    SELECT listener_id, landed_at, watermark, count(*) AS rows_read, count(*) - count(uts) AS now_playing,
           count(uts) - count(played_at_ts) AS malformed, count(*) FILTER (played_at_ts <= watermark) AS not_newer,
           count(played_at_ts) FILTER (accepted AND (watermark IS NULL OR played_at_ts > watermark)) AS rows_added
    FROM landed JOIN batches USING (listener_id, landed_at) GROUP BY ALL
)
SELECT *, CAST((SELECT count(*) FROM stored_scrobbles s WHERE s.listener_id = c.listener_id)
               + sum(rows_added) OVER (PARTITION BY listener_id ORDER BY landed_at) AS BIGINT) AS rows_stored
FROM counted c
"""

_SCROBBLE_JOIN_CONDITION = """s.listener_id = k.listener_id AND s.played_at_ts = k.played_at_ts
    AND s.artist_name IS NOT DISTINCT FROM k.artist_name AND s.track_name IS NOT DISTINCT FROM k.track_name"""

LATE_SCROBBLE_MERGE = f"""
WITH {LANDED},
landed_keys AS (
    SELECT listener_id, played_at_ts, artist_name, track_name,
           first(album_name ORDER BY landed_at DESC, album_name) FILTER (album_name <> '') AS new_album
    FROM landed WHERE played_at_ts IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT s.*, new_album, coalesce(s.album_name, '') = '' AND new_album IS NOT NULL AS updated
    FROM stored_scrobbles s LEFT JOIN landed_keys k ON {_SCROBBLE_JOIN_CONDITION}
)
SELECT listener_id, played_at_ts, artist_name, track_name, if(updated, new_album, album_name) AS album_name,
       if(updated, 'updated', 'kept') AS change
FROM compared
UNION ALL
SELECT k.*, 'inserted' FROM landed_keys k ANTI JOIN stored_scrobbles s ON {_SCROBBLE_JOIN_CONDITION}
"""

LOAD_EXPORTS = f"""
WITH {DELIVERED}
SELECT listener_id, artist_name, track_name, ms_played, ms_played / 1000 AS seconds_played, played_at,
       CAST(played_at AS DATE) AS played_date
FROM refreshed
"""

LOAD_AUDIT = f"""
WITH {LANDED}, {build_incremental_load_ctes("landed")}, {DELIVERED}
SELECT 'lastfm' AS feed, (SELECT count(*) FROM landed) AS rows_read, (SELECT count(*) FROM loaded) AS rows_stored
UNION ALL
SELECT 'spotify', (SELECT count(*) FROM export_records), (SELECT count(*) FROM refreshed)
"""

EXPORT_FILE_AUDIT = f"""
WITH {DELIVERED},
counted AS (
    SELECT listener_id, received_at, file_name, count(outcome) AS rows_read,
           count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'no_artist') AS no_artist,
           count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'kept') AS kept
    FROM files LEFT JOIN export_records USING (listener_id, received_at, file_name)
    WHERE is_music AND readable GROUP BY ALL
)
SELECT listener_id, received_at, file_name,
       CASE WHEN NOT is_music THEN 'ignored' WHEN NOT readable THEN 'unreadable'
            WHEN malformed > 0 THEN 'malformed' ELSE 'ok' END AS status,
       rows_read, malformed, no_artist, skipped, kept
FROM files LEFT JOIN counted USING (listener_id, received_at, file_name)
"""

EXPORT_REFRESH_DIFF = f"""
WITH {DELIVERED},
old_exports AS (SELECT listener_id, artist_name, track_name, ms_played, played_at FROM stored_exports),
fates AS (
    SELECT listener_id, 'unchanged' AS fate FROM (FROM old_exports INTERSECT ALL FROM new_exports)
    UNION ALL SELECT listener_id, 'added' FROM (FROM new_exports EXCEPT ALL FROM old_exports)
    UNION ALL SELECT listener_id, 'lost' FROM (FROM old_exports EXCEPT ALL FROM new_exports)
)
SELECT listener_id, received_at, count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'lost') AS lost
FROM latest_sound LEFT JOIN fates USING (listener_id) GROUP BY ALL
"""

SKIP_RATES = f"""
WITH {DELIVERED}
SELECT artist_name, track_name, count(*) AS starts, count(*) FILTER (ms_played <= 30000) AS skips,
       count(DISTINCT listener_id) AS listener_count, skips / starts AS skip_rate
FROM delivered WHERE ms_played IS NOT NULL AND artist_name <> 'Unknown Artist' GROUP BY artist_name, track_name
"""

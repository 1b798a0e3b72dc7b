"""Common table expressions shared by the DuckDB reference queries.

Each reference query defines the output of a named query in simple SQL, with the input tables registered as views.
They serve as a specification and provide the expected results in tests, and are not meant to scale.
"""


def to_home_time(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a local timestamp in the home time zone (Europe/Berlin)."""
    return f"timezone('Europe/Berlin', timezone('UTC', make_timestamp({epoch_seconds} * 1000000)))"


def parse_digits(expr: str) -> str:
    """Return SQL that parses a string of 1 to 10 digits as a BIGINT and yields null for any other value."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,10}}') THEN TRY_CAST({expr} AS BIGINT) END"


def build_plays_ctes(
    scrobbles_table: str = "stored_scrobbles", exports_table: str = "stored_exports"
) -> str:
    """Build the CTEs `plays` (union of the two raw tables) and `timed` (plays with a non-null timestamp)."""
    return f"""
plays AS (
    SELECT *, CAST(played_at AS DATE) AS played_date, CAST(date_trunc('month', played_at) AS DATE) AS month
    FROM (
        SELECT listener_id, track_name, artist_name, album_name, played_at_ts,
               {to_home_time("played_at_ts")} AS played_at, CAST(NULL AS BIGINT) AS ms_played, 'lastfm' AS source
        FROM {scrobbles_table} WHERE played_at_ts IS NOT NULL
        UNION ALL
        SELECT listener_id, track_name, artist_name, NULL, CAST(floor(epoch(played_at)) AS BIGINT),
               played_at, ms_played, 'spotify'
        FROM {exports_table}
    )
),
timed AS (SELECT * FROM plays WHERE played_at IS NOT NULL)"""


def build_incremental_load_ctes(
    source_table: str, stored: str = "stored_scrobbles"
) -> str:
    """Build the CTEs `batches` (per-batch watermarks), `added` (new rows) and `loaded` (the table after the load)."""
    return f"""
checked AS (
    SELECT listener_id, landed_at, max(played_at_ts) AS newest, count(uts) = count(played_at_ts) AS accepted
    FROM {source_table} GROUP BY ALL
),
batches AS (
    SELECT listener_id, landed_at, accepted, greatest(
        (SELECT max(s.played_at_ts) FROM {stored} s WHERE s.listener_id = b.listener_id),
        (SELECT max(e.newest) FROM checked e
         WHERE e.listener_id = b.listener_id AND e.landed_at < b.landed_at AND e.accepted)
    ) AS watermark
    FROM checked b
),
added AS (
    SELECT {RAW_SCROBBLE_COLUMNS} FROM {source_table} JOIN batches USING (listener_id, landed_at)
    WHERE accepted AND played_at_ts IS NOT NULL AND (watermark IS NULL OR played_at_ts > watermark)
),
loaded AS (SELECT {RAW_SCROBBLE_COLUMNS} FROM {stored} UNION ALL SELECT * FROM added)"""


RAW_SCROBBLE_COLUMNS = "listener_id, track_name, artist_name, artist_mbid, album_name, album_mbid, played_at_ts, url"

LISTENING_MEASURES = """count(*) AS play_count, count(DISTINCT played_date) AS days_listened,
       min(played_at) AS first_listened, max(played_at) AS last_listened"""

PLAYS = build_plays_ctes()

LANDED = f"""
landed AS (
    SELECT listener_id, landed_at, track.name AS track_name, track.artist."#text" AS artist_name,
           track.artist.mbid AS artist_mbid, track.album."#text" AS album_name, track.album.mbid AS album_mbid,
           track.date.uts AS uts, {parse_digits("track.date.uts")} AS played_at_ts, track.url AS url
    FROM landed_scrobbles
)"""

EXTRACTED = f"""
answers AS (
    SELECT DISTINCT listener_id, run_at, page_no,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
    FROM api_pages
),
contents AS (
    SELECT listener_id, run_at, page_no,
           json_extract_string(doc, '$.recenttracks."@attr".totalPages') AS pages_text,
           json_extract_string(doc, '$.recenttracks."@attr".total') AS tracks_text,
           CASE json_type(doc, '$.recenttracks.track')
               WHEN 'ARRAY' THEN json_extract(doc, '$.recenttracks.track[*]')
               WHEN 'OBJECT' THEN [json_extract(doc, '$.recenttracks.track')]
           END AS records
    FROM answers
),
good AS (
    SELECT listener_id, run_at, page_no, records,
           {parse_digits("pages_text")} AS total_pages, {parse_digits("tracks_text")} AS total_tracks
    FROM contents
    WHERE total_pages IS NOT NULL AND total_tracks IS NOT NULL
      AND len([r FOR r IN records IF json_type(r) = 'OBJECT']) = len(records)
),
needed AS (
    SELECT p.*, greatest(f.total_pages, 1) AS pages, f.total_tracks AS announced,
           count(*) OVER (PARTITION BY listener_id, run_at) = greatest(f.total_pages, 1) AS complete
    FROM good p JOIN good f USING (listener_id, run_at)
    WHERE f.page_no = 1 AND p.page_no BETWEEN 1 AND greatest(f.total_pages, 1)
),
needed_records AS (
    SELECT listener_id, run_at, run_at AS landed_at, complete, r ->> 'name' AS track_name,
           r ->> '$.artist."#text"' AS artist_name, r ->> '$.artist.mbid' AS artist_mbid,
           r ->> '$.album."#text"' AS album_name, r ->> '$.album.mbid' AS album_mbid,
           r ->> '$.date.uts' AS uts, {parse_digits("uts")} AS played_at_ts, r ->> 'url' AS url
    FROM (SELECT *, unnest(records) AS r FROM needed)
),
extracted AS (SELECT * FROM needed_records WHERE complete)"""

DELIVERED = f"""
documents AS (
    SELECT listener_id, received_at, file_name, file_name GLOB 'StreamingHistory_music_*.json' AS is_music,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM export_files
),
files AS (
    SELECT *, json_extract(doc, '$[*]') AS items,
           coalesce(json_type(doc) = 'ARRAY' AND len([r FOR r IN items IF json_type(r) = 'OBJECT']) = len(items),
                    false) AS readable
    FROM documents
),
export_records AS (
    SELECT listener_id, received_at, file_name, r ->> 'artistName' AS artist_name, r ->> 'trackName' AS track_name,
           r ->> 'msPlayed' AS ms_text, r ->> 'endTime' AS end_text, {parse_digits("ms_text")} AS ms_played,
           CASE WHEN regexp_full_match(end_text, '[0-9]{{4}}(-[0-9]{{1,2}}){{2}} ([01]?[0-9]|2[0-3]):[0-9]{{1,2}}')
                THEN try_strptime(end_text, '%Y-%m-%d %H:%M') END AS played_at,
           CASE WHEN (ms_text IS NULL) <> (ms_played IS NULL) OR (end_text IS NULL) <> (played_at IS NULL)
                     THEN 'malformed'
                WHEN coalesce(artist_name, 'Unknown Artist') = 'Unknown Artist' THEN 'no_artist'
                WHEN coalesce(ms_played, 0) <= 30000 THEN 'skipped'
                ELSE 'kept' END AS outcome
    FROM (SELECT listener_id, received_at, file_name, unnest(items) AS r FROM files WHERE is_music AND readable)
),
latest_sound AS (
    SELECT listener_id, max(received_at) AS received_at
    FROM (
        SELECT listener_id, received_at FROM files WHERE is_music GROUP BY ALL HAVING bool_and(readable)
        EXCEPT SELECT listener_id, received_at FROM export_records WHERE outcome = 'malformed'
    )
    GROUP BY ALL
),
delivered AS (SELECT * FROM export_records JOIN latest_sound USING (listener_id, received_at)),
new_exports AS (
    SELECT listener_id, artist_name, track_name, ms_played, played_at FROM delivered WHERE outcome = 'kept'
),
refreshed AS (
    SELECT * FROM new_exports
    UNION ALL BY NAME SELECT * FROM stored_exports ANTI JOIN latest_sound USING (listener_id)
)"""

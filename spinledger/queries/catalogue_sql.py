"""DuckDB SQL equivalents of the `catalogue` queries that can be expressed in SQL."""

from spinledger.queries.inputs_sql import PLAYS

ARTIST_NAME_VARIANTS = rf"""
WITH {PLAYS},
spellings AS (
    SELECT artist_name,
           trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded_name,
           count(*) AS play_count
    FROM plays GROUP BY artist_name
)
SELECT *, first(artist_name) OVER (PARTITION BY folded_name ORDER BY play_count DESC, artist_name) AS canonical_name,
       CAST(sum(play_count) OVER (PARTITION BY folded_name) AS BIGINT) AS merged_plays
FROM spellings WHERE folded_name <> ''
"""

ARTIST_IDENTITY_CLUSTERS = """
WITH RECURSIVE
spellings AS (SELECT artist_name, count(*) AS play_count FROM stored_scrobbles WHERE artist_name <> '' GROUP BY ALL),
ids AS (SELECT DISTINCT artist_name, artist_mbid FROM stored_scrobbles WHERE artist_name <> '' AND artist_mbid <> ''),
reached(artist_name, other) AS (
    SELECT artist_name, artist_name FROM spellings
    UNION
    SELECT r.artist_name, b.artist_name
    FROM reached r JOIN ids a ON a.artist_name = r.other JOIN ids b ON b.artist_mbid = a.artist_mbid
),
clustered AS (
    SELECT artist_name, play_count, min(other) AS root FROM spellings JOIN reached USING (artist_name) GROUP BY ALL
)
SELECT artist_name, play_count,
       first(artist_name) OVER (PARTITION BY root ORDER BY play_count DESC, artist_name) AS canonical_name,
       count(*) OVER (PARTITION BY root) AS cluster_names,
       CAST(sum(play_count) OVER (PARTITION BY root) AS BIGINT) AS cluster_plays
FROM clustered
"""

TRACK_TRANSITIONS = """
WITH heard AS (
    SELECT DISTINCT listener_id, played_at_ts, artist_name, track_name FROM stored_scrobbles
    WHERE played_at_ts IS NOT NULL AND artist_name <> '' AND track_name <> ''
),
neighbours AS (
    SELECT artist_name, track_name, lead(artist_name) OVER w AS next_artist, lead(track_name) OVER w AS next_track,
           lead(played_at_ts) OVER w - played_at_ts AS gap
    FROM heard WINDOW w AS (PARTITION BY listener_id ORDER BY played_at_ts, artist_name, track_name)
),
counted AS (SELECT * EXCLUDE (gap), count(*) AS transitions FROM neighbours WHERE gap <= 1800 GROUP BY ALL)
SELECT artist_name, track_name, row_number() OVER (w ORDER BY transitions DESC, next_artist, next_track) AS position,
       next_artist, next_track, transitions, transitions / sum(transitions) OVER w AS probability
FROM counted WINDOW w AS (PARTITION BY artist_name, track_name) QUALIFY position <= 5
"""

SIMILAR_ARTISTS = f"""
WITH {PLAYS},
liked AS (
    SELECT listener_id, artist_name FROM timed WHERE artist_name <> '' GROUP BY listener_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_name) <= 20
),
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_name) AS fans FROM liked),
pairs AS (
    SELECT a.artist_name, b.artist_name AS similar_artist, count(*) AS shared_fans,
           count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM sized a JOIN sized b USING (listener_id) WHERE a.artist_name <> b.artist_name
    GROUP BY a.artist_name, b.artist_name, a.fans, b.fans HAVING count(*) >= 2
)
SELECT artist_name, row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist) AS position,
       similar_artist, shared_fans, similarity
FROM pairs QUALIFY position <= 10
"""

"""DuckDB reference SQL for the queries in `listening`."""

from spinledger.queries.inputs_sql import PLAYS

_MATCHED = """
started AS (
    SELECT listener_id, artist_name, track_name, ms_played, played_at,
           CAST(floor(epoch(played_at)) - floor(ms_played / 1000) AS BIGINT) AS start_ts
    FROM stored_exports
),
matched AS (
    SELECT *, (
        SELECT min([abs(s.played_at_ts - e.start_ts), s.played_at_ts])[2] FROM stored_scrobbles s
        WHERE s.listener_id = e.listener_id AND s.artist_name = e.artist_name AND s.track_name = e.track_name
          AND abs(s.played_at_ts - e.start_ts) <= 60
    ) AS scrobble_ts
    FROM started e
)"""

CROSS_FEED_MATCHES = f"WITH {_MATCHED} SELECT * FROM matched"

DEDUPLICATED_PLAYS = f"""
WITH {_MATCHED}
SELECT listener_id, 'lastfm' AS source, played_at_ts, artist_name, track_name, CAST(NULL AS BIGINT) AS ms_played
FROM stored_scrobbles WHERE played_at_ts IS NOT NULL
UNION
SELECT listener_id, 'spotify', CAST(floor(epoch(played_at)) AS BIGINT), artist_name, track_name, ms_played
FROM matched WHERE scrobble_ts IS NULL
"""

FEED_COVERAGE = f"""
WITH {PLAYS},
months AS (
    SELECT listener_id, month, count(*) FILTER (source = 'lastfm') AS lastfm_plays,
           count(*) FILTER (source = 'spotify') AS spotify_plays, count(DISTINCT played_date) AS active,
           count(DISTINCT played_date) FILTER (source = 'lastfm') AS scrobbled,
           count(DISTINCT played_date) FILTER (source = 'spotify') AS exported
    FROM timed GROUP BY ALL
)
SELECT listener_id, month, lastfm_plays, spotify_plays, scrobbled + exported - active AS both_days,
       active - exported AS lastfm_only_days, active - scrobbled AS spotify_only_days
FROM months
"""

LISTENING_TIME_DAILY = f"""
WITH {PLAYS},
lengths AS (
    SELECT artist_name, track_name, list(ms_played ORDER BY ms_played)[(count(*) + 1) // 2] AS middle
    FROM stored_exports WHERE ms_played IS NOT NULL GROUP BY artist_name, track_name
),
lasting AS (
    SELECT *, if(source = 'lastfm', middle, ms_played) AS ms
    FROM timed LEFT JOIN lengths USING (artist_name, track_name)
)
SELECT listener_id, played_date, source, count(*) AS play_count, count(*) - count(ms) AS unknown_plays,
       CAST(coalesce(sum(ms), 0) AS BIGINT) AS ms_listened
FROM lasting GROUP BY ALL
"""

LISTENING_SESSIONS = f"""
WITH {PLAYS},
gaps AS (
    SELECT *, played_at_ts - lag(played_at_ts) OVER (PARTITION BY listener_id ORDER BY played_at_ts) AS gap FROM timed
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800) OVER (PARTITION BY listener_id ORDER BY played_at_ts) AS session_no
    FROM gaps
)
SELECT listener_id, session_no, min(played_at_ts) AS start_ts, max(played_at_ts) AS end_ts, count(*) AS play_count,
       count(DISTINCT artist_name) AS unique_artists
FROM numbered GROUP BY ALL
"""

LISTENING_STREAKS = f"""
WITH {PLAYS},
days AS (SELECT DISTINCT listener_id, played_date FROM timed),
starts AS (FROM days EXCEPT SELECT listener_id, played_date + 1 FROM days),
streaks AS (
    SELECT d.listener_id, s.played_date AS first_day, max(d.played_date) AS last_day, count(*) AS n
    FROM days d ASOF JOIN starts s ON d.listener_id = s.listener_id AND d.played_date >= s.played_date GROUP BY ALL
)
SELECT listener_id, CAST(sum(n) AS BIGINT) AS active_days, count(*) AS streak_count, max(n) AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       first(last_day ORDER BY n DESC, first_day) AS longest_end
FROM streaks GROUP BY ALL
"""

ROLLING_ACTIVITY = f"""
WITH {PLAYS}
SELECT listener_id, d.played_date, count(*) FILTER (p.played_date = d.played_date) AS play_count,
       count(*) FILTER (d.played_date - p.played_date < 7) AS plays_7d, count(*) AS plays_28d,
       count(DISTINCT artist_name) AS artists_28d
FROM (SELECT DISTINCT listener_id, played_date FROM timed) d JOIN timed p USING (listener_id)
WHERE d.played_date - p.played_date BETWEEN 0 AND 27 GROUP BY ALL
"""

ARTIST_DISCOVERY = f"""
WITH {PLAYS},
marked AS (
    SELECT *, month = min(month) OVER (PARTITION BY listener_id, artist_name) AS is_new
    FROM timed WHERE artist_name IS NOT NULL
)
SELECT listener_id, month, count(DISTINCT artist_name) AS unique_artists,
       count(DISTINCT artist_name) FILTER (is_new) AS new_artists,
       CAST(sum(new_artists) OVER (PARTITION BY listener_id ORDER BY month) AS BIGINT) AS known_artists,
       100 * count(*) FILTER (is_new) / count(*) AS new_share
FROM marked GROUP BY listener_id, month
"""

YEAR_IN_REVIEW = f"""
WITH {PLAYS},
days AS (SELECT listener_id, year(played_date) AS year, played_date, count(*) AS n FROM timed GROUP BY ALL),
fans AS (
    SELECT *, rank() OVER (PARTITION BY year, artist_name ORDER BY n DESC) AS fan_rank
    FROM (SELECT listener_id, year(played_date) AS year, artist_name, count(*) AS n FROM timed GROUP BY ALL)
    WHERE artist_name IS NOT NULL
),
totals AS (
    SELECT listener_id, year, CAST(sum(n) AS BIGINT) AS total_plays, count(*) AS active_days,
           first(played_date ORDER BY n DESC, played_date) AS busiest_day
    FROM days GROUP BY ALL
),
best AS (
    SELECT listener_id, year, list(artist_name ORDER BY n DESC, artist_name)[:5] AS ranked, max(n) AS top_artist_plays,
           first(fan_rank ORDER BY n DESC, artist_name) AS fan_rank
    FROM fans GROUP BY listener_id, year
)
SELECT totals.*, coalesce(ranked, []) AS top_artists, top_artist_plays, fan_rank
FROM totals LEFT JOIN best USING (listener_id, year)
"""

# DuckDB's time zone list also includes three-letter abbreviations and SystemV names that are not IANA zones.
LOCAL_TIME_ACTIVITY = f"""
WITH {PLAYS},
zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (len(name) <> 3 OR name IN
        ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
shifted AS (
    SELECT listener_id, coalesce(zones.name, 'Europe/Berlin') AS zone,
           timezone(zone, timezone('UTC', make_timestamp(played_at_ts * 1000000))) AS clock
    FROM timed LEFT JOIN listeners USING (listener_id) LEFT JOIN zones ON zones.name = time_zone
)
SELECT zone, strftime(clock, '%A') AS day_of_week, hour(clock) AS hour_of_day, count(*) AS play_count,
       count(DISTINCT listener_id) AS listener_count
FROM shifted GROUP BY ALL
"""

WEEKLY_CHART_MOVES = f"""
WITH {PLAYS},
weekly AS (
    SELECT CAST(date_trunc('week', played_date) AS DATE) AS week_start, track_name, artist_name, count(*) AS play_count
    FROM timed WHERE track_name IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL
),
chart AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, track_name, artist_name) AS position
    FROM weekly QUALIFY position <= 50
)
SELECT c.week_start, c.position, track_name, artist_name, c.play_count,
       min(e.position) FILTER (e.week_start = c.week_start - 7) AS previous_position,
       min(e.position) AS peak_position, count(*) AS weeks_on_chart
FROM chart c JOIN chart e USING (track_name, artist_name) WHERE e.week_start <= c.week_start GROUP BY ALL
"""

LISTENER_RETENTION = f"""
WITH {PLAYS},
active AS (SELECT DISTINCT listener_id, month FROM timed WHERE year(played_date) >= 1971),
members AS (SELECT listener_id, min(month) AS cohort_month FROM active GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
       count(*) AS active_listeners, count(*) / cohort_size AS retention
FROM active JOIN members USING (listener_id) JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

KPI_ROLLUP = f"""
WITH {PLAYS},
labelled AS (
    SELECT *, strftime(month, '%Y') AS in_year, strftime(month, '%Y-%m') AS in_month, source AS feed FROM timed
)
SELECT coalesce(in_month, in_year, 'all') AS period, coalesce(feed, 'all') AS source, count(*) AS total_plays,
       count(DISTINCT listener_id) AS unique_listeners, count(DISTINCT artist_name) AS unique_artists,
       count(DISTINCT track_name) AS unique_tracks, count(DISTINCT played_date) AS active_days
FROM labelled GROUP BY ROLLUP (in_year, in_month), ROLLUP (feed) HAVING count(*) > 0
"""

"""DuckDB SQL equivalents of the `dashboard` queries. Queries across all listeners apply no date filter."""

from spinledger.queries.inputs_sql import PLAYS

_COVERED = f"""{PLAYS},
requests AS (
    SELECT request_id, greatest(3, least(15, coalesce(trend_n, 5))) AS trend_n,
           greatest(3, least(10, coalesce(race_n, 5))) AS race_n
    FROM dashboard_requests
),
covered AS (
    SELECT request_id, timed.* FROM dashboard_requests JOIN timed USING (listener_id)
    WHERE start_date IS NULL OR end_date IS NULL OR played_date BETWEEN start_date AND end_date
)"""

# Aggregate across all listeners by using a single request that covers every play with a timestamp.
_POOLED = f"""{PLAYS},
requests AS (SELECT 0 AS request_id, 5 AS trend_n, 5 AS race_n),
covered AS (SELECT 0 AS request_id, * FROM timed)"""


def _per_request(panel_sql: str) -> str:
    return f"WITH {_COVERED} SELECT * FROM ({panel_sql})"


def _pooled(panel_sql: str) -> str:
    return f"WITH {_POOLED} SELECT * EXCLUDE (request_id) FROM ({panel_sql})"


# Use integer division for exact half-up rounding to one decimal place.
_KPIS = """
SELECT * EXCLUDE (months),
       (20 * total_plays + active_days) // nullif(2 * active_days, 0) / 10 AS avg_per_day,
       (20 * total_plays + months) // nullif(2 * months, 0) / 10 AS avg_per_month
FROM (
    SELECT request_id, count(source) AS total_plays, count(DISTINCT artist_name) AS unique_artists,
           count(DISTINCT track_name) AS unique_tracks, count(DISTINCT played_date) AS active_days,
           count(DISTINCT month) AS months
    FROM requests LEFT JOIN covered USING (request_id) GROUP BY ALL
)"""

_ARTISTS = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, artist_name) AS position,
       artist_name, count(*) AS play_count
FROM covered GROUP BY request_id, artist_name QUALIFY position <= 20"""

_TRACKS = """
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, track_name, artist_name) AS position,
       track_name, artist_name, count(*) AS play_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share
FROM covered GROUP BY request_id, track_name, artist_name QUALIFY position <= 50"""

_DAYS = """
SELECT request_id, played_date, count(*) AS play_count, strftime(played_date, '%A') AS day_of_week
FROM covered GROUP BY ALL"""

_HEATMAP = f"""
SELECT request_id, day_no, strftime(DATE '2023-12-31' + CAST(day_no AS INTEGER), '%A') AS day_of_week,
       {", ".join(f"count(*) FILTER (hour(played_at) = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM (SELECT request_id, unnest(range(1, 8)) AS day_no FROM requests)
LEFT JOIN (SELECT *, isodow(played_date) AS day_no FROM covered) USING (request_id, day_no) GROUP BY ALL"""

_TREND = f"""
SELECT request_id, month, artist_name, count(*) AS play_count
FROM covered JOIN ({_ARTISTS}) USING (request_id, artist_name) JOIN requests USING (request_id)
WHERE position <= trend_n GROUP BY ALL"""

_RACE = """
WITH racers AS (
    SELECT request_id, artist_name FROM covered JOIN requests USING (request_id) WHERE artist_name IS NOT NULL
    GROUP BY request_id, race_n, artist_name
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, artist_name) <= race_n
)
SELECT r.request_id, m.month, r.artist_name, count(*) FILTER (c.month <= m.month) AS cumulative_plays
FROM racers r JOIN (SELECT DISTINCT request_id, month FROM covered) m USING (request_id)
JOIN covered c ON c.request_id = r.request_id AND c.artist_name = r.artist_name GROUP BY ALL"""

_FRAMES = f"""
SELECT request_id, strftime(month, '%Y-%m') AS month_label,
       list(artist_name ORDER BY cumulative_plays, artist_name) AS artists,
       list(cumulative_plays ORDER BY cumulative_plays) AS totals,
       max(max(cumulative_plays)) OVER (PARTITION BY request_id) AS max_plays
FROM ({_RACE}) GROUP BY request_id, month"""

DASHBOARD_KPIS = _per_request(_KPIS)
DASHBOARD_TOP_ARTISTS = _per_request(_ARTISTS)
DASHBOARD_TOP_TRACKS = _per_request(_TRACKS)
DASHBOARD_DAILY_ACTIVITY = _per_request(_DAYS)
DASHBOARD_HEATMAP = _per_request(_HEATMAP)
DASHBOARD_ARTIST_TREND = _per_request(_TREND)
DASHBOARD_RACE_FRAMES = _per_request(_FRAMES)

DASHBOARD_DATE_BOUNDS = f"""
WITH {PLAYS}
SELECT listener_id, min(played_date) AS min_date, max(played_date) AS max_date
FROM listeners LEFT JOIN timed USING (listener_id) GROUP BY ALL
"""

_PANEL_ROWS = {
    "kpi_rows": _KPIS,
    "artist_rows": _ARTISTS,
    "track_rows": _TRACKS,
    "activity_rows": _DAYS,
    "heatmap_rows": _HEATMAP,
    "trend_rows": _TREND,
    "frame_rows": _FRAMES,
}

SERVE_DASHBOARD = _per_request(f"""
SELECT request_id, {", ".join(f"count(*) FILTER (panel = '{name}') AS {name}" for name in _PANEL_ROWS)}
FROM ({" UNION ALL ".join(f"SELECT request_id, '{name}' AS panel FROM ({sql})" for name, sql in _PANEL_ROWS.items())})
GROUP BY ALL""")

OVERALL_KPIS = _pooled(f"""
SELECT *, (SELECT min(played_date) FROM covered) AS min_date, (SELECT max(played_date) FROM covered) AS max_date
FROM ({_KPIS})""")

ARTIST_LEADERBOARD = _pooled(_ARTISTS)
TRACK_LEADERBOARD = _pooled(_TRACKS)
DAILY_ACTIVITY = _pooled(_DAYS)
WEEKDAY_HOUR_MATRIX = _pooled(_HEATMAP)
ARTIST_TREND = _pooled(_TREND)
RACE_FRAMES = _pooled(_FRAMES)

ARTIST_RACE = _pooled(f"""
SELECT *, row_number() OVER (PARTITION BY month ORDER BY cumulative_plays DESC, artist_name) AS position
FROM ({_RACE})""")

WEEKDAY_HOUR_COUNTS = f"""
WITH {PLAYS}
SELECT strftime(played_at, '%A') AS day_of_week, hour(played_at) AS hour_of_day,
       strftime(played_at, '%H:00') AS hour_label, count(*) AS play_count
FROM timed GROUP BY ALL
"""

CUMULATIVE_PLAYS = f"""
WITH {PLAYS},
grid AS (
    SELECT artist_name, unnest((SELECT list(DISTINCT month) FROM timed)) AS month
    FROM (SELECT DISTINCT artist_name FROM timed)
)
SELECT g.month, g.artist_name, count(p.month) AS cumulative_plays
FROM grid g LEFT JOIN timed p ON p.artist_name = g.artist_name AND p.month <= g.month GROUP BY ALL
"""

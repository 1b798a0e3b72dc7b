"""Explicit schemas for all inputs, and the names of the core tables."""

# Table names used in the warehouse and in published snapshots.
RAW_SCROBBLES = "raw_scrobbles"
RAW_EXPORTS = "raw_spotify"
STAGED_PLAYS = "stg_scrobbles"
TOP_ARTISTS = "top_artists"
TOP_TRACKS = "top_tracks"
LISTENING_DURATION = "listening_duration"

# Values of a play's `source` column.
SCROBBLE_FEED = "lastfm"
EXPORT_FEED = "spotify"
FEEDS = (SCROBBLE_FEED, EXPORT_FEED)

# Raw JSON record schemas for the two services. Numbers may be quoted or unquoted, so they are read as strings.
SCROBBLE_RECORD = (
    "name string, artist struct<`#text` string, mbid string>, album struct<`#text` string, mbid string>, "
    "date struct<uts string>, url string"
)
EXPORT_RECORD = "endTime string, artistName string, trackName string, msPlayed string"

LISTENERS = "listener_id bigint, user_name string, time_zone string, publish_to string"
SCROBBLES = (
    "listener_id bigint, track_name string, artist_name string, artist_mbid string, "
    "album_name string, album_mbid string, played_at_ts bigint, url string"
)
EXPORTS = "listener_id bigint, artist_name string, track_name string, ms_played bigint, played_at timestamp_ntz"
LANDED_SCROBBLES = (
    f"listener_id bigint, landed_at timestamp_ntz, track struct<{SCROBBLE_RECORD}>"
)
API_PAGES = "listener_id bigint, run_at timestamp_ntz, page_no int, http_status int, body string"
SERVICE_RESPONSES = "response_id bigint, user_name string, from_ts bigint, page_no int, http_status int, body string"
IMPORTS = "path string, listener_id bigint, arrived_at timestamp_ntz"
EXPORT_FILES = (
    "listener_id bigint, received_at timestamp_ntz, file_name string, body string"
)
DASHBOARD_REQUESTS = "request_id bigint, listener_id bigint, start_date date, end_date date, trend_n int, race_n int"

# Key columns for an extract run, a landed batch, an export delivery, a track and a scrobble.
RUN_KEY = ("listener_id", "run_at")
BATCH_KEY = ("listener_id", "landed_at")
DELIVERY_KEY = ("listener_id", "received_at")
TRACK_KEY = ("artist_name", "track_name")
SCROBBLE_KEY = ("listener_id", "played_at_ts", "artist_name", "track_name")

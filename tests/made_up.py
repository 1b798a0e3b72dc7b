"""Small input tables for tests. All listeners, names, pages and files are synthetic, including the malformed ones."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinledger import schemas
from spinledger.operators.staging import stage_plays
from spinledger.sources.dataset import INPUT_SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def seconds(text: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch seconds."""
    return int(at(text).replace(tzinfo=UTC).timestamp())


def clock(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_export_folder(output_dir: Path, files) -> str:
    """Write export file rows in the partitioned delivery layout and return the root directory."""
    for listener_id, received_at, file_name, body in files:
        partition_dir = (
            output_dir
            / f"listener_id={listener_id}"
            / f"received_at={received_at}".replace(":", "%3A")
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / file_name).write_text(body)
    return str(output_dir)


def make_scrobble(
    listener_id, played_at_ts, artist="Alder", track="Intro", album=None, mbid=None
) -> tuple:
    return (listener_id, track, artist, mbid, album, None, played_at_ts, None)


def make_export(listener_id, ended, artist="Alder", track="Intro", ms=180_000) -> tuple:
    return (
        listener_id,
        artist,
        track,
        ms,
        at(ended) if isinstance(ended, str) else ended,
    )


def create_plays_df(spark: SparkSession, scrobbles=(), exports=()) -> DataFrame:
    return stage_plays(
        table(spark, schemas.SCROBBLES, scrobbles),
        table(spark, schemas.EXPORTS, exports),
    )


def record(uts, artist="Alder", track="Intro", album=None) -> dict:
    """Build a scrobble in the API response format, or a now-playing entry if `uts` is None."""
    date_field = {} if uts is None else {"date": {"uts": str(uts)}}
    return {
        "name": track,
        "artist": {"#text": artist},
        "album": {"#text": album},
        **date_field,
    }


def make_batch(listener_id, landed_at: str, *records) -> list[tuple]:
    return [(listener_id, at(landed_at), item) for item in records]


def make_page_body(records, pages=1, total=None) -> str:
    total = len(records) if total is None else total
    return json.dumps(
        {
            "recenttracks": {
                "track": records,
                "@attr": {"totalPages": pages, "total": str(total)},
            }
        }
    )


def page(
    listener_id,
    run_at: str,
    page_number: int,
    body: str | None,
    status: int | None = 200,
) -> tuple:
    return (listener_id, at(run_at), page_number, status, body)


def listen(ended="2025-01-15 10:00", artist="Alder", track="Intro", ms=180_000) -> dict:
    """Build a single export file record."""
    return {"endTime": ended, "artistName": artist, "trackName": track, "msPlayed": ms}


def make_delivery(listener_id, received_at: str, *files) -> list[tuple]:
    """Build one row per music history file. Each file is given as a list of records or as raw text."""
    bodies = [
        json.dumps(file, indent=1) if isinstance(file, list) else file for file in files
    ]
    return [
        (listener_id, at(received_at), f"StreamingHistory_music_{n}.json", body)
        for n, body in enumerate(bodies)
    ]


ARTISTS = [
    *(
        None,
        "",
        " ",
        "null",
        "Alder",
        "alder",
        " Alder\t",
        "Birch  Row",
        "birch\nrow",
        "Çedar",
        "Çedar",
    ),
    *("ｶｷ", "\U0001f312", 'Say "hi"\\', "Unknown Artist", "unknown artist"),
    *(f"Band {number}" for number in range(12)),
]
TITLES = [None, "", "Intro", "intro", "Tide", "Écho", "ｶ", "\U0001fa90", "long " * 300]
ALBUMS = [None, "", "First", "Second"]

# Epoch zero (unset clocks), both 2024 DST transitions, month and year ends, and batch landing dates.
BASE_TIMESTAMPS = [
    0,
    *map(
        seconds,
        [
            "2024-03-31 00:30",
            "2024-10-27 00:00",
            "2024-01-31 22:30",
            "2024-12-31 22:00",
        ],
    ),
    *(
        seconds("2024-12-01 05:30") + days * 86400
        for days in (0, 1, 2, 6, 7, 27, 28, 29)
    ),
    *map(seconds, ["2025-03-22 11:00", "2025-03-25 11:00"]),
]
TIME_STEPS_SECONDS = [0, 0, 1, 59, 60, 61, 1799, 1800, 1801, 3599, 3600, 3601, 5400]
INVALID_TIMESTAMPS = ["", "n/a", "-5", "1.5", " 12", "12\n", "12345678901", "١٢"]


class _RandomValueGenerator(random.Random):
    """Samples from low-cardinality value pools so that collisions are frequent."""

    def moment(self) -> int:
        return self.choice(BASE_TIMESTAMPS) + self.choice(TIME_STEPS_SECONDS)

    def names(self) -> tuple:
        artist = self.choice(ARTISTS)
        return self.choice(
            [("Alder", "Intro"), (artist, "Tide"), (artist, self.choice(TITLES))]
        )

    def record(self) -> dict:
        timestamp = self.choice(
            [
                self.moment(),
                self.moment(),
                BASE_TIMESTAMPS[-1] + self.choice(TIME_STEPS_SECONDS),
                None,
            ]
        )
        return record(timestamp, *self.names(), self.choice(ALBUMS))


def awkward_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small tables dense in edge cases: ties, nulls, duplicates, DST transitions and malformed JSON."""
    rng = _RandomValueGenerator(seed)
    exports = _generate_exports(rng)
    return {
        "listeners": _generate_listeners(),
        "stored_scrobbles": _generate_scrobbles(rng),
        "stored_exports": exports,
        "landed_scrobbles": _generate_landed_scrobbles(rng),
        "api_pages": _generate_pages(rng),
        "export_files": _generate_export_files(exports),
        "dashboard_requests": _requests(rng),
        "service_responses": _generate_responses(rng),
    }


def _generate_scrobbles(rng: _RandomValueGenerator) -> list[tuple]:
    listener_ids = [1, 1, 1, 2, 3, 4, 99]
    mbids = [None, ""] * 20 + ["a", "b", "c"]
    rows = [
        make_scrobble(
            rng.choice(listener_ids),
            rng.moment(),
            *rng.names(),
            rng.choice(ALBUMS),
            rng.choice(mbids),
        )
        for _ in range(500)
    ]
    edge_cases = [
        make_scrobble(1, None),
        make_scrobble(5, None),
        make_scrobble(6, 0),
        make_scrobble(4, 9_999_999_999),
        make_scrobble(10, 5, None),
    ]
    return rows + edge_cases + rows[:30]


def _generate_exports(rng: _RandomValueGenerator) -> list[tuple]:
    durations_ms = [None, 30_001, 120_000, 180_000, 180_999, 240_000]
    rows = [
        make_export(
            rng.choice([1, 2, 7]),
            clock(rng.moment() + 180),
            *rng.names(),
            rng.choice(durations_ms),
        )
        for _ in range(200)
    ]
    end_times = [
        None,
        "1969-12-31 23:59:59.5",
        "1969-12-31 23:59:59.25",
        "2024-03-10 02:30",
    ]
    edge_cases = [
        make_export(8, None),
        make_export(23, "2024-01-01 10:00"),
        make_export(21, "2024-01-01 10:00", ms=5),
    ]
    return (
        rows
        + [make_export(2, end_time) for end_time in end_times]
        + edge_cases
        + rows[:15]
    )


def _generate_landed_scrobbles(rng: _RandomValueGenerator) -> list[tuple]:
    landing_times = [
        "03-25 11:00",
        "03-25 12:00",
        "03-25 12:00:00.000250",
        "03-28 11:00",
        "04-02 08:00",
    ]
    rows = []
    for listener_id in (1, 2, 5, 6, 9):
        for landing_time in landing_times:
            rows += make_batch(
                listener_id,
                f"2025-{landing_time}",
                *(rng.record() for _ in range(rng.choice([1, 3, 14]))),
            )
    rows += rows[::9]
    for index, invalid_ts in enumerate(INVALID_TIMESTAMPS):
        rows += make_batch(
            9,
            f"2025-03-24 0{index}:00",
            record(invalid_ts),
            record(1_900_000_000 + index),
        )
    return [
        *rows,
        *make_batch(
            11, "2025-03-24 09:00", None, {"name": "Intro"}, {"date": {"uts": None}}
        ),
        *make_batch(
            11, "2025-03-30 09:00", record("0000000007"), {"date": {"uts": "8"}}
        ),
        *make_batch(12, "2025-03-30 09:00", record("x")),
    ]


def _generate_listeners() -> list[tuple]:
    time_zones = [
        "America/New_York",
        "Asia/Kathmandu",
        "europe/london",
        "+02:00",
        None,
        "",
        "EST",
        "PST",
        "UTC",
        "Mars",
    ]
    destinations = ["shelf", "shelf", " ", None, ""] * 2
    return [
        (n, f"user{n}", *settings)
        for n, settings in enumerate(zip(time_zones, destinations), 1)
    ]


def _generate_pages(rng: _RandomValueGenerator) -> list[tuple]:
    valid_body = make_page_body([record(1_800_000_000)])
    malformed_bodies = [
        *(
            None,
            "",
            "<html>Back soon</html>",
            '{"error": 8}',
            valid_body[:-1],
            valid_body[:40],
            valid_body + "}",
            valid_body + " x",
            f"[{valid_body}]",
        ),
        *(
            valid_body.replace('"', "'"),
            valid_body + ',"x":1',
            valid_body + ',"complete":true} x',
            make_page_body("[]", 0, 0),
            make_page_body("{}"),
        ),
        *(
            make_page_body(records, total=1)
            for records in (
                None,
                "text",
                5,
                [None],
                [1],
                [[record(5)]],
                [record(5), "x"],
            )
        ),
        *(
            make_page_body([], pages=total_pages)
            for total_pages in (None, "", "1.0", -1, 9_999_999_999)
        ),
        make_page_body([], total="many"),
    ]
    pages = [
        page(20, f"2025-04-07 08:{minute:02d}", 1, body)
        for minute, body in enumerate(malformed_bodies)
    ]
    for listener_id in (1, 5, 6, 9):
        for run_at in (
            "2025-04-07 08:00",
            "2025-04-08 08:00:00.000125",
            "2025-04-10 08:00",
        ):
            pages += [
                page(
                    listener_id,
                    run_at,
                    n,
                    make_page_body([rng.record() for _ in range(4)], 2, 7),
                )
                for n in (1, 2, 3)
            ]
            pages.append(pages[-2])
    nonconforming_records = [
        {"name": 7, "artist": "text", "date": {"uts": 1_800_000_001}, "extra": [1]},
        {},
    ]
    return [
        *pages,
        page(2, "2025-04-07 08:00", 1, make_page_body(record(1_800_000_000), total=1)),
        page(
            2,
            "2025-04-07 09:00",
            1,
            make_page_body(nonconforming_records, pages="1", total=1),
        ),
        page(
            2,
            "2025-04-07 10:00",
            1,
            make_page_body([record("soon"), record(1_900_000_000)]),
        ),
        page(3, "2025-04-07 08:00", 1, make_page_body([], pages=0)),
        page(3, "2025-04-07 08:00", 0, valid_body),
        page(3, "2025-04-07 08:00", 2, None, status=None),
        page(3, "2025-04-08 08:00", 1, make_page_body([record(1_800_000_000)], 3, 3)),
        page(3, "2025-04-08 08:00", 3, make_page_body([record(1_800_000_002)], 3, 3)),
        page(3, "2025-04-09 08:00", 1, make_page_body([record(1_800_000_000)], 2, 2)),
        page(3, "2025-04-09 08:00", 2, make_page_body([record(1_800_000_000)], 2, 3)),
        page(4, "2025-04-07 08:00", 1, valid_body, status=500),
        page(4, "2025-04-07 08:05", 1, valid_body, status=None),
        page(4, "2025-04-07 08:10", 2, valid_body),
    ]


def _generate_responses(rng: _RandomValueGenerator) -> list[tuple]:
    """Generate API responses. Only listener 10 has a lower bound (5); listener 9's pages span multiple fetch rounds."""

    def make_body(pages: int) -> str:
        return make_page_body([rng.record(), record(5), record(6)], pages)

    rows = [
        *[
            ("user5", None, 1, 503, make_body(1)),
            ("user5", None, 1, 200, make_body(1)),
            ("user5", None, 1, 200, make_body(1)),
        ],
        *[
            ("user6", None, 1, 200, make_body(9_999_999_999)),
            ("user6", None, 2, 200, make_body(2)),
        ],
        *[("user7", None, 1, 200, make_body(3)), ("user7", None, 3, 200, make_body(3))],
        *[
            ("user8", None, 1, 404, make_body(1)),
            ("user8", None, 1, 200, make_body(1)),
            ("nobody", None, 1, 200, make_body(1)),
        ],
        *(
            ("user9", None, page_number, 200, make_body(18))
            for page_number in range(1, 20)
        ),
        *[("user10", None, 1, 200, make_body(1)), ("user10", 5, 1, 200, make_body(1))],
    ]
    return [(index, *row) for index, row in enumerate(rows)]


def _generate_export_files(stored_exports: list[tuple]) -> list[tuple]:
    redelivered_records = [
        listen(f"{ended:%Y-%m-%d %H:%M}", *play_fields)
        for listener_id, *play_fields, ended in stored_exports[:90]
        if listener_id == 1
    ]
    edge_cases = [
        *(
            listen("2025-2-3 4:5", ms=ms)
            for ms in (0, 30_000, 30_001, "0030001", None, 9_999_999_999)
        ),
        *(
            listen(artist=artist)
            for artist in (None, "", "Unknown Artist", "unknown artist")
        ),
        *(
            listen(None),
            listen(track=None),
            listen("2024-02-29 23:59"),
            {},
            {**listen(), "offline": True},
        ),
    ]
    malformed_records = [
        *map(
            listen,
            [
                "2025-02-30 10:00",
                "2025-01-15 10:00:30",
                "25-01-15 10:00",
                "2025-01-15 24:00",
                "",
            ],
        ),
        *(listen(ms=ms) for ms in ("3 min", -1, 1.5, "", True, 12_345_678_901)),
    ]
    malformed_bodies = [
        None,
        "",
        "{}",
        json.dumps(listen()),
        "[null]",
        "[1]",
        "[[]]",
        "[] x",
        "[{}",
        '"[]"',
    ]
    malformed_bodies += [
        '[],"x":1',
        '[],"complete":true} garbage',
        '[],"value":[]',
        "[]]",
        "[],[]",
        '[{"msPlayed": tru}]',
    ]
    invalid_files = [[item] for item in malformed_records] + malformed_bodies
    return [
        *make_delivery(1, "2025-03-25 08:00", [listen()]),
        *make_delivery(
            1,
            "2025-04-02 08:00",
            redelivered_records,
            edge_cases,
            redelivered_records[:5],
        ),
        *make_delivery(1, "2025-04-09 08:00", [listen()], "[{"),
        *make_delivery(22, "2025-04-09 08:00", edge_cases),
        *make_delivery(23, "2025-03-26 08:00", []),
        *(
            row
            for n, file in enumerate(invalid_files)
            for row in make_delivery(21, f"2025-04-01 08:{n:02d}", [listen()], file)
        ),
        (22, at("2025-04-09 08:00"), "StreamingHistory_podcast_0.json", "[{"),
        (7, at("2025-04-01 08:00"), "streaminghistory_music_0.json", "[]"),
        (7, at("2025-04-01 08:00"), "StreamingHistory_music_0xjson", "[]"),
    ]


def _requests(rng: _RandomValueGenerator) -> list[tuple]:
    dates_near_plays = [
        clock(timestamp).date() + timedelta(day_offset)
        for timestamp in BASE_TIMESTAMPS
        for day_offset in (0, 1)
    ]
    dates = [None, date.min, date.max, *dates_near_plays]
    sizes = [None, -1, 0, 3, 4, 10, 11, 40]
    listener_ids = [1, 1, 2, 3, 4, 7, 8, 10, 404]
    request_params = [
        (rng.choice(listener_ids), *rng.sample(dates, 2), *rng.choices(sizes, k=2))
        for _ in range(70)
    ]
    request_params += [
        (listener_id, None, None, 40, 40) for listener_id in (1, 1, 4, 10)
    ] + [(1, date.min, date.max, 3, 3)]
    return [
        (request_id, *params)
        for request_id, params in enumerate(request_params + request_params[:5])
    ]

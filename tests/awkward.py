"""A small edge-case dataset: ties, nulls, unusual codes, malformed lines and a hot key per table.

All data is synthetic, including the corrupted CSV and log lines.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from offblock import schemas
from offblock.schemas import LEG_KEY, TIME_COLUMNS, Table
from tests.support import CSV_HEADER, csv_line, leg

DAYS = [
    "2026-01-14",
    "2026-01-15",
    "2026-01-16",
    "2026-01-22",
    "2026-02-28",
    "2026-03-08",
]
AIRPORTS = ["HUB"] * 6 + [
    "AMS",
    "BCN",
    "ams",
    " AMS",
    '"AMS"',
    "",
    "ÅRØ",
    "A-1",
    "😀\\",
    "ｚ",
]
AIRLINES = ["ZZ"] * 5 + ["zz", "", "Y Y "]
TAILS = ["UNKNOWN"] * 4 + ["T1", "t1", "T2 ", "", None]
DELAY_SECONDS = [
    -150,
    -30,
    -29.999999,
    0,
    0,
    30,
    929.999999,
    930,
    1800,
    1800,
    3630,
    10830,
    86400,
]

TIMESTAMP_VARIANTS = [
    " 2026-03-08 02:30:00 ",
    "2026-01-15T08:00:00Z",
    "2026-01-15 08:00:00.5-03:30",
]
BAD_FIELDS = [
    *(("flight_date", text) for text in ["", " ", "2026", "2026-02-30", "2026-1-5"]),
    ("flight_date", "\ufeff2026-01-15"),
    *(
        ("actual_dep_ts", text)
        for text in ["", "  ", "2026-01-15", "2026-01-15 24:00:00"]
    ),
    *(
        ("sched_arr_ts", f"2026-01-15 08:00:00{suffix}")
        for suffix in [".1234567", " UTC", "\r", "\t"]
    ),
    ("origin", "ABCDEF"),
    ("airline", '"Z,Z"'),
    ("tail_num", "T" * 21),
]
NON_OBJECT_LINES = [
    None,
    "",
    "[]",
    "null",
    "7",
    "warning: disk",
    '{"message": "cut o',
    "{'a': 1}",
]


def make_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    history = _deduplicate_legs(
        [_make_leg(rng) for _ in range(700)] + _make_chronically_late_legs()
    )
    corrections = [
        {**_make_leg(rng), **_leg_key(row)} for row in rng.sample(history, 30)
    ]
    staged = _deduplicate_legs(
        [*corrections, *history[:10], _make_leg(rng, day="2026-03-09")]
    )
    uploads = _make_uploads(rng)
    return {
        schemas.FLIGHT_LEGS: history,
        schemas.STAGING: [
            {"id": 7 * n - 20, **row, "created_at": _make_load_time(rng, row)}
            for n, row in enumerate(staged)
        ],
        schemas.STAGED_BATCHES: _make_archive(rng, history),
        schemas.FLIGHT_UPLOADS: [
            {
                "upload_id": upload_id,
                "file_name": rng.choice(["legs.csv", "Übersicht (2).CSV", "", None]),
                "received_at": datetime(2026, 3, rng.randint(10, 12)),
            }
            for upload_id in list(uploads)[1:]
        ],
        schemas.UPLOAD_LINES: [
            {"upload_id": upload_id, "line_no": 10**12 * n - 5, "line_text": line}
            for upload_id, lines in uploads.items()
            for n, line in reversed(list(enumerate(lines)))
        ],
        schemas.KPI_REQUESTS: _make_requests(),
        schemas.REQUEST_LOGS: _make_log_lines(
            rng, [_make_request_event(rng) for _ in range(150)]
        )
        + _make_accepted_upload_logs(),
        schemas.TRANSFORM_LOGS: _make_log_lines(
            rng, [_make_transform_event(rng) for _ in range(150)]
        ),
    }


def _make_leg(rng: Random, day: str | None = None, null_share: float = 0.1) -> dict:
    day = day or rng.choice(DAYS)
    sched_dep = datetime.fromisoformat(day) + timedelta(
        minutes=30 * rng.choice([*range(14), 96])
    )
    sched_arr = sched_dep + timedelta(minutes=rng.choice([0, 30, 60, 60, 90.00001]))
    actual_dep = sched_dep + timedelta(seconds=rng.choice(DELAY_SECONDS))
    actual_arr = sched_arr + timedelta(seconds=rng.choice(DELAY_SECONDS))
    if rng.random() < null_share:
        actual_dep = actual_arr = None
    times = (
        None if rng.random() < null_share else t
        for t in (sched_dep, actual_dep, sched_arr, actual_arr)
    )
    return {
        "flight_date": date.fromisoformat(day),
        "airline": rng.choice(AIRLINES),
        "flight_num": rng.choice(["", "0"]) + str(rng.randrange(20)),
        "origin": rng.choice(AIRPORTS),
        "destination": rng.choice(AIRPORTS),
        **dict(zip(TIME_COLUMNS, times, strict=True)),
        "tail_num": rng.choice(TAILS),
    }


def _make_chronically_late_legs() -> list[dict]:
    return [leg("late", delay=40, day=f"2026-01-{day}") for day in range(12, 23)]


def _leg_key(flight: dict) -> dict:
    return {name: flight[name] for name in LEG_KEY}


def _deduplicate_legs(flights: list[dict]) -> list[dict]:
    return list(
        {tuple(_leg_key(flight).values()): flight for flight in flights}.values()
    )


def _make_load_time(rng: Random, flight: dict) -> datetime | None:
    midnight = datetime.fromisoformat(str(flight["flight_date"]))
    hours = rng.choice([None, -30, 0, 2.5, 6, 23.9999999, 24, 47.9, 48, 500])
    return None if hours is None else midnight + timedelta(hours=hours)


def _make_archive(rng: Random, history: list[dict]) -> list[dict]:
    base_legs = [*history[:25], *(_make_leg(rng) for _ in range(40))]
    versions = [[row, row, {**_make_leg(rng), **_leg_key(row)}] for row in base_legs]
    records = [rng.choice(rng.choice(versions)) for _ in range(200)]
    records += [rng.choice(versions[0]) for _ in range(100)]
    records += [
        leg("far", actual_dep_ts=datetime(2226, 2, 1)),
        leg("farther", actual_arr_ts=datetime(9026, 2, 1)),
        leg("early", actual_dep_ts=datetime(1026, 2, 1)),
        leg(origin="A-B", destination="C"),
        leg(origin="A", destination="B-C"),
    ]
    ids = rng.sample(range(-500, 500), len(records))
    return [
        {
            "id": n,
            "batch_id": rng.randrange(120),
            **row,
            "created_at": _make_load_time(rng, row),
        }
        for n, row in zip(ids, records, strict=True)
    ]


def _make_uploads(rng: Random) -> dict[int, list[str]]:
    keys = [
        _leg_key(row) for row in _deduplicate_legs([_make_leg(rng) for _ in range(40)])
    ]

    def make_lines(count: int, **overrides: str) -> list[str]:
        flights = (
            {**_make_leg(rng, null_share=0), **key} for key in rng.sample(keys, count)
        )
        return [csv_line({**flight, **overrides}) for flight in flights]

    resent_lines = make_lines(6)
    files = [
        [CSV_HEADER, *make_lines(5)],
        [],
        [CSV_HEADER],
        [CSV_HEADER, " \t", ""],
        [""],
        ["", CSV_HEADER, *make_lines(2)],
        ["", *make_lines(3)],
        make_lines(4),
        [
            f"\ufeff{CSV_HEADER}\r",
            *(f"\x01 {line}  ,extra,\x00\r" for line in make_lines(30)),
            "\r",
        ],
        [CSV_HEADER, *resent_lines],
        ["other header", *(f"{line}\r" for line in reversed(resent_lines))],
        [CSV_HEADER, *resent_lines, resent_lines[0]],
        [resent_lines[0], *resent_lines[:3]],
        [CSV_HEADER, *make_lines(2), CSV_HEADER],
        [CSV_HEADER, *make_lines(2), "a;b;c", make_lines(1)[0].rpartition(",")[0]],
        [CSV_HEADER, *make_lines(1, origin="ABCDE  ", tail_num="T\r1")],
        [
            CSV_HEADER,
            *make_lines(1, flight_num="huge", actual_arr_ts="9026-01-01 00:00:00") * 2,
        ],
        *(
            [CSV_HEADER, *make_lines(4, actual_dep_ts=text)]
            for text in TIMESTAMP_VARIANTS
        ),
        *(
            [CSV_HEADER, *make_lines(1), *make_lines(1, **{name: text})]
            for name, text in BAD_FIELDS
        ),
    ]
    return dict(enumerate(files, start=-2))


def _make_requests() -> list[dict]:
    endpoints = [
        "/kpis/delay-by-route",
        "/kpis/on-time-by-airport",
        "/KPIS/DELAY-BY-ROUTE",
        "",
    ]
    dates = [
        *DAYS,
        "2027-01-01",
        "2026-02-30",
        " 2026-01-15",
        "2026-01-15\n",
        "2026",
        "",
        None,
    ]
    requests = [(endpoint, text) for endpoint in endpoints for text in dates] * 2
    return [
        {
            "request_id": n,
            "requested_at": datetime(2026, 3, 9),
            "endpoint": path,
            "date_text": text,
        }
        for n, (path, text) in enumerate(requests)
    ]


def _make_request_event(rng: Random) -> dict:
    status = rng.choice([200, 399, 400, 499, 500, 599, 600])
    duration = rng.randrange(900)
    end_msg = f"request_end status={status} durationMs={duration:03}"
    times = [
        "2026-03-08T02:30:00.125Z",
        "2026-03-08T23:59:59.999Z",
        "2026-03-09T01:00:00+02:00",
    ]
    times += ["2026-03-09T00:00:00Z", "2026-02-30T00:00:00Z", "now"]
    return {
        "@timestamp": rng.choice(times),
        "message": rng.choice(
            [end_msg, end_msg, f"{end_msg} ", "request_start contentLength=-1", "ping"]
        ),
        "correlationId": rng.choice(["same", str(rng.randrange(9))]),
        "requestId": rng.choice(["same", str(rng.randrange(60))]),
        "path": rng.choice(["/ingest/flights", "/kpis/delay-by-route", ""]),
    }


def _make_accepted_upload_logs() -> list[dict]:
    base_event = {"path": "/ingest/flights", "httpMethod": "POST"}
    base_event["message"] = "request_end status=200 durationMs=1"
    times = [
        "00:00:00",
        "00:09:18",
        "00:09:18",
        "02:09:18.001",
        "05:00:00",
        "23:00:00",
        "23:30:00",
    ]
    events = (
        {
            **base_event,
            "@timestamp": f"2026-03-08T{time}Z",
            "requestId": f"upload-{n % 6}",
        }
        for n, time in enumerate(times)
    )
    return [{"container": "a", "line_text": json.dumps(event)} for event in events]


def _make_transform_event(rng: Random) -> dict:
    steps = [
        "refresh_fact",
        "kpi_delay_by_route_day",
        "kpi_on_time_by_airport_day",
        "vacuum",
    ]
    statuses = ["start", "success", "failed", "end", "end"]
    metric_values = [-1, 0, 12, 2**40, 1.5, "12", None]
    utc_offsets = ["+0200", "-0330", "+0000", "", "+9900"]
    return {
        "timestamp": "2026-03-08T02:09:18" + rng.choice(utc_offsets),
        "message": rng.choice(
            ["step_end"] * 4 + [f"transform_{status}" for status in statuses]
        ),
        "jobRunId": rng.choice(["same", str(rng.randrange(30))]),
        "step": rng.choice(steps),
        "rows": rng.choice(metric_values),
        "durationMs": rng.choice(metric_values),
    }


def _make_log_lines(rng: Random, events: list[dict]) -> list[dict]:
    lines = [
        json.dumps({k: v for k, v in e.items() if rng.random() > 0.05}) for e in events
    ]
    malformed_lines = [
        variant
        for line in lines[:10]
        for variant in (
            line[:-1],
            f"{line} and more",
            f"[{line}]",
            f"{line},{line}",
            f"{line}]",
        )
    ]
    malformed_lines += [f"{line},null] and more" for line in lines[:10]]
    return [
        {"container": rng.choice("ab"), "line_text": line}
        for line in [*lines[10:], *lines[10:40], *malformed_lines, *NON_OBJECT_LINES]
    ]

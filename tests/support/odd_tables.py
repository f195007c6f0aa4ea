"""Small tables of edge-case rows. All data, including the malformed text, is synthetic.

One hot user accounts for a third of the rows. The data covers nulls in every nullable column, exact duplicates, ties,
boundary values, long and cyclic chains, and timestamps inside a daylight saving gap and before the Unix epoch.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.jobs.landing.ingest import CSV_HEADER
from millrace.jobs.landing.rules import RAW_COLUMNS
from millrace.sources.tables import SCHEMAS, table_uri
from tests.support.frames import time_at, get_column_types

HOT_USER_ID = 7
_USER_IDS = [*range(-2, 40), 2**40]
_EVENT_CATEGORIES = {
    "product_view": "browse",
    "search": "find",
    "cart_add": "commerce",
    "checkout": "commerce",
    "purchase": "commerce",
    "login": "account",
    "share": "unheard of",
    "never_used": "support",
}
_EVENT_TYPES = [
    *list(_EVENT_CATEGORIES)[:-1] * 4,
    None,
    "",
    " ",
    "Purchase",
    "purchase ",
    "поиск",
    "～",
    "\U0001f6d2",
    "x" * 3000,
]
_COUNTRIES = ["RU", "RU", "ru", " RU", "DE", "KZ", "", None]
_COUNTRY_IDS = [1, 1, 1, 2, 3, 4, 99, None]
_MICROSECOND = timedelta(microseconds=1)
_DELAY_THRESHOLDS = [
    timedelta(0),
    timedelta(minutes=1),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(minutes=-5),
]
_DELAYS = [timedelta(seconds=1)] * 25 + [
    limit + _MICROSECOND * offset
    for limit in _DELAY_THRESHOLDS
    for offset in (-1, 0, 1)
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7 ",
    "\t+7",
    "007.",
    "7.9",
    "-0.5",
    ".5",
    "7,0",
    "1e2",
    "٧",
    "2147483647",
    "2147483648",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 00:00:00",
    "2025-03-09 24:00:00",
    "2025-3-9 1:30:00",
    "1741483800",
    "soon",
]
_TIMESTAMP_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 12 + [
    "%Y-%m-%dT%H:%M:%SZ",
    "%d.%m.%Y %H:%M:%S",
    " %Y-%m-%d %H:%M:%S",
]
_EDGE_CASE_CSV_LINES = [
    "",
    " \t",
    CSV_HEADER,
    ",,,",
    '"","a,b","say ""hi""",',
    '1,a"b,c,d',
    '1,"open,c,d',
    "1;2;3;4",
    "1,2,3,4\r5",
]
_EDGE_CASE_JSON_LINES = [
    "",
    "{}",
    "[{}]",
    "7",
    "null",
    "{}{}",
    "{'amount_raw': 1}",
    '{"amount_raw": ',
    '{"a": {"amount_raw": 1}}',
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_FILES_PER_TABLE = 3


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "user_events": _generate_events(rng),
        "raw_events": _generate_raw_events(rng),
        "landing_lines": _generate_landing_lines(rng),
        "user_transactions": _generate_transactions(rng),
        "user_profiles": _generate_profiles(rng),
        "profile_updates": _generate_updates(rng),
        "countries": [
            (1, "RU", "east"),
            (2, "DE", "west"),
            (3, "KZ", "east"),
            (4, "KZ", "east"),
            (5, "JP", "far"),
        ],
        "event_kinds": list(_EVENT_CATEGORIES.items()),
    }


def write(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write every declared table as multiple Parquet files. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        table_dir = Path(table_uri(str(data_dir), table_name))
        table_dir.mkdir(parents=True)
        for part in range(_FILES_PER_TABLE):
            write_parquet_file(
                table_name,
                tables.get(table_name, [])[part::_FILES_PER_TABLE],
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


def write_parquet_file(table_name: str, rows: list[tuple], path: Path) -> None:
    """Write rows to a single Parquet file with the declared schema of ``table_name``, without using Spark."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in get_column_types(table_name).items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _random_user_id(rng: Random) -> int | None:
    return rng.choices(
        [HOT_USER_ID, None, rng.choice(_USER_IDS[:6]), rng.choice(_USER_IDS)],
        [7, 1, 6, 6],
    )[0]


def _random_timestamp(rng: Random) -> datetime:
    days = rng.choice([-70, -28, -7, -1, 0, 0, 0, 0, 6, 7])
    return time_at(
        days=days,
        minutes=rng.choice([-90, 0, 30, 60]),
        seconds=rng.choice([-1, 0, 0, 1, 2, 5]),
    )


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(_EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.08
        else timestamp.strftime(rng.choice(_TIMESTAMP_FORMATS))
    )


def _generate_events(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(1200):
        timestamp = _random_timestamp(rng) + rng.choice([0, 0, 0, 1]) * _MICROSECOND
        user_id = _random_user_id(rng)
        event_time = rng.choices(
            [timestamp, None, datetime(1969, 12, 31, 23, 59), datetime(2099, 1, 1)],
            [40, 1, 1, 1],
        )[0]
        # Consecutive user IDs share a device, forming chains that break at every tenth user.
        device_id = (
            None
            if user_id is None or user_id % 10 == 0
            else rng.choice([None, user_id, user_id + 1])
        )
        delay = rng.choice([*_DELAYS, timedelta(days=40)])
        rows.append(
            (
                rng.randrange(-100, 1500),
                user_id,
                rng.choice(_EVENT_TYPES),
                event_time,
                timestamp + delay,
                device_id,
            )
        )
    redelivered = [
        (*row[:4], row[4] + timedelta(hours=rng.choice([1, 23, 900])), None)
        for row in rows[:80]
    ]
    return (
        rows
        + redelivered
        + rows[100:140]
        + [(5, HOT_USER_ID, "checkout", time_at(), time_at(), None)] * 100
    )


def _generate_raw_fields(rng: Random) -> tuple:
    user_id = (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.15
        else str(_random_user_id(rng))
    )
    event_type = rng.choice(
        [
            "login",
            " LOGIN ",
            "login\t",
            "logn",
            "shaRE",
            "sharch",
            "ПОИСК",
            "",
            " ",
            None,
        ]
    )
    return (
        user_id,
        event_type,
        _random_timestamp_string(rng, _random_timestamp(rng)),
        rng.choice(_EDGE_CASE_NUMBERS),
    )


def _generate_raw_events(rng: Random) -> list[tuple]:
    feeds = ["web", "web", "007", "a/b=c %"]
    rows = [
        (
            batch_id,
            *_generate_raw_fields(rng),
            rng.choice(feeds),
            time_at(days=12 * batch_id),
        )
        for batch_id in rng.choices(range(6), k=900)
    ]
    return (
        rows + [(6, *row[1:6], time_at(days=400)) for row in rows[:50]] + rows[:1] * 100
    )


def _generate_landing_lines(rng: Random) -> list[tuple]:
    def generate_csv_line() -> str:
        return ",".join(
            rng.choice(["{}", '"{}"']).format(field or "")
            for field in _generate_raw_fields(rng)
        )

    def generate_json_line() -> str:
        fields = rng.sample(
            list(zip(RAW_COLUMNS, _generate_raw_fields(rng))), rng.choice([3, 4])
        )
        return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)

    lines_by_file = {"notes.txt": ["1,2,3,4"]}
    for stem in ["plain", "_hidden", "a b+c%20=/*" + "д" * 100]:
        lines_by_file[f"{stem}.csv"] = [
            CSV_HEADER,
            *[generate_csv_line() for _ in range(30)],
            *_EDGE_CASE_CSV_LINES,
        ]
        lines_by_file[f"{stem}.jsonl"] = [
            *_EDGE_CASE_JSON_LINES,
            *[generate_json_line() for _ in range(30)],
            '{"amount_raw": -12}',
        ]
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _generate_transactions(rng: Random) -> list[tuple]:
    rows = []
    for txn_id in rng.sample(range(-50, 2000), 700):
        timestamp = _random_timestamp(rng)
        amount = rng.choice(
            [None, 0, 499, 499, 499, -499, 999, 2**40, -(2**40), rng.randrange(5000)]
        )
        rows.append(
            (
                txn_id,
                _random_user_id(rng),
                _random_timestamp_string(rng, timestamp),
                amount,
                timestamp + rng.choice(_DELAYS),
            )
        )
    return [
        *rows,
        (3000, 500, None, None, time_at()),
        (3001, 500, "soon", None, time_at()),
        (3002, 501, None, -5, time_at()),
    ]


def _generate_profiles(rng: Random) -> list[tuple]:
    inviter_by_user = {
        user_id: rng.choice([None, HOT_USER_ID, 12345, user_id - 1])
        for user_id in _USER_IDS
        if user_id % 4
    }
    inviter_by_user |= {user_id: user_id + 1 for user_id in range(100, 140)} | {
        user_id: HOT_USER_ID for user_id in range(300, 400)
    }
    inviter_by_user |= {
        HOT_USER_ID: None,
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        204: 203,
    }
    return [
        (user_id, rng.choice(_COUNTRIES), rng.choice(_COUNTRY_IDS), inviter_id)
        for user_id, inviter_id in inviter_by_user.items()
    ]


def _generate_updates(rng: Random) -> list[tuple]:
    rows = []
    for update_id in rng.sample(range(1000), 240):
        user_id = rng.choice([HOT_USER_ID, *rng.sample(_USER_IDS[:30], 2)])
        timestamp = _random_timestamp(rng)
        op = rng.choice(["insert", "update", "update", "delete", "delete", "DELETE"])
        received_at = timestamp + timedelta(days=rng.choice([0, 0, 50]))
        rows.append(
            (
                update_id,
                user_id,
                op,
                rng.choice(_COUNTRIES),
                rng.choice(_COUNTRY_IDS),
                timestamp,
                received_at,
            )
        )
    return rows + rows[:20]

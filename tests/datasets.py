"""Small test dataset builders. All customers, devices and malformed lines are synthetic."""

import json
import math
import random

import pyarrow.parquet as pq

from gaitkeeper.feeds import CUSTOMER, DEVICE, FEEDS, PHONE, PRIVACY_REQUESTS
from gaitkeeper.functions.instants import DAY_MS, MAX_TIMESTAMP
from gaitkeeper.operators.timelines import MAX_RANGE_JOIN_ROWS_PER_KEY, TIME_BUCKET_MS
from tests.support import arrow_table, customer

ARCHIVE_COLUMNS = {
    "line_id": "bigint",
    "delivery": "int",
    "file_path": "string",
    "line": "string",
}

# Boundary cases for every filter. Phone readings are identified by x, device readings by distance.
CUSTOMERS = [
    customer("ann@example.com", "A", 1000),
    customer("bob@example.com", "B", sharewithpublicasofdate=1),
    customer("cat@example.com", "C", 5000),
    customer("dan@example.com", "D", 2000),
    customer("eve@example.com", "E", 0),
    customer(None, "F", 1000),
    customer("gus@example.com", "G"),
]
PHONES = [
    ("ann@example.com", 999, 1.0),
    ("ann@example.com", 1000, 2.0),
    ("ann@example.com", 3000, 3.0),
    ("ann@example.com", 3000, 3.0),
    ("ann@example.com", None, 4.0),
    ("bob@example.com", 3000, 5.0),
    ("cat@example.com", 3000, 6.0),
    ("dan@example.com", 3000, 7.0),
    ("ANN@example.com", 3000, 8.0),
    (None, 3000, 9.0),
]
DEVICES = [
    (1000, "A", 10),
    (3000, "A", 11),
    (3001, "A", 12),
    (3000, "B", 20),
    (3000, "C", 30),
    (1000, "D", 40),
    (3000, "D", 41),
    (3000, "Z", 50),
    (3000, None, 60),
]

_MALFORMED_LINES = ["", " \t ", "{}", "[1]", "7", "null", "upload failed"]
_MALFORMED_LINES += ['{"email": "cut', '{"x": 1} x']
_EDGE_CASE_VALUES = [
    None,
    "",
    "n/a",
    "12",
    "-1.5",
    2.5,
    1e30,
    2**31,
    2**63,
    True,
    {"value": 1},
    [1],
]
_BIRTHDAYS = [
    None,
    "",
    "1990-02-30",
    "1323-01-01",
    "0000-01-01",
    "2024-12-31",
    "2000-01-01\n",
]
_BIRTHDAYS += ["1582-10-10", "2025-01-01", "1-1-1", "1900-01-01"]
_PATHS = [
    "a.json",
    "b.JSON",
    "sub/c.json",
    "_late.json",
    "d.json/e.json",
    "k=v/é f.gz",
    "../g",
]
_OMITTED_JSON_VALUES = ("None", "nan", "inf", "-inf")


def write_dataset(output_dir, landing_rows, archives, requests):
    tables = {PRIVACY_REQUESTS.name: arrow_table(PRIVACY_REQUESTS.columns, requests)}
    for feed, rows, lines in zip(FEEDS, landing_rows, archives):
        tables[feed.landing] = arrow_table(feed.columns, rows)
        tables[f"{feed.name}_lines"] = arrow_table(ARCHIVE_COLUMNS, lines)
    for sensor in (PHONE, DEVICE):
        tables[f"{sensor.name}_service"] = tables[sensor.landing].slice(100)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_dataset(output_dir):
    return write_dataset(output_dir, [[], [], []], [[], [], []], [])


def write_edge_case_dataset(output_dir, seed=0):
    """Write random low-cardinality rows with many ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    emails = [
        f"{name}@example.com" for name in ("a", "b", "c", "d", "e", "é", "～", "😀")
    ] + [""]
    serials = [f"s{i}" for i in range(8)] + [""]
    invalid_keys = [
        None,
        "A@example.com",
        " b@example.com ",
        "É@example.com",
        "S1",
        "s2 ",
        "unknown",
    ]
    base_timestamps = [
        0,
        TIME_BUCKET_MS,
        5 * DAY_MS,
        19_880 * DAY_MS,
        1_719_835_200_000,
    ]
    offsets = [
        -60_001,
        -1_000,
        -151,
        -100,
        -50,
        -1,
        0,
        1,
        50,
        100,
        101,
        150,
        1_001,
        61_001,
    ]

    def random_timestamp():
        if rng.random() < 0.06:
            return rng.choice(
                [None, MAX_TIMESTAMP, MAX_TIMESTAMP - 50, -(10**18), 2_000_000_000_000]
            )
        return rng.choice(base_timestamps) + rng.choice(offsets)

    def random_key(known_keys):
        return rng.choice(invalid_keys if rng.random() < 0.15 else known_keys)

    def random_axis(low=-8, high=8):
        special_values = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e30]
        return (
            rng.choice(special_values)
            if rng.random() < 0.12
            else rng.randint(low, high) / 4
        )

    # Steps always occur at odd timestamps, which gives the models a signal to learn.
    def make_phone_reading():
        ts = random_timestamp()
        return (
            random_key(emails),
            ts,
            random_axis(),
            random_axis(),
            random_axis(-2, -1) if (ts or 0) % 2 else random_axis(-5, -3),
        )

    def make_device_reading():
        ts = random_timestamp()
        distances = [0, 149] if (ts or 0) % 2 else [150, 1023]
        return ts, random_key(serials), rng.choice([None, -1, *distances, *distances])

    def make_customer():
        return customer(
            random_key(emails),
            random_key(serials),
            random_timestamp() if rng.random() < 0.7 else None,
            customername=rng.choice([None, "", 'Zoë "Z" \\ 😀']),
            phone=rng.choice([None, "007"]),
            birthday=rng.choice(_BIRTHDAYS),
            registrationdate=random_timestamp(),
            lastupdatedate=rng.choice(
                [
                    None,
                    -1,
                    0,
                    TIME_BUCKET_MS,
                    3 * TIME_BUCKET_MS,
                    3 * TIME_BUCKET_MS + 1,
                ]
            ),
            sharewithpublicasofdate=random_timestamp(),
        )

    row_factories = {
        CUSTOMER: (make_customer, 30),
        PHONE: (make_phone_reading, 400),
        DEVICE: (make_device_reading, 300),
    }

    def generate_rows(feed):
        make_row, count = row_factories[feed]
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_json_line(feed, row):
        if rng.random() < 0.08:
            return rng.choice(_MALFORMED_LINES)
        values = row if isinstance(row, dict) else dict(zip(feed.columns, row))
        fields = [
            (k, v) for k, v in values.items() if str(v) not in _OMITTED_JSON_VALUES
        ]
        if rng.random() < 0.2:
            numeric_columns = [
                name for name, dtype in feed.columns.items() if dtype != "string"
            ]
            fields.append(
                (
                    rng.choice([*numeric_columns, "signal", "extra"]),
                    rng.choice(_EDGE_CASE_VALUES),
                )
            )
        change_case = rng.choice([str.lower, str.upper, str.title])
        return (
            "{"
            + ", ".join(f'"{change_case(k)}": {json.dumps(v)}' for k, v in fields)
            + "}"
        )

    def generate_archive(feed):
        return [
            (
                line_id,
                rng.choice([1, 2, 5]),
                rng.choice(_PATHS),
                make_json_line(feed, row),
            )
            for line_id, row in enumerate(generate_rows(feed))
        ]

    landing_rows = [generate_rows(feed) for feed in FEEDS]
    # Skewed keys above the per-key row limit: an email with many consents, a serial with many owners.
    for i in range(MAX_RANGE_JOIN_ROWS_PER_KEY + 2):
        landing_rows[0].append(customer(emails[0], f"s{i}", TIME_BUCKET_MS - 60 + i))
        landing_rows[0].append(customer(f"owner{i}@example.com", serials[1], i))
        landing_rows[1].append(
            (
                f"owner{i}@example.com",
                random_timestamp(),
                random_axis(),
                random_axis(),
                random_axis(),
            )
        )
    request_types = ["withdraw", "withdraw", "erase", "access", "Erase"]
    requests = [
        (i, random_key(emails[1:]), rng.choice(request_types), random_timestamp())
        for i in range(14)
    ]
    requests += [
        (20, emails[0], "withdraw", TIME_BUCKET_MS + 100),
        (21, emails[4], "withdraw", None),
    ]
    return write_dataset(
        output_dir, landing_rows, [generate_archive(feed) for feed in FEEDS], requests
    )

"""A small synthetic dataset of edge cases and data quality issues.

Low-cardinality codes and coarse times make ties, overlaps and exact boundary values common.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA, INT
from skyledger.sources.dataset import TABLE_SCHEMAS

AIRLINE_ROWS = [
    ("XA", " Alpha "),
    ("XB", "Beta"),
    ("XB", "Beta Connect"),
    ("XC", "Alpha"),
    ("XD", None),
    ("XE", "Ａir\u00a0"),
    ("XF", "\U0001f6ebir"),
    ("XG", "Grounded"),
    (None, "Codeless"),
]

AIRPORT_ROWS = [
    ("HUB", "Hub Field ", "Hubton", "HA", "Land", "40.50", "-75.250"),
    ("AAA", "Aport", "A", "HA", "Land", "41.00", "-70.5"),
    ("AAA", "Aport", "A", "HA", "Land", "41.00", "-70.5"),
    ("BBB", "Bport", None, None, "Land", "35", "-80"),
    ("BBB", "\tOld Bport", "B", "HB", "Land", "35", "-81.5"),
    ("CCC", "Aport", "C", "HB", "Land", "1e1", "-90"),
    ("DDD", None, "D", "", "Land", "-40.5", "104.75"),
    ("ＥEE", "Eport", "E", "HC", "Land", "91", "0"),
    ("\U0001f6ec", "Fport", "F", "HC", "Land", " 5", None),
    ("", "Blank", "G", "HC", "Land", "-0", "180"),
    (None, "Nowhere", None, None, None, "1", "1"),
]

DAYS = [date(2015, 12, 15) + timedelta(days) for days in range(36)]
DAYS += [
    date(2015, *month_day)
    for month_day in ((1, 15), (3, 30), (7, 30), (9, 29), (10, 1))
]
DAYS += [date(2016, 1, 31), date(2016, 2, 1), date(2016, 2, 29)]

EDGE_CASE_DATES = [
    (1, 1, 1),
    (1582, 10, 10),
    (1969, 12, 31),
    (1900, 2, 29),
    (2015, 2, 29),
    (10000, 1, 1),
]
EDGE_CASE_NUMBERS = [None, None, 0, -1, 2400, 2460, 2**31 - 1, -(2**31)]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "hub",
    " AAA",
    "xa ",
    "70001",
    "it's",
    "remark " * 300,
]
EDGE_CASE_FIELDS = ["12.0", "NA", "+7", " 5", "5 ", "-0", "0007", "2147483648", "1e3"]
EDGE_CASE_FIELDS += ['"9"', '"a,b"', '""']


def generate_flight_rows(count: int, seed: int) -> list[dict]:
    """Generate flight rows that include invalid values, duplicates, redeliveries and corrections."""
    rng = random.Random(seed)
    rows = [_corrupt_row(_random_flight(rng), rng) for _ in range(count)]
    for original in rng.choices(rows, k=count // 4) + [rows[0]] * (count // 10):
        duplicate = dict(original)
        duplicate["landed_at"] += timedelta(hours=rng.choice([0, 0, 1, 30, 2000]))
        if rng.random() < 0.5:
            column = rng.choice(FLIGHTS_SCHEMA.names[3:])
            duplicate[column] = rng.choice([None, _random_flight(rng)[column]])
        rows.append(duplicate)
    far_future = {"year": 9999, "month": 12, "day": 30}
    far_future["landed_at"] = datetime(2016, 3, 1, tzinfo=UTC)
    rows.append({**_random_flight(rng), **far_future, "airline": "XA"})
    rng.shuffle(rows)
    return rows


def _random_flight(rng: random.Random) -> dict:
    day = rng.choice(DAYS + DAYS[:3] * 12)
    airport_codes = ["HUB"] * 5 + [row[0] for row in AIRPORT_ROWS[1:-1]]
    cancelled = int(rng.random() < 0.15)
    row = {field.name: rng.choice([0, 0, 10, 30]) for field in FLIGHTS_SCHEMA}
    return row | {
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "day_of_week": day.isoweekday(),
        "airline": rng.choice(["XA", "XA", "XA", "XB", "XC", "XD", "XE", "XF"]),
        "flight_number": rng.randrange(40),
        "tail_number": rng.choice(
            ["N1", "N1", "N2", "N3", "n3", f"N{rng.randrange(50)}"]
        ),
        "origin_airport": rng.choice(airport_codes),
        "destination_airport": rng.choice(airport_codes),
        "scheduled_departure": rng.randrange(24) * 100
        + rng.choice([0, 0, 1, 29, 30, 59]),
        "scheduled_time": rng.choice([30, 60, 60, 91, 1500, -60]),
        "departure_delay": rng.choice([-10, -1, 0, 0, 1, 30, 60, 1440]),
        "arrival_delay": rng.choice([-30, -1, 0, 1, 1, 30, 31, 200]),
        "air_time": rng.randrange(20, 200),
        "distance": rng.choice([100, 200, 250, 300, 450, 500]),
        "diverted": int(rng.random() < 0.05),
        "cancelled": cancelled,
        "cancellation_reason": (
            rng.choice(["A", "B", "C", "D", "b", ""]) if cancelled else None
        ),
        "landed_at": datetime(day.year, day.month, day.day, tzinfo=UTC)
        + timedelta(hours=rng.choice([24, 30, 30, 30, 168, 180, 3000])),
    }


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    for field in FLIGHTS_SCHEMA:
        if rng.random() < 0.015 and field.name != "year":
            row[field.name] = rng.choice(
                EDGE_CASE_NUMBERS if field.dataType == INT else EDGE_CASE_TEXTS
            )
    if rng.random() < 0.03:
        row["year"], row["month"], row["day"] = rng.choice(
            [*EDGE_CASE_DATES, (None, 1, 1)]
        )
    return row


def _to_csv_line(values) -> str:
    return ",".join("" if value is None else str(value) for value in values)


def _to_raw_line_rows(file_name: str, lines: list[str]) -> list[tuple]:
    return [(file_name, 10 * index, text) for index, text in enumerate(lines)]


def _generate_flight_lines(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    header = _to_csv_line(FLIGHTS_SCHEMA.names)
    lines = ["", " \t", ",,,", "," * 30, header, "#2015,1,1", "2015"]
    for row in generate_flight_rows(200, seed):
        values = [row[name] for name in FLIGHTS_SCHEMA.names]
        if rng.random() < 0.3:
            values[rng.randrange(len(values))] = rng.choice(EDGE_CASE_FIELDS)
        lines.append(
            _to_csv_line(rng.choice([values] * 10 + [values[:12], [*values, "extra"]]))
        )
    rng.shuffle(lines)
    rows = _to_raw_line_rows("a.csv", ["\ufeff" + header, *lines[:100]])
    rows += _to_raw_line_rows("_b é/=.csv", ["", "  ", *lines[100:]])
    rows += _to_raw_line_rows("header.csv", [header]) + _to_raw_line_rows(
        "blank.csv", [""]
    )
    rng.shuffle(rows)
    return rows


def _generate_ledger_rows() -> list[tuple]:
    timestamp = datetime(2015, 11, 1, 5, 30, 0, 123456, tzinfo=UTC)
    rows = [
        ("flights-daily", "N", "Y", "Y", "EVENT_DATE", None),
        ("flights-daily", "N", "N", "Y", "event_date", "2015-12-16"),
        ("Flights-Daily", "N", "y", "Y", None, "soon"),
        ("everything", "N", "N", "Y", "EVENT_DATE", None),
        ("caught-up", "N", "n", "Y", "EVENT_DATE", "9999-12-31"),
        ("ancient", "N", "N", "Y", "EVENT_DATE", "0001-01-01"),
        ("padded", "N", "N", "Y ", "EVENT_DATE", "2015-12-16"),
        ("skipped", "Y", "N", "Y", "EVENT_DATE", "2015-12-16"),
        ("lower", "n", "N", "Y", "EVENT_DATE", "2015-12-16"),
        ("no-column", "N", "N", "Y", None, "2015-12-16"),
    ]
    malformed_dates = [
        "2015-02-30",
        "2015-1-5",
        "2015-12-16 ",
        "2015-12-16\n",
        "0000-01-01",
    ]
    malformed_dates += ["", "é" * 40000]
    rows += [
        (f"bad-{n}", "N", "N", "Y", "EVENT_DATE", text)
        for n, text in enumerate(malformed_dates)
    ]
    return [
        (3 * index + 1, *row[:4], timestamp if index % 3 else None, *row[4:], None, "")
        for index, row in enumerate(rows)
    ]


def generate_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every table, keyed by table name."""
    timestamp = datetime(2015, 6, 1, tzinfo=UTC)
    location = ("New", "HN", "Land", "1.0", "2.0")
    return {
        "flights": generate_flight_rows(2000, seed),
        "airlines": AIRLINE_ROWS,
        "airports": AIRPORT_ROWS,
        "airport_updates": [
            (1, "AAA", " Later ", *location, date(2016, 1, 1)),
            (2, "AAA", "Earlier", *location, date(2015, 12, 16)),
            (3, "AAA", None, *location, date(2015, 12, 16)),
            (4, "70001", "Numbered", *location, date(2015, 12, 17)),
            (5, None, "Codeless", *location, date(2015, 1, 1)),
            (6, "BBB", "Undated", *location, None),
        ],
        "flight_lines": _generate_flight_lines(seed + 1),
        "airline_lines": _to_raw_line_rows(
            "airlines.csv",
            list(map(_to_csv_line, [AIRLINES_SCHEMA.names, *AIRLINE_ROWS])),
        ),
        "airport_lines": _to_raw_line_rows(
            "airports.csv",
            list(map(_to_csv_line, [AIRPORTS_SCHEMA.names, *AIRPORT_ROWS])),
        ),
        "run_history": _generate_ledger_rows(),
        "exception_log": [
            (1, "null", 0, timestamp, "no ledger"),
            (2, "flights-daily   ", 1, None, None),
            (5, "wrong name", 4, timestamp, "two\nlines"),
            (6, "flights-daily", 4, timestamp + timedelta(days=1), "two\nlines"),
            (9, "padded", 19, None, ""),
        ],
    }


def write_data_folder(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write one Parquet file per table. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)

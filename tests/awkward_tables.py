"""Small edge-case datasets for all eight source tables. All data, including the malformed text, is synthetic.

Values are sampled from short lists so that ties, duplicates, boundary values and nulls occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from farehouse.functions.identifiers import run_id_for
from farehouse.operators.audit import STAGES
from farehouse.sources.feeds import (
    AUDIT_EVENT_FILE_SCHEMA,
    TRIP_FILE_SCHEMA,
    UPLOAD_FILE_SCHEMA,
)
from tests.builders import make_trip, write

NAN, INF = float("nan"), float("inf")
UNLISTED_ZONE = 7

_RAW_ZONE_SCHEMA = {
    "LocationID": "bigint",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}
SOURCE_SCHEMAS = {
    "raw_trips": TRIP_FILE_SCHEMA,
    "raw_zones": _RAW_ZONE_SCHEMA,
    "daily_trips": {"run_date": "date", **TRIP_FILE_SCHEMA},
    "late_trips": UPLOAD_FILE_SCHEMA,
    "late_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "declared_rows": "bigint",
    },
    "zone_updates": {"release_date": "date", **_RAW_ZONE_SCHEMA},
    "job_runs": {
        "run_name": "string",
        "feed_id": "bigint",
        "run_date": "date",
        "started_at": "timestamp_ntz",
    },
    "audit_events": AUDIT_EVENT_FILE_SCHEMA,
}

_DAYS = [
    "2026-01-01",
    "2026-01-03",
    "2026-01-09",
    "2026-01-10",
    "2026-01-26",
    "2026-01-31",
] * 5
_DAYS += ["2025-12-31", "2026-02-01", "2026-03-08", "1969-12-31"]
_TIMES = [
    "00:00:00",
    "02:30:00",
    "04:59:59.999999",
    "05:00:00",
    "06:00:00",
    "06:59:59.999999",
]
_TIMES += ["21:45:00", "23:59:59.5"]

_UNLOADABLE_VALUES = [
    {"passenger_count": 1.5},
    {"RatecodeID": 3e9},
    {"payment_type": 2**31},
    {"tolls_amount": -INF},
    {"trip_distance": 999999999.9995},
    {"extra": 9999999999.995},
    {"tpep_dropoff_datetime": None},
    {"DOLocationID": 999},
    {"store_and_fwd_flag": b"YES"},
    {"tip_amount": -1e8},
    {"trip_distance": 99999999.9946},
    {"tpep_dropoff_datetime": datetime(2300, 1, 1)},
    {"cbd_congestion_fee": 5e9},
]


def _random_trip(rng: random.Random, zones: list[int]) -> dict:
    fare = rng.choice(
        [0.0, 1.005, 7.5, 7.5, 7.5, 7.5, 7.5, 7.5, 13.004999999999999, 2.675, 950.0]
    )
    row = make_trip(
        f"{rng.choice(_DAYS)} {rng.choice(_TIMES)}",
        rng.choice([0.001, 0.005, 1 / 3, 1, 7, 7, 7, 14, 14.01, 45, 4000]),
        (rng.choice(zones), rng.choice(zones)),
        VendorID=rng.choice([1, 2, 2, None]),
        passenger_count=rng.choice([1.0, 1.0, 6.0]),
        trip_distance=rng.choice([0.0, -0.0004, 1.2346, 3.0, 0.0045, 70000.0]),
        store_and_fwd_flag=rng.choice(["N", "n", "Ñ", '"', "", None]),
        payment_type=rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 6, 7, None]),
        fare_amount=fare,
        tip_amount=rng.choice([0.0, 1.5, 1.5, -0.015, -3.0, None, NAN]),
        total_amount=fare + rng.choice([0.0, 1.0, 2.5]),
        cbd_congestion_fee=rng.choice([0.0, 0.75, None]),
    )
    invalid_values = {
        "passenger_count": [0.0, -1.0, None, NAN],
        "trip_distance": [-0.0005, None],
        "fare_amount": [-0.005, NAN],
        "total_amount": [-1.0, None],
        "PULocationID": [None],
        "DOLocationID": [None],
        "tpep_pickup_datetime": [None],
        "tpep_dropoff_datetime": [
            None,
            row["tpep_pickup_datetime"],
            datetime(2020, 1, 1),
        ],
    }
    return {
        **row,
        **{
            name: rng.choice(values)
            for name, values in invalid_values.items()
            if rng.random() < 0.04
        },
    }


def _random_audit_log(rng: random.Random, run_names: list[str]) -> list[dict]:
    run_ids = [*map(run_id_for, run_names[2:]), run_id_for("started by hand"), None]
    attempts = [
        (run_id_for(run_names[0]), stage, ["STARTED", "SUCCESS"]) for stage in STAGES
    ]
    for _ in range(160):
        statuses = ["STARTED"] * rng.choice([0, 1, 1, 1, 2])
        statuses += rng.choices(
            ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"],
            k=rng.choice([0, 1, 1, 1, 2]),
        )
        rng.shuffle(statuses)
        stage = rng.choice([*STAGES, "bronze_load", "bronze_load", "x" * 51, None])
        attempts.append((rng.choice(run_ids), stage, statuses))

    events = []
    for audit_id, (run_id, stage, statuses) in enumerate(attempts):
        for status in statuses:
            start_fields = (
                {"run_id": run_id, "stage": stage, "object_name": STAGES.get(stage)}
                if status == "STARTED"
                else {}
            )
            event = {
                "event_id": len(events),
                "audit_id": audit_id * 40_000,
                "status": status,
                "rows_affected": (
                    rng.choice([None, 0, 10, 25, 25, 70, 70, -1])
                    if audit_id >= len(STAGES)
                    else 5
                ),
                "message": rng.choice([None, "", "ok", "🚕\n" * 700]),
                "logged_at": datetime(2026, 3, 8, 2)
                + timedelta(seconds=rng.choice([0, 0, 0.9, 600, 600.000001, 9e4])),
                **start_fields,
            }
            events += [event] * rng.choice([1, 1, 1, 3])
    return events


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    known_zone_ids = [1, 1, 2, 3, 4]
    raw_trips = [
        _random_trip(rng, [*known_zone_ids, UNLISTED_ZONE]) for _ in range(700)
    ]
    raw_trips += [
        {**row, "total_amount": -row["total_amount"]}
        for row in rng.choices(raw_trips, k=60)
        if row["total_amount"]
    ]
    raw_trips += [
        {**row, "total_amount": 99.0} for row in rng.choices(raw_trips, k=30)
    ] + rng.choices(raw_trips, k=60)
    raw_trips += [make_trip("2026-01-09 12:00")] * (len(raw_trips) // 2)

    run_dates = [
        date(2026, 1, 9),
        date(2026, 1, 26),
        date(2026, 2, 1),
        date(2026, 2, 2),
    ]
    daily_trips = [
        {**row, "run_date": day}
        for day in run_dates
        for row in raw_trips
        if str(day) in str(row["tpep_pickup_datetime"])
    ]
    daily_trips = rng.choices(daily_trips, k=400) + [
        {**_random_trip(rng, known_zone_ids), "run_date": day} for day in run_dates * 10
    ]

    late_trips = [
        {**_random_trip(rng, known_zone_ids), "file_id": rng.randrange(70)}
        for _ in range(250)
    ]
    late_trips += [
        {**row, "file_id": rng.randrange(70)}
        for row in rng.choices(raw_trips + late_trips, k=60)
    ]
    late_trips += [
        make_trip(file_id=100 + i, **overrides)
        for i, invalid in enumerate(_UNLOADABLE_VALUES)
        for overrides in (invalid, {})
    ]
    late_trips += [
        make_trip(file_id=90, store_and_fwd_flag=b"\xff"),
        make_trip(file_id=91, passenger_count=0.0),
    ]
    late_files = [
        (
            file_id,
            "same name",
            datetime(2026, 1, rng.choice([2, 20]), 23, 59),
            rng.choice([None, 0, 2, 4]),
        )
        for file_id in range(3, 120)
    ]

    zones = [
        (1, "North", ' Harbor "Old", \\East\\ ', "N/A"),
        (2, "north ", "Two\nlines", " NA"),
        (3, None, "", "n.a."),
        (4, "Unknown", "🚕" * 100, "007"),
        (5, "NULL", "Unused\r\nzone", None),
    ]
    zone_updates_by_day = {
        3: [(1, "South", "Renamed", None), (7, "New", "Seven", "x")],
        5: [(2, "A", "Twice", "x"), (2, "A", "Twice", "x"), (8, "A", "Refused", "x")],
        9: [(1, "South", "Renamed", None), (3, "nan", "Named", "")],
        12: [(None, "A", "No id", "x"), (None, "A", "No id", "x")],
        20: [(4, " " * 51, "Overlong", "x")],
        31: [(7, "Newer", "Seven", "x"), (9, "New", "Nine", "x")],
    }

    run_names = [f"feed__{i}__jadwal·定" for i in range(14)]
    start_times = [None, datetime(2026, 3, 8, 2, 5)]
    job_runs = [
        (
            name,
            rng.choice([1, 1, 2]),
            date(2026, 2, rng.choice([1, 1, 2])),
            rng.choice(start_times),
        )
        for name in run_names
    ]
    tables = {
        "raw_trips": raw_trips,
        "raw_zones": zones,
        "daily_trips": daily_trips,
        "late_trips": late_trips,
        "late_files": late_files,
        "zone_updates": [
            (date(2026, 1, day), *row)
            for day, rows in zone_updates_by_day.items()
            for row in rows
        ],
        "job_runs": job_runs,
        "audit_events": _random_audit_log(rng, run_names),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(output_dir: Path, tables: dict[str, list]) -> Path:
    """Write all eight source tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        write(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return output_dir

from __future__ import annotations

import json
from decimal import Decimal

from farehouse.functions import clock
from farehouse.operators import rules
from farehouse.operators.silver import (
    clean_trips,
    build_quarantine_rows,
    unpack_quarantine,
)
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.tables import BRONZE_TRIPS, SILVER_TRIPS
from tests.builders import make_bronze_df, make_clean_df, make_df, make_trip
from tests.comparing import rows

TIME_OF_DAY_BY_HOUR = {4: "Night", 5: "Morning", 11: "Morning", 12: "Afternoon"}
TIME_OF_DAY_BY_HOUR |= {16: "Afternoon", 17: "Evening", 21: "Evening", 22: "Night"}
PAYMENT_TYPE_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

VALID_CASES = [
    (
        make_trip(),
        {
            "pickup_day_name": "Monday   ",
            "is_weekend": False,
            "trip_duration_minutes": Decimal("10.00"),
        },
    ),
    (
        make_trip(fare_amount=0.0, total_amount=0.0, trip_distance=0.0),
        {"total_amount": 0},
    ),
    (make_trip(tip_amount=-1.0), {"tip_amount": -1}),
    (make_trip(trip_distance=1.2346), {"trip_distance": Decimal("1.24")}),
    (make_trip(trip_distance=-0.0004), {"trip_distance": 0}),
    (make_trip(minutes=100 / 60), {"trip_duration_minutes": Decimal("1.67")}),
    (make_trip(minutes=0.3 / 60), {"trip_duration_minutes": Decimal("0.01")}),
    (make_trip(minutes=0.299999 / 60), {"trip_duration_minutes": 0}),
    (make_trip("2026-01-01 00:00"), {"pickup_day_name": "Thursday ", "pickup_hour": 0}),
    (
        make_trip("2026-01-04 12:00"),
        {"pickup_day_name": "Sunday   ", "is_weekend": True},
    ),
    (make_trip("2026-01-31 23:59:59.999999"), {"is_weekend": True}),
    *(
        (make_trip(f"2026-01-05 {hour:02d}:00"), {"time_period": name})
        for hour, name in TIME_OF_DAY_BY_HOUR.items()
    ),
    *(
        (
            make_trip(payment_type=code),
            {"payment_type_label": PAYMENT_TYPE_NAMES.get(code, "Other")},
        )
        for code in (*range(8), None)
    ),
]

REJECTED_CASES = [
    (make_trip(passenger_count=0.0), "Invalid Passenger Count", "HIGH"),
    (make_trip(trip_distance=-0.004), "Negative Trip Distance", "MEDIUM"),
    (make_trip(fare_amount=-1.0), "Negative Fare", "MEDIUM"),
    (make_trip(total_amount=-1.0), "Negative Total Amount", "HIGH"),
    (make_trip(fare_amount=-1.0, total_amount=-1.0), "Negative Fare", "HIGH"),
    (make_trip(passenger_count=None, fare_amount=-1.0), "Negative Fare", "MEDIUM"),
    (make_trip(route=(None, 2)), "Missing Location", "LOW"),
    (make_trip(minutes=0), "Invalid Time", "LOW"),
    (make_trip("2026-02-01 00:00"), "Outside Date Range", "LOW"),
    (make_trip("2025-12-31 23:59:59.999999"), "Outside Date Range", "LOW"),
    (make_trip(tpep_dropoff_datetime=None), "Other", "LOW"),
    (make_trip(tpep_pickup_datetime=None), "Other", "LOW"),
]

DROPPED_TRIPS = [
    make_trip(**{measure: missing})
    for measure in rules.REQUIRED_MEASURES
    for missing in (None, float("nan"))
]


def _assign_vendor_ids(cases) -> list[dict]:
    return [{**case[0], "VendorID": vendor_id} for vendor_id, case in enumerate(cases)]


def test_clean_trips_adds_derived_columns(spark):
    trips = make_clean_df(spark, _assign_vendor_ids(VALID_CASES))
    assert trips.dtypes == [
        (name, SILVER_TRIPS.columns[name]) for name in SILVER_TRIPS.data_columns
    ]
    rows_by_vendor = {row.vendor_id: row for row in trips.collect()}
    for vendor_id, (_, expected) in enumerate(VALID_CASES):
        assert {name: rows_by_vendor[vendor_id][name] for name in expected} == expected


def test_quarantine_records_first_issue_and_highest_severity(spark):
    quarantined = unpack_quarantine(
        build_quarantine_rows(make_bronze_df(spark, _assign_vendor_ids(REJECTED_CASES)))
    )
    result = rows(quarantined, "vendor_id", "issue_type", "severity")
    assert result == [
        (vendor_id, issue, severity)
        for vendor_id, (_, issue, severity) in enumerate(REJECTED_CASES)
    ]


def test_trips_are_cleaned_quarantined_or_dropped_without_deduplication(spark):
    trips = make_bronze_df(
        spark, 2 * [*(case[0] for case in VALID_CASES + REJECTED_CASES), *DROPPED_TRIPS]
    )
    assert clean_trips(trips).count() == 2 * len(VALID_CASES)
    assert build_quarantine_rows(trips).count() == 2 * len(REJECTED_CASES)
    assert trips.filter(rules.is_dropped(DEFAULT_PERIOD)).count() == 2 * len(
        DROPPED_TRIPS
    )


def test_quarantine_json_round_trip_is_lossless(spark):
    edge_case = make_trip(
        "2031-05-06 07:08:09.000123",
        fare_amount=9999999999.99,
        extra=None,
        store_and_fwd_flag='"\\\n🚕',
    )
    original = make_bronze_df(
        spark,
        [
            edge_case,
            make_trip(tpep_pickup_datetime=None, store_and_fwd_flag=""),
            make_trip("0001-01-01 00:00"),
        ],
    )
    quarantined = build_quarantine_rows(original)
    assert rows(unpack_quarantine(quarantined), *BRONZE_TRIPS.columns) == rows(original)
    assert all(
        list(json.loads(raw_json)) == list(BRONZE_TRIPS.columns)
        for (raw_json,) in rows(quarantined, "raw_data")
    )


def test_durations_use_wall_clock_time_across_dst_transition(spark):
    dst_trips = make_bronze_df(
        spark, [make_trip("2026-03-08 01:30", 120), make_trip("2026-03-08 02:30", 5)]
    )
    trips = clean_trips(dst_trips, Period.month(2026, 3))
    assert rows(trips, "pickup_hour", "trip_duration_minutes") == [(1, 120), (2, 5)]


def test_null_timestamp_defaults_to_weekday_night(spark):
    df = make_df(spark, [(None,)], {"moment": "timestamp_ntz"})
    assert rows(df.select(clock.is_weekend("moment"), clock.time_period("moment"))) == [
        (False, "Night")
    ]

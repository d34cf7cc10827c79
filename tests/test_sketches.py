"""Check that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from farehouse.analytics import sketches
from farehouse.operators.silver import clean_trips
from farehouse.period import ANY_DATE
from farehouse.queries import reports
from farehouse.queries.expected_sql import with_shared_ctes
from tests.builders import make_bronze_df, make_trip
from tests.comparing import connect_duckdb, rows, rows_as_strings


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def trips(folder) -> list[tuple]:
    query = "SELECT pickup_date, pulocation_id, dolocation_id, fare_amount FROM clean"
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def test_distinct_routes(spark, folder, trips):
    routes_by_day = defaultdict(set)
    daily_counts = Counter(day for day, *_ in trips)
    for day, pickup, dropoff, _ in trips:
        routes_by_day[day].add((pickup, dropoff))

    result = rows(reports.approx_distinct_routes(spark, folder))
    assert {day: trip_count for day, trip_count, *_ in result} == daily_counts
    for window_end, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7, 31)):
            exact_count = len(
                set().union(
                    *(
                        routes
                        for day, routes in routes_by_day.items()
                        if 0 <= (window_end - day).days < window_days
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_rolling_week_crosses_month_boundary_and_month_to_date_resets(spark):
    zone_by_day = {"2026-01-26": 1, "2026-01-27": 2, "2026-02-02": 3}
    trips = clean_trips(
        make_bronze_df(
            spark,
            [make_trip(day, route=(zone, 1)) for day, zone in zone_by_day.items()],
        ),
        ANY_DATE,
    )
    assert rows_as_strings(
        sketches.distinct_routes(sketches.daily_route_sketches(trips))
    ) == [
        "2026-01-26, 1, 1, 1, 1",
        "2026-01-27, 1, 1, 2, 2",
        "2026-02-02, 1, 1, 2, 1",
    ]


def test_fare_quantiles(spark, folder, trips):
    fares_by_zone = defaultdict(list)
    for _, zone, _, fare in trips:
        fares_by_zone[zone].append(fare)

    result = rows(reports.approx_fare_quantiles(spark, folder))
    assert {zone: trip_count for zone, trip_count, *_ in result} == {
        zone: len(fares) for zone, fares in fares_by_zone.items()
    }
    for zone, trip_count, *estimates in result:
        sorted_fares = sorted(fares_by_zone[zone])
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99)):
            count_below = bisect_left(sorted_fares, estimate)
            count_at_or_below = bisect_right(sorted_fares, estimate)
            assert count_below < count_at_or_below
            assert (
                count_below <= (probability + 0.005) * trip_count
                and count_at_or_below >= (probability - 0.005) * trip_count
            )


def test_frequent_routes(spark, folder, trips):
    exact_counts = Counter((pickup, dropoff) for _, pickup, dropoff, _ in trips)
    total = len(trips)
    result = rows(reports.approx_frequent_routes(spark, folder))
    assert {
        route
        for route, trip_count in exact_counts.items()
        if trip_count >= 0.002 * total
    } <= {row[:2] for row in result}
    for pickup, dropoff, estimate, reported_total in result:
        assert reported_total == total
        assert exact_counts[pickup, dropoff] >= 0.001 * total
        assert abs(estimate - exact_counts[pickup, dropoff]) <= 0.0005 * total

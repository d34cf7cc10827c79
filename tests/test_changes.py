"""Upserts, late files, reissued days, backfills and quarantine replays."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from farehouse.constraints import ConstraintError
from farehouse.operators import merge
from farehouse.operators.bronze import conform_trips
from farehouse.operators.merge import match_offered_rows, upsert_by_key
from farehouse.operators.staging import normalize_zone_cells
from farehouse.period import Period
from farehouse.plans import late_data, layers, periods, upserts
from farehouse.plans.auditing import StageError
from farehouse.sources.feeds import UPLOAD_FILE_SCHEMA
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    MARTS,
    QUARANTINE,
    ROUTE_MART,
    SILVER_TRIPS,
    SILVER_ZONES,
    ZONE_MART,
)
from tests.awkward_tables import SOURCE_SCHEMAS
from tests.builders import SAMPLE_MONTH_TRIPS, make_bronze_df, make_df, make_trip, zones
from tests.comparing import rows, session_setting, rows_as_strings

KEYED_SCHEMA = {"key": "bigint", "name": "string", "amount": "bigint"}
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))


def _build_gold_warehouse(spark, trips, **options) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    layers.build_silver_and_gold(
        warehouse, trips=make_bronze_df(spark, trips), zones=zones(spark), **options
    )
    return warehouse


def test_upsert_updates_only_listed_columns_and_overwrites_with_null(spark):
    target = make_df(
        spark, [(1, "old", 1), (2, "old", 2), (None, "old", 3)], KEYED_SCHEMA
    )
    updates = make_df(
        spark, [(2, "new", None), (3, "new", 30), (None, "new", 40)], KEYED_SCHEMA
    )
    assert rows(upsert_by_key(target, updates, ["key"], ["amount"])) == [
        (None, "old", 40, "updated"),
        (1, "old", 1, "kept"),
        (2, "old", None, "updated"),
        (3, "new", 30, "inserted"),
    ]


def test_upsert_rejects_duplicate_keys_even_on_count(spark):
    updates = make_df(spark, [(7, "a", 1)] * 2, KEYED_SCHEMA)
    with pytest.raises(Exception, match='repeat the key {"key":7}'):
        upsert_by_key(make_df(spark, [], KEYED_SCHEMA), updates, ["key"]).count()


def test_rows_match_by_value_and_null_position(spark):
    schema = {"a": "bigint", "b": "bigint"}
    existing_df = make_df(spark, [(None, 1), (None, 1), (2, 2)], schema)
    incoming_df = make_df(spark, [(None, 1), (1, None), (1, None)], schema)
    assert rows(match_offered_rows(existing_df, incoming_df, probe=["a", "b"])) == [
        (None, 1, 2, 1),
        (1, None, 0, 2),
    ]


def test_matching_shuffles_full_rows_only_for_duplicates(spark, capsys):
    existing_df = spark.range(5000).selectExpr("id % 10 AS a", "id AS b")
    incoming_df = (
        spark.range(4999, 10_000)
        .union(spark.range(7000, 7001))
        .selectExpr("id % 10 AS a", "id AS b")
    )
    matched_df = match_offered_rows(existing_df, incoming_df, probe=["a"])
    assert rows(matched_df) == sorted(
        (b % 10, b, int(b == 4999), 1 + (b == 7000)) for b in range(4999, 10_000)
    )
    matched_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) <= 4


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("colliding", [False, True])
def test_large_batch_matches_exactly_despite_hash_collisions(
    spark, monkeypatch, colliding, broadcast_limit
):
    monkeypatch.setattr(merge, "_FEW_ROWS", 1)
    if colliding:
        monkeypatch.setattr(
            merge, "row_hash", lambda columns, seed: F.xxhash64(*columns) % 2
        )
    schema = {"a": "bigint", "b": "bigint"}
    existing_df = make_df(
        spark, [(None, 1), (None, 1), (2, 2), (2, 2), (3, 3)], {**schema, "b": "int"}
    )
    incoming_df = make_df(
        spark, [(None, 1), (1, None), (1, None), (3, 3), (3, 4), (None, None)], schema
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        matched_rows = rows(match_offered_rows(existing_df, incoming_df, probe=["a"]))
    assert matched_rows == [
        (None, None, 0, 1),
        (None, 1, 2, 1),
        (1, None, 0, 2),
        (3, 3, 1, 1),
        (3, 4, 0, 1),
    ]


def test_zone_releases_timestamp_only_upserted_rows_and_report_rejections(
    spark, warehouse
):
    releases = [
        (MONDAY, 1, "N/A", "Quay", "x"),
        (MONDAY, 9, "New", "Nine", "x"),
        *[(TUESDAY, 2, "a", "b", "c")] * 2,
    ]
    releases = normalize_zone_cells(
        make_df(spark, releases, SOURCE_SCHEMAS["zone_updates"])
    )
    warehouse.replace(SILVER_ZONES, zones(spark))
    initial_ts = warehouse.read(SILVER_ZONES).first().updated_at

    upserts.apply_zone_releases(warehouse, releases)
    zones_df = warehouse.read(SILVER_ZONES)
    assert [row[:3] for row in rows(zones_df) if row[-1] != initial_ts] == [
        (1, "Unknown", "Quay"),
        (9, "New", "Nine"),
    ]
    assert rows(
        warehouse.read(upserts.REFUSED_RELEASES), "release_date", "repeated_keys"
    ) == [(TUESDAY, 1)]

    upserts.apply_zone_releases(warehouse, releases)
    assert rows(warehouse.read(SILVER_ZONES).drop("updated_at")) == rows(
        zones_df.drop("updated_at")
    )


def test_late_file_is_fully_appended_or_reported_as_rejected(spark, warehouse):
    warehouse.replace(BRONZE_TRIPS, make_bronze_df(spark, [make_trip()]))
    uploads = [
        make_trip(file_id=1),
        make_trip(file_id=1, minutes=0),
        make_trip(file_id=2),
        make_trip(file_id=2, passenger_count=0.5),
    ]
    appended_df = late_data.append_late_files(
        warehouse, make_df(spark, uploads, UPLOAD_FILE_SCHEMA)
    )
    assert rows(appended_df, "file_id") == [(1,), (1,)]
    assert warehouse.read(BRONZE_TRIPS).count() == 3
    assert rows(
        warehouse.read(late_data.REFUSED_FILES), "file_id", "unloadable_rows"
    ) == [(2, 1)]


def test_merge_late_trips_is_idempotent(spark, warehouse):
    warehouse.replace(BRONZE_TRIPS, make_bronze_df(spark, [make_trip(extra=None)] * 2))
    uploads = make_df(
        spark,
        [make_trip(file_id=1, extra=None), make_trip(file_id=1), make_trip(file_id=2)],
        UPLOAD_FILE_SCHEMA,
    )
    for _ in range(2):
        late_data.merge_late_trips(warehouse, uploads)
        assert rows(warehouse.read(BRONZE_TRIPS), "extra") == [(None,), (None,), (0,)]


def test_reload_days_overwrites_partitions_and_rejects_invalid_extracts(
    spark, warehouse
):
    def reload(trips, days=None):
        extracts = conform_trips(
            make_df(spark, trips, SOURCE_SCHEMAS["daily_trips"]), keep=["run_date"]
        )
        late_data.reload_days(warehouse, extracts, days)

    warehouse.replace(BRONZE_TRIPS, make_bronze_df(spark, SAMPLE_MONTH_TRIPS))
    extracts = [
        make_trip(run_date=TUESDAY),
        make_trip(run_date=TUESDAY),
        make_trip(run_date=MONDAY),
    ]
    reload(extracts, [TUESDAY])
    reload(extracts, [TUESDAY])
    with pytest.raises(ValueError, match="empty for 2026-01-07"):
        reload(extracts, [MONDAY, WEDNESDAY])
    with pytest.raises(Exception, match="does not fit"):
        reload([make_trip(run_date=MONDAY, passenger_count=0.5)])

    daily_counts = (
        warehouse.read(BRONZE_TRIPS, with_partition=True).groupBy("load_date").count()
    )
    assert rows(daily_counts) == [(MONDAY, 10), (TUESDAY, 2), (WEDNESDAY, 1)]


def test_refresh_matches_full_rebuild_and_applies_each_file_once(spark, monkeypatch):
    monkeypatch.setattr(late_data, "_MAX_TOTALS_BATCHES", 2)
    first_file = [
        make_trip("2026-01-06 08:00", 7, (2, 1), file_id=1, fare_amount=10.01),
        make_trip("2026-01-20 03:00", file_id=1),
    ]
    second_file = [
        make_trip("2026-01-06 08:00", route=(4, 4), file_id=2, payment_type=4)
    ]
    rejected_trips = [
        make_trip(file_id=3),
        make_trip(file_id=3, route=(1, 999)),
        make_trip(file_id=4),
    ]
    registered_files = make_df(spark, [(1,), (2,), (3,)], {"file_id": "bigint"})

    warehouse = _build_gold_warehouse(spark, SAMPLE_MONTH_TRIPS)
    days_before, (route_before,) = rows(warehouse.read(DAILY_MART)), rows(
        warehouse.read(ROUTE_MART)
    )
    late_data.refresh_with_late_files(
        warehouse,
        make_df(spark, first_file + rejected_trips, UPLOAD_FILE_SCHEMA),
        registered_files,
    )
    inserted_df = late_data.refresh_with_late_files(
        warehouse,
        make_df(spark, first_file + second_file, UPLOAD_FILE_SCHEMA),
        registered_files,
    )
    assert inserted_df.count() == len(second_file)

    rebuilt = _build_gold_warehouse(
        spark, SAMPLE_MONTH_TRIPS + first_file + second_file
    )
    for table in (SILVER_TRIPS, *MARTS):
        assert rows(warehouse.read(table), *table.data_columns) == rows(
            rebuilt.read(table), *table.data_columns
        )
    assert warehouse.read(SILVER_TRIPS).select("trip_id").distinct().count() == 24
    assert [
        row[0] for row in rows(warehouse.read(DAILY_MART)) if row in days_before
    ] == [MONDAY, WEDNESDAY]
    old_route, new_route = rows(warehouse.read(ROUTE_MART))
    assert old_route[:3] == route_before[:3] and new_route[0] > old_route[0]


@pytest.mark.parametrize("other_job", ["rebuild of Silver", "quarantine replay"])
def test_refresh_matches_full_rebuild_after_another_job_modifies_silver(
    spark, other_job
):
    trips = [*SAMPLE_MONTH_TRIPS, make_trip("2026-02-03 08:00")]
    late_df = make_df(spark, [make_trip(file_id=1)] * 3, UPLOAD_FILE_SCHEMA)
    warehouse = _build_gold_warehouse(spark, trips)
    if other_job == "rebuild of Silver":
        late_data.refresh_with_late_files(
            warehouse, late_df, late_df.select("file_id").distinct()
        )
        layers.build_silver(
            warehouse, trips=make_bronze_df(spark, trips), zones=zones(spark)
        )
    else:
        periods.replay_quarantine(
            warehouse, Period(date(2026, 1, 1), date(2026, 2, 28))
        )

    late_data.refresh_with_late_files(
        warehouse, late_df, late_df.select("file_id").distinct()
    )
    refreshed = [rows(warehouse.read(mart), *mart.data_columns) for mart in MARTS]
    layers.build_gold(warehouse)
    assert refreshed == [
        rows(warehouse.read(mart), *mart.data_columns) for mart in MARTS
    ]


def test_mart_writes_enforce_zone_foreign_keys(spark):
    warehouse = _build_gold_warehouse(
        spark,
        [*SAMPLE_MONTH_TRIPS, *[make_trip("2026-02-03 08:00", route=(1, 999))] * 10],
    )
    states_before = [warehouse.state(mart) for mart in MARTS]
    route_mart_df = (
        warehouse.read(ROUTE_MART).drop("route_id").replace(2, 999, "dropoff_zone_id")
    )
    zone_mart_df = warehouse.read(ZONE_MART).replace(2, 999, "location_id")

    with pytest.raises(
        ConstraintError, match=r"gold\.zone_performance_summary\.location_id"
    ):
        upserts.merge_into(warehouse, ZONE_MART, zone_mart_df)
    error_pattern = r"gold\.route_performance_summary\.dropoff_zone_id"
    with pytest.raises(
        ConstraintError, match=error_pattern
    ), warehouse.transaction() as txn:
        upserts.upsert(txn, ROUTE_MART, route_mart_df)
    with pytest.raises(ConstraintError, match=error_pattern):
        upserts.replace_marts(
            warehouse, {ZONE_MART: warehouse.read(ZONE_MART), ROUTE_MART: route_mart_df}
        )
    periods.replay_quarantine(warehouse, Period(date(2026, 1, 1), date(2026, 2, 28)))
    with pytest.raises(StageError, match=error_pattern):
        layers.build_gold(warehouse)
    assert [warehouse.state(mart) for mart in MARTS] == states_before


def test_backfill_builds_each_period_independently(spark, warehouse):
    january = Period.month(2026, 1)
    march = Period.month(2026, 3)
    trips = [
        *SAMPLE_MONTH_TRIPS,
        make_trip("2026-02-10 08:00"),
        *[make_trip("2026-03-31 23:59", route=(3, 4), payment_type=2)] * 10,
    ]
    periods.backfill(
        warehouse,
        [march, january],
        trips=make_bronze_df(spark, trips),
        zones=zones(spark),
    )

    march_warehouse = _build_gold_warehouse(spark, trips, period=march)
    for table, history_table in periods.HISTORY_TABLES.items():
        march_df = warehouse.read(history_table).filter(
            "period_start = DATE '2026-03-01'"
        )
        assert rows(march_df, *table.data_columns) == rows(
            march_warehouse.read(table), *table.data_columns
        )

    daily_rows = rows(warehouse.read(periods.HISTORY_TABLES[DAILY_MART]))
    periods.backfill(
        warehouse,
        [march],
        trips=make_bronze_df(spark, SAMPLE_MONTH_TRIPS[:1]),
        zones=zones(spark),
    )
    assert rows(warehouse.read(periods.HISTORY_TABLES[DAILY_MART])) == daily_rows[:3]
    assert warehouse.read(periods.HISTORY_TABLES[SILVER_TRIPS]).count() == len(
        SAMPLE_MONTH_TRIPS
    )


def test_backfill_rejects_overlapping_periods(warehouse):
    with pytest.raises(ValueError, match="overlap"):
        periods.backfill(
            warehouse,
            [Period.month(2026, 1), Period(date(2026, 1, 31), date(2026, 2, 5))],
        )


def test_quarantine_replay_releases_each_trip_once(spark, warehouse):
    february_ts = "2026-02-03 04:05:06.000007"
    out_of_period_trips = [
        make_trip(february_ts),
        make_trip(february_ts),
        make_trip(february_ts, fare_amount=None),
        make_trip(february_ts, minutes=0),
    ]
    layers.build_silver(
        warehouse,
        trips=make_bronze_df(
            spark, [make_trip(), make_trip("2027-01-01"), *out_of_period_trips]
        ),
        zones=zones(spark),
    )
    quarantined_before = rows(warehouse.read(QUARANTINE))

    extended_period = Period(date(2026, 1, 1), date(2026, 2, 28))
    assert (
        rows_as_strings(
            periods.replay_quarantine(warehouse, extended_period), "pickup_datetime"
        )
        == [february_ts] * 2
    )
    assert periods.replay_quarantine(warehouse, extended_period).count() == 0
    assert warehouse.read(SILVER_TRIPS).select("trip_id").distinct().count() == 3
    remaining = rows(warehouse.read(QUARANTINE))
    assert len(remaining) == 3 and set(remaining) < set(quarantined_before)

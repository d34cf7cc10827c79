from __future__ import annotations

import logging
import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farehouse.functions.identifiers import run_id_column, run_id_for
from farehouse.operators.audit import STAGES
from farehouse.operators.bronze import conform_trips
from farehouse.period import Period
from farehouse.plans import auditing, late_data, layers, zone_keys
from farehouse.plans.auditing import StageError, audited
from farehouse.plans.daily_run import (
    ResumeError,
    build_run_reports,
    finished_stages,
    run_daily,
    run_day,
)
from farehouse.queries import audit
from farehouse.queries import layers as layer_queries
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TABLES,
    BRONZE_TRIPS,
    BRONZE_ZONES,
    LOAD_AUDIT,
    MARTS,
    SILVER_TABLES,
    SILVER_TRIPS,
)
from tests.awkward_tables import SOURCE_SCHEMAS, write_tables
from tests.builders import (
    SAMPLE_MONTH_TRIPS,
    ZONES,
    make_bronze_df,
    make_df,
    write_raw_folder,
    make_trip,
    zones,
)
from tests.comparing import rows

DATA_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *MARTS)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse after one successful run. Tests may only run stages on it that fail."""
    warehouse = Warehouse.temporary(spark)
    run_daily(
        spark,
        write_raw_folder(tmp_path_factory.mktemp("raw")),
        warehouse.root,
        "good run",
        business_report=False,
    )
    return warehouse


def _attempts(warehouse: Warehouse, run_name: str) -> list[tuple]:
    run_audit_df = warehouse.read(LOAD_AUDIT).filter(
        f"run_id = '{run_id_for(run_name)}'"
    )
    return [
        row[1:]
        for row in rows(run_audit_df, "audit_id", "stage", "status", "rows_affected")
    ]


def test_successful_run_audits_all_six_stages(finished):
    assert _attempts(finished, "good run") == [
        (stage, "SUCCESS", 13 if "gold" in stage else 21) for stage in STAGES
    ]
    assert (
        finished.read(LOAD_AUDIT)
        .filter("message IS NULL OR NOT finished_at >= started_at")
        .count()
        == 0
    )
    assert finished.read(SILVER_TRIPS).select("trip_id").distinct().count() == 21


@pytest.mark.parametrize(
    ("trips", "failing_stage"),
    [
        ([make_trip(passenger_count=1.5)], "bronze_load"),
        ([], "bronze_validation"),
        ([make_trip(), make_trip(tpep_dropoff_datetime=None)], "bronze_validation"),
        ([make_trip(route=(1, 999))], "silver_transform"),
        ([make_trip(passenger_count=0.0)], "silver_validation"),
        ([make_trip()] * 9, "gold_validation"),
    ],
)
def test_run_stops_at_first_failed_stage(
    spark, warehouse, tmp_path, trips, failing_stage
):
    with pytest.raises(StageError) as exc_info:
        run_daily(
            spark, write_raw_folder(tmp_path / "raw", trips), warehouse, "bad run"
        )
    assert exc_info.value.stage == failing_stage
    *prior_attempts, last_attempt = _attempts(warehouse, "bad run")
    assert [
        stage for stage, status, _ in prior_attempts if status == "SUCCESS"
    ] == list(STAGES)[: len(prior_attempts)]
    assert last_attempt == (failing_stage, "FAILED", 0)


def test_resumed_run_matches_uninterrupted_run(
    spark, warehouse, finished, tmp_path, monkeypatch
):
    raw_dir = write_raw_folder(tmp_path / "raw")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(layers, "marts_from_totals", raise_interrupt)
        run_daily(spark, raw_dir, warehouse, "run")
    summary = run_daily(spark, raw_dir, warehouse.root, "run")

    assert (summary.status, summary.skipped_stages) == ("SUCCESS", tuple(STAGES)[:4])
    assert summary.end_time.utcoffset().total_seconds() == 7 * 3600
    assert [status for _, status, _ in _attempts(warehouse, "run")] == [
        "SUCCESS"
    ] * 4 + ["STARTED"] + ["SUCCESS"] * 2
    for table in DATA_TABLES:
        assert rows(warehouse.read(table), *table.data_columns) == rows(
            finished.read(table), *table.data_columns
        )
    assert [
        (row.stage, row.status, row.rows_affected) for row in summary.stages
    ] == _attempts(finished, "good run")
    assert all(row.duration_seconds >= 0 for row in summary.stages)


def test_failed_run_is_logged_and_cannot_resume_with_different_period_or_input(
    spark, warehouse, tmp_path, caplog
):
    raw_dir = write_raw_folder(
        tmp_path / "raw", [make_trip(), make_trip(tpep_dropoff_datetime=None)]
    )
    with caplog.at_level(logging.INFO, "farehouse"), pytest.raises(StageError):
        run_daily(spark, raw_dir, warehouse, "run")
    assert (
        "bronze_load: SUCCESS, 2 rows" in caplog.text
        and "bronze_validation: FAILED, 0 rows" in caplog.text
    )

    with pytest.raises(ResumeError, match="2026-01-01..2026-01-31"):
        run_daily(
            spark,
            raw_dir,
            warehouse,
            "run",
            Period(date(2026, 1, 5), date(2026, 1, 11)),
        )
    with pytest.raises(ResumeError):
        run_daily(spark, write_raw_folder(tmp_path / "other"), warehouse, "run")
    assert len(_attempts(warehouse, "run")) == 2


def test_load_fails_on_row_count_mismatch(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layers, "cluster_by_day", lambda trips: trips.limit(20))
    with pytest.raises(StageError, match="Stored 20 of the source's 21"):
        layers.load_bronze(
            warehouse, trips=make_df(spark, SAMPLE_MONTH_TRIPS), zones=zones(spark)
        )
    assert warehouse.state(BRONZE_TRIPS) is None


def test_load_counts_all_source_rows_without_extra_scan(spark, warehouse, monkeypatch):
    out_of_period_trips = [
        make_trip(f"{year}-01-05 08:00") for year in range(1980, 2020)
    ]
    trips = make_df(
        spark,
        [
            *SAMPLE_MONTH_TRIPS,
            *out_of_period_trips,
            *[make_trip(tpep_pickup_datetime=None)] * 2,
        ],
    )
    monkeypatch.setattr(
        trips, "count", lambda: pytest.fail("The source was read only to count it")
    )
    assert layers.load_bronze(warehouse, trips=trips, zones=zones(spark)) == 63
    assert (
        layers.load_bronze(warehouse, trips=make_df(spark, []), zones=zones(spark)) == 0
    )
    assert rows(build_run_reports(warehouse), "source_rows", "loaded_rows") == [
        (0, 0),
        (63, 63),
    ]


def test_daily_runs_match_full_rebuild_without_rewriting_other_partitions(
    spark, warehouse, tmp_path
):
    tuesday = date(2026, 1, 6)
    february = date(2026, 2, 2)
    month_trips = [
        *SAMPLE_MONTH_TRIPS,
        make_trip("2026-02-01 08:00"),
        make_trip("2026-01-05 09:00", 0),
        make_trip("2026-01-06 09:00", 0),
    ]
    run_daily(
        spark,
        write_raw_folder(tmp_path / "raw", month_trips),
        warehouse,
        "month",
        business_report=False,
    )
    monday_files = {
        file
        for file in warehouse.read(SILVER_TRIPS).inputFiles()
        if "2026-01-05" in file
    }

    def run(day: date, *trips: dict) -> None:
        run_day(
            warehouse,
            make_df(
                spark,
                [{**row, "run_date": day} for row in trips],
                SOURCE_SCHEMAS["daily_trips"],
            ),
            day,
        )

    run(tuesday, make_trip("2026-01-06 10:00"), make_trip("2026-01-20 10:00"))
    with pytest.raises(StageError, match="silver_transform"):
        run(tuesday, make_trip("2026-01-06 10:00", route=(1, 999)))
    with pytest.raises(StageError, match="empty for 2026-01-06"):
        run(tuesday)
    run(
        tuesday,
        make_trip("2026-01-06 11:00"),
        make_trip("2026-01-07 11:00"),
        make_trip("2026-01-06 12:00", 0),
    )
    run(february, make_trip("2026-02-02 08:00"), make_trip("2026-02-03 08:00"))

    load_reports = build_run_reports(warehouse).filter("stage_no = 1")
    assert rows(load_reports, "source_rows", "loaded_rows", "rows_affected") == [
        (2, 2, 18),
        (3, 3, 16),
        (24, 24, 24),
    ]
    assert monday_files and monday_files < set(
        warehouse.read(SILVER_TRIPS).inputFiles()
    )
    incremental_rows = [
        rows(warehouse.read(table), *table.data_columns) for table in DATA_TABLES
    ]
    layers.build_silver_and_gold(warehouse, period=Period(date(2026, 1, 1), february))
    assert incremental_rows == [
        rows(warehouse.read(table), *table.data_columns) for table in DATA_TABLES
    ]


def _make_extract(spark, day: date, *trips: dict):
    return make_df(
        spark,
        [{**row, "run_date": day} for row in trips],
        SOURCE_SCHEMAS["daily_trips"],
    )


def _update_day(warehouse: Warehouse, day: date, *trips: dict) -> tuple[int, int]:
    """Load an extract and refresh Silver, skipping the quality gates. Return the Bronze and Silver row counts."""
    bronze_count = layers.load_day(
        warehouse, extracts=_make_extract(warehouse.spark, day, *trips), day=day
    )
    return bronze_count, layers.build_silver(warehouse, only_stale=True)


def test_incremental_update_does_not_read_unrelated_partitions(spark, warehouse):
    layers.load_bronze(
        warehouse, trips=make_df(spark, SAMPLE_MONTH_TRIPS), zones=zones(spark)
    )
    layers.build_silver_and_gold(warehouse)
    assert _update_day(warehouse, date(2026, 1, 7), make_trip("2026-01-07 10:00")) == (
        21,
        21,
    )

    files = (
        warehouse.read(BRONZE_TRIPS).inputFiles()
        + warehouse.read(SILVER_TRIPS).inputFiles()
    )
    monday_files = [
        Path(urlparse(file).path) for file in files if "_date=2026-01-05" in file
    ]
    assert len(monday_files) >= 2
    for file in monday_files:
        # Deliberately corrupt the file so that any job that reads it fails.
        file.write_bytes(bytes(file.stat().st_size))
    assert _update_day(
        warehouse,
        date(2026, 1, 6),
        make_trip("2026-01-06 10:00"),
        make_trip("2026-01-06 11:00", 0),
    ) == (13, 12)
    assert layers.build_gold(warehouse, only_stale=True) == 11


def test_incremental_update_finds_trips_across_load_date_partitions(spark, warehouse):
    tuesday, wednesday, thursday = (date(2026, 1, day) for day in (6, 7, 8))
    invalid_trips = [
        make_trip(tpep_pickup_datetime=None),
        make_trip("2008-12-31 23:00"),
        make_trip("2026-01-06 09:00", route=(None, 1)),
    ] * 2
    late_trips = [make_trip("2026-01-06 23:50")] * 2
    layers.load_bronze(
        warehouse,
        trips=make_df(spark, SAMPLE_MONTH_TRIPS + invalid_trips),
        zones=zones(spark),
    )
    layers.build_silver_and_gold(warehouse)
    assert _update_day(warehouse, wednesday, *late_trips, *invalid_trips) == (34, 22)

    late_data.reload_days(
        warehouse,
        conform_trips(_make_extract(spark, thursday, *late_trips), keep=["run_date"]),
    )
    layers.build_silver(warehouse)
    assert _update_day(warehouse, tuesday, make_trip("2026-01-06 10:00")) == (25, 15)
    layers.build_gold(warehouse, only_stale=True)

    assert _update_day(
        warehouse, thursday, *late_trips, make_trip("2026-01-08 10:00"), make_trip()
    ) == (27, 17)
    assert _update_day(
        warehouse, tuesday, make_trip("2026-01-06 10:00", passenger_count=None)
    ) == (27, 16)
    assert _update_day(warehouse, date(2026, 1, 9), *invalid_trips[:2]) == (29, 16)
    layers.build_gold(warehouse, only_stale=True)
    incremental_rows = [
        rows(warehouse.read(table), *table.data_columns) for table in DATA_TABLES
    ]
    layers.build_silver_and_gold(warehouse)
    assert incremental_rows == [
        rows(warehouse.read(table), *table.data_columns) for table in DATA_TABLES
    ]


@pytest.mark.parametrize(
    "query", [layer_queries.build_silver, layer_queries.build_gold]
)
@pytest.mark.parametrize(
    "fault",
    [
        {"cbd_congestion_fee": float("inf")},
        {"RatecodeID": 1.5, "passenger_count": None},
    ],
    ids=["clean trip", "dropped trip"],
)
def test_uncastable_value_fails_build_even_if_unused_by_silver(
    spark, tmp_path, query, fault
):
    write_tables(
        tmp_path, {"raw_trips": [make_trip(), make_trip(**fault)], "raw_zones": ZONES}
    )
    with pytest.raises(StageError, match="bronze_load"):
        query(spark, str(tmp_path))


def test_audit_trail_is_queryable_by_audit_table_name(spark, data_root):
    for scale in ("sf0.01", "sf0.001"):
        attempts = audit.audit_trail(spark, str(data_root / scale))
        assert rows(spark.sql("SELECT * FROM audit.load_audit")) == rows(attempts) != []


def test_importing_new_audit_events_updates_existing_attempts(
    spark, warehouse, data_root
):
    events = spark.read.parquet(str(data_root / "sf0.001" / "audit_events.parquet"))
    auditing.import_attempts(
        warehouse, events.filter("status = 'STARTED' OR audit_id % 2 = 0")
    )
    updated_attempts = auditing.import_attempts(
        warehouse, events.filter("audit_id % 2 = 1")
    )
    assert rows(updated_attempts) == rows(
        audit.audit_trail(spark, str(data_root / "sf0.001"))
    )


def test_run_progress_resets_after_another_run_or_setup_replaces_a_layer(warehouse):
    def record_success(run_id: str, stage: str) -> None:
        with audited(warehouse, stage, run_id):
            pass

    record_success("ours", "bronze_load")
    record_success("ours", "bronze_validation")
    record_success("theirs", "bronze_validation")
    assert finished_stages(warehouse, "ours") == ("bronze_load", "bronze_validation")
    record_success("theirs", "bronze_load")
    assert (
        finished_stages(warehouse, "ours"),
        finished_stages(warehouse, "theirs"),
    ) == ((), ("bronze_load",))
    layers.set_up(warehouse)
    assert finished_stages(warehouse, "theirs") == ()


def test_audit_table_is_compacted_as_it_grows(warehouse, monkeypatch):
    monkeypatch.setattr(auditing, "MAX_AUDIT_BATCHES", 3)
    for _ in range(7):
        with audited(warehouse, "gold_build"):
            pass
    assert rows(warehouse.read(LOAD_AUDIT), "audit_id", "status") == [
        (audit_id, "SUCCESS") for audit_id in range(1, 8)
    ]
    assert len(warehouse.read(LOAD_AUDIT).inputFiles()) <= 3


def test_audit_error_message_is_truncated_to_1000_characters(warehouse):
    with pytest.raises(StageError), audited(warehouse, "gold_build"):
        raise ValueError("🚕" * 1500)
    assert rows(warehouse.read(LOAD_AUDIT), "status", "message") == [
        ("FAILED", "🚕" * 1000)
    ]


@pytest.mark.parametrize(
    ("trip_fault", "zone"),
    [
        ({"trip_distance": float("inf")}, (5, "a", "b", "c")),
        ({}, (None, "a", "b", "c")),
        ({}, ZONES[0]),
        ({}, (5, "a", "b" * 256, "c")),
    ],
    ids=["infinite distance", "null zone id", "repeated zone id", "overlong zone"],
)
def test_failed_load_leaves_tables_unchanged(spark, finished, trip_fault, zone):
    states_before = [finished.state(table) for table in DATA_TABLES]
    with pytest.raises(StageError):
        layers.load_bronze(
            finished,
            trips=make_df(spark, [make_trip(**trip_fault)]),
            zones=zones(spark, [*ZONES, zone]),
        )
    assert [finished.state(table) for table in DATA_TABLES] == states_before
    assert finished.read(BRONZE_TRIPS).count() == len(SAMPLE_MONTH_TRIPS)


@pytest.mark.parametrize(
    ("trip_fault", "zone"),
    [
        ({"PULocationID": 999}, (5, "a", "b", "c")),
        ({"store_and_fwd_flag": "YES"}, (5, "a", "b", "c")),
        ({"fare_amount": 1e8}, (5, "a", "b", "c")),
        ({}, (5, "a" * 51, "b", "c")),
    ],
    ids=["unlisted zone", "overlong flag", "overflowing fare", "overlong borough"],
)
def test_failed_silver_build_leaves_tables_unchanged(spark, finished, trip_fault, zone):
    states_before = [finished.state(table) for table in DATA_TABLES]
    with pytest.raises(StageError):
        layers.build_silver(
            finished,
            trips=make_bronze_df(spark, [make_trip(**trip_fault)]),
            zones=zones(spark, [*ZONES, zone]),
        )
    assert [finished.state(table) for table in DATA_TABLES] == states_before
    assert finished.read(SILVER_TRIPS).count() == len(SAMPLE_MONTH_TRIPS)


def test_silver_is_rescanned_only_for_dates_with_orphan_zone_ids(
    spark, warehouse, monkeypatch
):
    checked_row_counts = []

    def spy_zone_check(txn, table, trips):
        checked_row_counts.append(trips.count())
        zone_keys.require_listed_zones(txn, table, trips)

    monkeypatch.setattr(layers, "require_listed_zones", spy_zone_check)
    month_trips = [*SAMPLE_MONTH_TRIPS, make_trip(route=(None, 999))]
    orphan_trips = [make_trip("2026-01-07 09:00", route=(1, 999))] * 2
    assert (
        layers.build_silver(
            warehouse,
            trips=make_bronze_df(spark, month_trips),
            zones=zones(spark, ZONES * 2),
        )
        == 21
    )
    with pytest.raises(
        StageError,
        match="2 values of silver.taxi_trips_cleaned.dolocation_id .* such as 999",
    ):
        layers.build_silver(
            warehouse,
            trips=make_bronze_df(spark, month_trips + orphan_trips),
            zones=zones(spark),
        )
    with pytest.raises(
        StageError, match="21 values of silver.taxi_trips_cleaned.pulocation_id"
    ):
        layers.build_silver(
            warehouse, trips=make_bronze_df(spark, month_trips), zones=zones(spark, [])
        )
    assert (
        layers.build_silver(
            warehouse, trips=make_bronze_df(spark, []), zones=zones(spark, [])
        )
        == 0
    )
    assert checked_row_counts == [0, 3, 21, 0]


def test_zone_ids_are_fully_validated_when_lookup_exceeds_size_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(zone_keys, "_MOST_KNOWN_ZONES", 1)
    assert (
        layers.build_silver(
            warehouse,
            trips=make_bronze_df(spark, SAMPLE_MONTH_TRIPS),
            zones=zones(spark),
        )
        == 21
    )
    with pytest.raises(StageError, match="such as 999"):
        layers.build_silver(
            warehouse,
            trips=make_bronze_df(spark, [make_trip(route=(999, 1))]),
            zones=zones(spark),
        )


def test_invalid_values_in_rejected_trips_do_not_fail_silver(spark, warehouse):
    out_of_period_trip = make_trip(
        route=(999, 1), store_and_fwd_flag="YES", fare_amount=1e9
    )
    trips = make_bronze_df(spark, [out_of_period_trip, make_trip("2026-02-10 09:00")])
    assert (
        layers.build_silver(
            warehouse, period=Period.month(2026, 2), trips=trips, zones=zones(spark)
        )
        == 1
    )


def test_load_supports_append_mode(spark, warehouse):
    trips = make_df(spark, [make_trip()])
    layers.load_bronze(warehouse, trips=trips, zones=zones(spark, ZONES[:2]))
    layers.load_bronze(
        warehouse,
        trips=trips,
        zones=zones(spark, ZONES[2:]),
        append_trips=True,
        append_zones=True,
    )
    assert (
        warehouse.read(BRONZE_TRIPS).count(),
        rows(warehouse.read(BRONZE_ZONES)),
    ) == (2, ZONES)
    with pytest.raises(StageError, match="would repeat"):
        layers.load_bronze(
            warehouse, trips=trips, zones=zones(spark, ZONES[:1]), append_zones=True
        )


def test_load_without_staged_files_fails_and_is_audited(warehouse):
    with pytest.raises(StageError, match="has not been staged"):
        layers.load_bronze(warehouse)
    assert rows(warehouse.read(LOAD_AUDIT), "stage", "status") == [
        ("bronze_load", "FAILED")
    ]


def test_run_id_column_matches_python_uuid5(spark):
    names = ["", "jadwal·定🚕", *(f"run {i}" for i in range(100))]
    actual_df = make_df(spark, zip(names), {"name": "string"}).select(
        "name", run_id_column("name")
    )
    assert dict(rows(actual_df)) == {
        name: str(uuid.uuid5(uuid.NAMESPACE_OID, name)) for name in names
    }

from __future__ import annotations

from datetime import date

import pytest

from farehouse.cli import main
from farehouse.period import Period
from farehouse.plans.periods import HISTORY_TABLES
from farehouse.sources.feeds import UPLOAD_FILE_SCHEMA
from farehouse.sources.files import scan_csv
from farehouse.streaming.monitors import ZONE_DEMAND_WINDOWS
from farehouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    LOAD_AUDIT,
    SILVER_TRIPS,
    SILVER_ZONES,
)
from tests.awkward_tables import SOURCE_SCHEMAS
from tests.builders import SAMPLE_MONTH_TRIPS, write_raw_folder, make_trip, write
from tests.comparing import rows


@pytest.fixture
def command(spark, warehouse):
    return lambda name, *options: main(
        [name, *options, "--warehouse", warehouse.root], spark
    )


def test_period_parses_months_and_date_ranges():
    assert Period.parse("2028-02") == Period(date(2028, 2, 1), date(2028, 2, 29))
    assert Period.parse("2026-01-05..2026-01-05").days() == [date(2026, 1, 5)]
    with pytest.raises(ValueError):
        Period.parse("2026-01-06..2026-01-05")


def test_failed_stage_returns_exit_code_one(command, tmp_path):
    assert (
        command(
            "run",
            "--raw-dir",
            write_raw_folder(tmp_path / "raw"),
            "--period",
            "2026-02",
        )
        == 1
    )


def test_warehouse_lifecycle_end_to_end(spark, warehouse, command, tmp_path, capsys):
    def run_checked(*args: str) -> str:
        assert command(*args) == 0
        return capsys.readouterr().out

    def get_trip_counts() -> tuple[int, int]:
        return (
            warehouse.read(BRONZE_TRIPS).count(),
            warehouse.read(SILVER_TRIPS).count(),
        )

    run_checked(
        "stage",
        "--raw-dir",
        write_raw_folder(
            tmp_path / "raw", [*SAMPLE_MONTH_TRIPS, make_trip("2026-02-01 08:00")]
        ),
    )
    for step in ("setup", "load", "transform", "validate"):
        run_checked(step)
    assert get_trip_counts() == (22, 21)
    assert sorted(
        count for _, count in rows(warehouse.read(LOAD_AUDIT).groupBy("run_id").count())
    ) == [1, 2, 3]
    assert "gold_validation" in run_checked("status") and "357.00" in run_checked(
        "report"
    )

    output_path = str(tmp_path / "result.csv")
    run_checked(
        "sql",
        "SELECT count(*) n, max(pickup_date) latest FROM silver.taxi_trips_cleaned",
        "--output",
        output_path,
    )
    assert rows(scan_csv(spark, output_path)) == [("21", "2026-01-07")]

    upload_args = (
        "--uploads",
        write(
            tmp_path / "uploads.parquet",
            [make_trip(file_id=1, route=(9, 1))],
            UPLOAD_FILE_SCHEMA,
        ),
    )
    releases_path = write(
        tmp_path / "releases.parquet",
        [(date(2026, 1, 2), 9, "a", "b", "c")],
        SOURCE_SCHEMAS["zone_updates"],
    )
    run_checked("update-zones", "--releases", releases_path)
    run_checked("append-late", *upload_args)
    run_checked("merge-late", *upload_args)
    run_checked("refresh", *upload_args, "--register", upload_args[1])
    run_checked("replay-quarantine", "--period", "2026-01-01..2026-02-28")
    assert get_trip_counts() == (23, 23) and warehouse.read(SILVER_ZONES).count() == 5
    run_checked("build-gold")
    assert rows(warehouse.read(DAILY_MART), "sum(total_trips)") == [(23,)]

    extract = [make_trip("2026-01-06 08:00", run_date=date(2026, 1, 6))]
    run_checked(
        "reload",
        "--extracts",
        write(tmp_path / "extracts.parquet", extract, SOURCE_SCHEMAS["daily_trips"]),
    )
    run_checked("backfill", "2026-01", "2026-02")
    assert rows(warehouse.read(HISTORY_TABLES[DAILY_MART]), "total_trips") == [
        (1,),
        (1,),
        (1,),
        (11,),
    ]
    assert "batch=" in run_checked("compact") and "false" not in run_checked(
        "verify", "--rows", "200"
    )
    assert get_trip_counts() == (14, 23)

    write(tmp_path / "landing" / "first.parquet", [make_trip()])
    run_checked(
        "stream",
        "zone-demand",
        "--landing",
        str(tmp_path / "landing"),
        "--max-batch-bytes",
        "1000000",
    )
    assert (
        rows(warehouse.read(ZONE_DEMAND_WINDOWS), "borough", "total_trips")
        == [("North", 1)] * 4
    )


def test_query_runs_by_name(spark, data_root, capsys):
    assert (
        main(
            ["query", "recent_audit_runs", "--data-dir", str(data_root / "sf0.001")],
            spark,
        )
        == 0
    )
    assert "recency" in capsys.readouterr().out

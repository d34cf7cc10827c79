from __future__ import annotations

import pytest

from farehouse.operators.checks import find_orphan_keys, table_row_counts
from farehouse.plans import gates, layers
from farehouse.plans.auditing import StageError
from farehouse.plans.maintenance import verify_integrity
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    CORE_TABLES,
    DAILY_MART,
    HOURLY_MART,
    LOAD_AUDIT,
    PAYMENT_MART,
    ROUTE_MART,
    SILVER_TRIPS,
    SILVER_ZONES,
)
from tests.builders import SAMPLE_MONTH_TRIPS, make_df, zones
from tests.comparing import rows

ALL_GATES = (gates.BRONZE_GATE, gates.SILVER_GATE, gates.GOLD_GATE)

# Maps each table to (copies of each row, SQL expressions that corrupt its columns).
CORRUPTIONS = {
    BRONZE_TRIPS: (
        1,
        {"tpep_pickup_datetime": "NULL", "tpep_dropoff_datetime": "NULL"},
    ),
    SILVER_TRIPS: (
        1,
        {
            "total_amount": "total_amount - 13",
            "trip_distance": "NULL",
            "dolocation_id": "dolocation_id + 2",
        },
    ),
    SILVER_ZONES: (3, {}),
    DAILY_MART: (2, {}),
    HOURLY_MART: (1, {"hour_slot": "0"}),
    PAYMENT_MART: (1, {"percentage_of_total": "percentage_of_total * 2 - 10"}),
    ROUTE_MART: (1, {"trip_count": "9"}),
}


@pytest.fixture(scope="module")
def sound(spark) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    layers.load_bronze(
        warehouse, trips=make_df(spark, SAMPLE_MONTH_TRIPS), zones=zones(spark)
    )
    layers.build_silver_and_gold(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def damaged(spark, sound) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for table in CORE_TABLES:
        copies, overrides = CORRUPTIONS.get(table, (1, {}))
        replicated_df = sound.read(table).selectExpr(
            "*", f"explode(sequence(1, {copies}))"
        )
        select_exprs = (
            f"{overrides.get(name, name)} AS {name}" for name in table.columns
        )
        warehouse.replace(
            table.unconstrained(), replicated_df.selectExpr(*select_exprs)
        )
    return warehouse


def test_valid_warehouse_passes_all_quality_gates_under_one_run_id(sound):
    gates.enforce_all_gates(sound, "one run")
    assert rows(
        sound.read(LOAD_AUDIT).filter("run_id = 'one run'"),
        "stage",
        "status",
        "rows_affected",
    ) == [
        ("bronze_validation", "SUCCESS", 21),
        ("gold_validation", "SUCCESS", 13),
        ("silver_validation", "SUCCESS", 21),
    ]
    assert verify_integrity(sound).filter("NOT passed").count() == 0


def test_each_check_counts_its_violations(damaged):
    failures = [
        rows(gate.report(damaged).filter("NOT passed"), "check_name", "violations")
        for gate in ALL_GATES
    ]
    assert failures == [
        [("timestamps_not_null", 21)],
        [("location_id_unique", 4), ("total_amount_non_negative", 1)],
        [
            ("hour_slot_unique", 1),
            ("min_trip_count", 1),
            ("percentage_in_range", 1),
            ("summary_date_unique", 3),
        ],
    ]


def test_quality_gate_reports_first_failure_and_stores_all_results(damaged):
    with pytest.raises(
        StageError, match="total_amount_non_negative on silver.taxi_trips_cleaned"
    ):
        gates.SILVER_GATE.enforce(damaged)
    results = rows(
        damaged.read(gates.GATE_RESULTS), "check_no", "rows_checked", "passed"
    )
    assert results == [
        (1, 21, True),
        (2, 12, True),
        (3, 21, False),
        (4, 21, True),
        (5, 12, False),
    ]


def test_empty_tables_fail_only_not_empty_checks(warehouse):
    layers.set_up(warehouse)
    for gate in ALL_GATES:
        for name, rows_checked, violations in rows(
            gate.report(warehouse), "check_name", "rows_checked", "violations"
        ):
            assert (rows_checked, violations) == (0, name == "not_empty")


def test_integrity_check_detects_constraint_uniqueness_and_foreign_key_violations(
    damaged,
):
    assert rows(verify_integrity(damaged).filter("NOT passed").drop("passed")) == [
        ("gold.daily_trip_summary", "summary_date_unique", 3),
        ("gold.hourly_demand_summary", "hour_slot_unique", 1),
        ("silver.taxi_trips_cleaned", "total_amount_non_negative", 1),
        ("silver.taxi_trips_cleaned", "zones_listed", 1),
        ("silver.taxi_zones", "location_id_unique", 4),
    ]


def test_find_orphan_keys_ignores_nulls_and_counts_per_column(spark):
    child = make_df(spark, [(9, 9), (9, 1), (None, 8)], {"a": "bigint", "b": "bigint"})
    orphans = find_orphan_keys(child, ["a", "b"], zones(spark), "location_id")
    assert rows(orphans, "column_name", "location_id", "violations") == [
        ("a", 9, 2),
        ("b", 8, 1),
        ("b", 9, 1),
    ]


def test_row_counts_include_empty_tables(spark):
    assert rows(
        table_row_counts({"full": zones(spark), "empty": zones(spark, [])})
    ) == [("empty", 0), ("full", 4)]

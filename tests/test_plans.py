"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from farehouse.operators import marts
from farehouse.operators.bronze import conform_trips
from farehouse.operators.silver import build_quarantine_rows
from farehouse.plans import late_data, layers
from farehouse.plans.gates import GOLD_GATE, SILVER_GATE
from farehouse.queries import audit, quality, reports
from farehouse.queries.directory import all_queries
from farehouse.queries.inputs import Inputs
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import BRONZE_TRIPS, ROUTE_TOTALS, SILVER_TRIPS
from tests.builders import make_df, make_trip, zones
from tests.comparing import rows, session_setting

REPORT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (audit.__name__, quality.__name__, reports.__name__)
}


def _physical_plan(df: DataFrame) -> str:
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "5000"):
        return df._jdf.queryExecution().executedPlan().toString()


def _columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture(scope="module")
def inputs(spark, data_root) -> Inputs:
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def built(inputs) -> Warehouse:
    """Return a shared warehouse with bronze, silver and gold layers. Tests must not modify it."""
    return inputs.gold_warehouse()


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_requires_no_broadcast_cartesian_product_or_python_udf(
    spark, inputs, name
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _physical_plan(REPORT_QUERIES[name](spark, inputs.folder))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas", plan)


def test_cleaning_and_quarantining_do_not_shuffle(inputs):
    assert "Exchange" not in _physical_plan(inputs.clean_trips()) + _physical_plan(
        build_quarantine_rows(inputs.bronze_trips())
    )


def test_mart_prunes_columns_and_pushes_down_period_filter(inputs):
    plan = _physical_plan(marts.hourly_summary(inputs.clean_trips()))
    (columns,) = _columns_read(plan)
    assert len(columns) == 8 and "tip_amount" not in columns
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan.split("PushedFilters")[1]


def test_zone_mart_scans_trips_once_and_aggregates_before_equi_join(inputs):
    plan = _physical_plan(marts.zone_summary(inputs.clean_trips(), inputs.zones()))
    assert len(_columns_read(plan)) == 2 and "NestedLoop" not in plan
    assert "partial_count" in plan.split("Join")[1]


def test_daily_mart_does_not_reaggregate_stored_totals_by_route(built):
    totals = built.read(ROUTE_TOTALS)
    trips = built.read(SILVER_TRIPS)
    assert _physical_plan(marts.daily_summary(totals)).count("Exchange") == 2
    assert rows(marts.daily_summary(totals.union(totals))) == rows(
        marts.daily_summary(trips.union(trips))
    )


def test_quality_gate_scans_each_table_once(built):
    assert [
        len(_columns_read(_physical_plan(gate.report(built))))
        for gate in (SILVER_GATE, GOLD_GATE)
    ] == [2, 5]


def test_pickup_date_filter_prunes_silver_partitions(inputs):
    filtered_trips = (
        inputs.silver_warehouse()
        .read(SILVER_TRIPS)
        .where("pickup_date = DATE '2026-01-05'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2026-01-05", _physical_plan(filtered_trips)
    )


def test_bronze_load_splits_only_skewed_partition_across_tasks(spark, warehouse):
    trips = make_df(
        spark,
        [make_trip("2026-01-05 08:00")] * 4000 + [make_trip("2026-01-20 08:00")] * 10,
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        layers.load_bronze(warehouse, trips=trips, zones=zones(spark))
    load_dates = [
        re.search("load_date=([^/]*)", file)[1]
        for file in warehouse.read(BRONZE_TRIPS).inputFiles()
    ]
    assert load_dates.count("2026-01-05") >= 6 and load_dates.count("2026-01-20") == 1


def test_shuffled_input_and_late_appends_write_few_files_per_partition(
    spark, inputs, tmp_path
):
    for name in ("raw_trips", "late_trips", "raw_zones"):
        inputs.table(name).repartition(8).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    shuffled_inputs = Inputs(spark, str(tmp_path))
    warehouse = shuffled_inputs.gold_warehouse()
    late_data.append_late_files(warehouse, shuffled_inputs.table("late_trips"))
    late_data.refresh_with_late_files(
        warehouse, shuffled_inputs.table("late_trips"), inputs.table("late_files")
    )
    for table in (BRONZE_TRIPS, SILVER_TRIPS):
        files_per_partition = Counter(
            re.search("_date=([^/]*)", file)[1]
            for file in warehouse.read(table).inputFiles()
        )
        assert max(files_per_partition.values()) <= 2


def test_building_dataframe_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    conform_trips(make_df(session, [make_trip()]))
    assert session.conf.getAll == original_conf

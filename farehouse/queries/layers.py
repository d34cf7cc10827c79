"""Standalone queries for each warehouse layer and quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.money import TOTAL_TYPE, money_sum
from farehouse.operators import checks
from farehouse.operators.conform import conform
from farehouse.operators.silver import build_quarantine_rows
from farehouse.plans import gates, layers
from farehouse.plans.auditing import StageError
from farehouse.plans.maintenance import verify_integrity
from farehouse.queries.inputs import Inputs
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TABLES,
    BRONZE_TRIPS,
    BRONZE_ZONES,
    MARTS,
    QUARANTINE,
    SILVER_TRIPS,
    Table,
)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return all raw trips, with snake_case column names and NaN replaced by null."""
    warehouse = Warehouse.temporary(spark)
    layers.stage_inputs(warehouse, trips_file=Inputs(spark, data_dir).path("raw_trips"))
    return layers.read_staged_trips(warehouse)


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the zone lookup, read and written as CSV, with missing strings filled with `Unknown`."""
    warehouse = Warehouse.temporary(spark)
    layers.stage_inputs(warehouse, zones_file=Inputs(spark, data_dir).zones_as_csv())
    return conform(layers.read_staged_zones(warehouse), BRONZE_ZONES.columns)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both raw files, load them into Bronze and return the Bronze trips."""
    sources = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    layers.stage_inputs(warehouse, sources.path("raw_trips"), sources.zones_as_csv())
    layers.load_bronze(warehouse)
    return warehouse.read(BRONZE_TRIPS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each Bronze table as a post-load sanity check."""
    warehouse = Inputs(spark, data_dir).bronze_warehouse()
    return checks.table_row_counts(
        {table.name: warehouse.read(table) for table in BRONZE_TABLES}
    )


def bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze quality gate: neither table is empty, and every trip has both timestamps."""
    return _run_gate(Inputs(spark, data_dir).bronze_warehouse(), gates.BRONZE_GATE)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three Silver tables and return the clean trips."""
    return (
        Inputs(spark, data_dir)
        .silver_warehouse()
        .read(SILVER_TRIPS)
        .select(*SILVER_TRIPS.data_columns)
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: every rejected trip with its issue type, severity and JSON payload."""
    return Warehouse.temporary(spark).replace(
        QUARANTINE, build_quarantine_rows(Inputs(spark, data_dir).bronze_trips())
    )


def silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver gate's checks: no empty table, negative total, negative distance or repeated zone id."""
    return _run_gate(Inputs(spark, data_dir).silver_warehouse(), gates.SILVER_GATE)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts from Silver and return each mart's row count with its trip and revenue control totals."""
    warehouse = Inputs(spark, data_dir).gold_warehouse()

    def compute_control_totals(mart: Table) -> DataFrame:
        count_col = next(
            (
                col
                for col in ("total_trips", "total_pickups", "trip_count")
                if col in mart.columns
            ),
            None,
        )
        revenue = (
            money_sum("total_revenue")
            if "total_revenue" in mart.columns
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return warehouse.read(mart).select(
            F.lit(mart.name).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.expr(
                f"coalesce(sum({count_col}), 0)" if count_col else "bigint(NULL)"
            ).alias("total_trips"),
            revenue.alias("total_revenue"),
        )

    return checks.union_all(map(compute_control_totals, MARTS))


def gold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold quality gate: no empty marts, out-of-range percentages, low-volume routes or duplicate keys."""
    return _run_gate(Inputs(spark, data_dir).gold_warehouse(), gates.GOLD_GATE)


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, then validate the eleven tables against their declared constraints and keys."""
    return verify_integrity(Inputs(spark, data_dir).gold_warehouse())


def _run_gate(warehouse: Warehouse, gate: gates.QualityGate) -> DataFrame:
    """Run a quality gate as an audited stage and return its check results, even if checks fail."""
    try:
        gate.enforce(warehouse)
    except StageError as error:
        if not isinstance(error.__cause__, gates.QualityGateError):
            raise
    return warehouse.read(gates.GATE_RESULTS).drop("audit_id")

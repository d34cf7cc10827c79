"""Validation of incoming data and data quality reports on trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.analytics import drift, quality
from farehouse.constraints import fits_decimal
from farehouse.operators import checks, late_files, zone_releases
from farehouse.operators.conform import LOADABLE, rename_by_position
from farehouse.operators.silver import build_quarantine_rows, to_silver_columns
from farehouse.queries.inputs import Inputs
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    QUARANTINE,
    SILVER_AMOUNT_COLUMNS,
    SILVER_TRIPS,
)


def late_file_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registered late file and report whether a run would accept it, or why it would be rejected."""
    sources = Inputs(spark, data_dir)
    return late_files.validate_files(
        sources.typed_uploads(),
        sources.table("late_files").select("file_id"),
        sources.zones(),
    )


def reconcile_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each late file's received row count with the count declared by its sender."""
    sources = Inputs(spark, data_dir)
    return late_files.reconcile_files(
        sources.table("late_trips"), sources.table("late_files")
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and Bronze row counts per pickup date, broken down into clean, quarantined and dropped."""
    sources = Inputs(spark, data_dir)
    raw_trips = rename_by_position(
        sources.table("raw_trips"), list(BRONZE_TRIPS.columns)
    )
    return quality.reconcile_row_counts(
        raw_trips, sources.trips_warehouse().read(BRONZE_TRIPS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs in late trips that are missing from the zone lookup, with violation and file counts."""
    sources = Inputs(spark, data_dir)
    fk_cols = ["PULocationID", "DOLocationID"]
    return (
        checks.find_orphan_keys(
            sources.table("late_trips"),
            fk_cols,
            sources.zones(),
            "location_id",
            per=["file_id"],
        )
        .groupBy("column_name", "location_id")
        .agg(
            F.sum("violations").alias("violations"),
            F.count("*").alias("files"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each Silver trips constraint among loadable late trips, before quality filtering."""
    trips = to_silver_columns(Inputs(spark, data_dir).typed_uploads().filter(LOADABLE))
    decimal_types = {
        col: SILVER_TRIPS.columns[col]
        for col in ("trip_distance", *SILVER_AMOUNT_COLUMNS)
    }
    return checks.check_constraints(
        trips, SILVER_TRIPS.constraints + fits_decimal(**decimal_types)
    )


def check_zone_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each zone lookup release for null IDs, duplicate IDs and names over the length limit."""
    return zone_releases.check_releases(Inputs(spark, data_dir).zone_releases())


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quarantine table by vendor and issue type, including the amount affected."""
    rejected = build_quarantine_rows(Inputs(spark, data_dir).bronze_trips())
    return quality.quarantine_summary(
        Warehouse.temporary(spark).replace(QUARANTINE, rejected)
    )


def dropped_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips excluded from both Silver and the quarantine due to a null measure, and their lost revenue."""
    return quality.dropped_trip_summary(Inputs(spark, data_dir).bronze_trips())


def rule_violation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected trips by the combination of rules they violate."""
    return quality.rule_overlap(Inputs(spark, data_dir).bronze_trips())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze trip column: null count, distinct count, minimum and maximum."""
    return quality.profile_columns(Inputs(spark, data_dir).bronze_trips())


def daily_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the prior week in passenger counts, distances, amounts, vendors, codes and zones."""
    return drift.distribution_drift(Inputs(spark, data_dir).bronze_trips())


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in Silver and the excess revenue they contribute."""
    return quality.duplicate_rides(Inputs(spark, data_dir).clean_trips())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quarantined refunds to the clean trips they reverse, to show how much the marts overstate revenue."""
    return quality.match_reversals(Inputs(spark, data_dir).bronze_trips())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily Bronze amounts to mart revenue, and then to revenue net of refunds and duplicates."""
    return quality.revenue_bridge(Inputs(spark, data_dir).bronze_trips())


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals with the sum of their itemized charges, per vendor and day."""
    return quality.reconcile_fare_totals(Inputs(spark, data_dir).bronze_trips())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more in which a vendor reported no clean trips."""
    return quality.feed_gaps(Inputs(spark, data_dir).clean_trips())


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag in days of each vendor's accepted uploads, to show how long a period must stay open."""
    sources = Inputs(spark, data_dir)
    uploads = sources.typed_uploads()
    manifest = sources.table("late_files").select("file_id", "received_at")
    accepted_files = materialize(
        late_files.get_accepted_files(uploads, manifest, sources.zones())
    )
    return quality.arrival_lag(
        late_files.get_clean_trips_for_files(uploads, accepted_files)
    )

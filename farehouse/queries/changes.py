"""Incremental updates to a loaded warehouse: late-arriving files, reissued days, zone releases and backfills."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.constraints import ConstraintError
from farehouse.functions.money import money_sum
from farehouse.operators import late_files, marts, reissues, rules, zone_releases
from farehouse.operators.checks import (
    count_orphan_zone_rows,
    table_row_counts,
    union_all,
)
from farehouse.operators.merge import upsert_by_key
from farehouse.operators.silver import (
    clean_trips,
    build_quarantine_rows,
    to_silver_columns,
)
from farehouse.operators.totals import ROUTE_KEYS, aggregate_totals
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans import late_data, periods, upserts
from farehouse.queries.inputs import Inputs
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    FAILED,
    HOURLY_MART,
    QUARANTINE,
    ROUTE_MART,
    SILVER_TRIPS,
    SILVER_ZONES,
    SUCCESS,
    UPDATED_AT,
    ZONE_MART,
)

_WINTER_MONTHS = (Period.month(2025, 12), Period.month(2026, 1), Period.month(2026, 2))


def append_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each late file to Bronze atomically and return the appended rows."""
    sources = Inputs(spark, data_dir)
    return late_data.append_late_files(
        sources.trips_warehouse(), sources.table("late_trips")
    )


def merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of late trips into Bronze and return merge metrics by pickup date."""
    sources = Inputs(spark, data_dir)
    return (
        late_data.merge_late_trips(
            sources.trips_warehouse(), sources.table("late_trips")
        )
        .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.expr("sum(new_copies) AS offered_rows"),
            F.expr("sum(if(old_copies > 0, new_copies, 0)) AS already_present"),
            F.expr("count_if(old_copies = 0) AS inserted_rows"),
            F.expr("sum(if(old_copies = 0, new_copies - 1, 0)) AS repeated_rows"),
            money_sum("if(old_copies = 0, total_amount, NULL)").alias(
                "inserted_amount"
            ),
        )
    )


def reload_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite daily Bronze partitions with their reissued extracts and return totals for every partition."""
    sources = Inputs(spark, data_dir)
    warehouse = sources.trips_warehouse()
    reloaded_dates = late_data.reload_days(warehouse, sources.extracts())
    return (
        warehouse.read(BRONZE_TRIPS, with_partition=True)
        .groupBy("load_date")
        .agg(
            F.coalesce(F.col("load_date").isin(reloaded_dates), F.lit(False)).alias(
                "reloaded"
            ),
            F.count("*").alias("total_rows"),
            money_sum("total_amount").alias("total_amount"),
            F.expr("coalesce(sum(passenger_count), 0) AS total_passengers"),
        )
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reissued day against Bronze, reporting unchanged, removed and added rows."""
    sources = Inputs(spark, data_dir)
    return reissues.diff_extracts(sources.bronze_trips(), sources.extracts())


def upsert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid lookup releases into the Silver zones and return each zone with the release that last wrote it."""
    sources = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(SILVER_ZONES.unconstrained(), sources.zones())
    upserted_zones = upserts.apply_zone_releases(warehouse, sources.zone_releases())
    zones = warehouse.read(SILVER_ZONES).drop(UPDATED_AT)
    return zones.join(
        upserted_zones.select("location_id", "release_date"), "location_id", "left"
    )


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts' daily summaries into the daily mart and return each day with its merge action."""
    sources = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(DAILY_MART, marts.daily_summary(sources.clean_trips()))
    updates = marts.daily_summary(reissues.clean_extract_trips(sources.extracts()))
    return upserts.merge_into(warehouse, DAILY_MART, updates).drop(UPDATED_AT)


def upsert_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone mart measures recomputed with reissued days and new zones, preserving existing zone names."""
    sources = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bronze = sources.bronze_trips()
    zones = sources.zones()
    warehouse.replace(ZONE_MART, marts.zone_summary(clean_trips(bronze), zones))

    trips = clean_trips(reissues.apply_extracts(bronze, sources.extracts()))
    updates = marts.zone_summary(trips, _released_zones(sources))
    return upserts.merge_into(
        warehouse, ZONE_MART, updates, upserts.ZONE_MEASURES
    ).drop(UPDATED_AT)


def enforce_mart_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to write the zone and route marts with late trips and new zones, before and after updating the zone lookup.

    Returns one row per attempt and mart: input row count, rows with an orphan zone key, status and final row count.
    """
    sources = Inputs(spark, data_dir)
    warehouse = sources.gold_warehouse()
    uploads = sources.typed_uploads()
    late = late_files.exclude_files(
        uploads, materialize(late_files.find_unloadable_files(uploads))
    ).drop("file_id")
    trips = to_silver_columns(
        warehouse.read(BRONZE_TRIPS)
        .unionByName(late)
        .filter(rules.is_clean(DEFAULT_PERIOD))
    )
    routes = materialize(aggregate_totals(trips, *ROUTE_KEYS))
    updates = {
        ZONE_MART: marts.zone_summary(routes, _released_zones(sources)),
        ROUTE_MART: marts.route_summary(routes),
    }
    updates = {mart: materialize(df) for mart, df in updates.items()}

    def try_replace_marts(attempt_number: int) -> DataFrame:
        zones = warehouse.read(SILVER_ZONES)
        status = FAILED
        with suppress(ConstraintError):
            upserts.replace_marts(warehouse, updates)
            status = SUCCESS
        stats = union_all(
            count_orphan_zone_rows(mart, df, zones) for mart, df in updates.items()
        )
        return stats.join(
            table_row_counts({mart.name: warehouse.read(mart) for mart in updates}),
            "table_name",
        ).select(
            F.lit(attempt_number).alias("attempt"),
            "table_name",
            F.col("rows_checked").alias("offered_rows"),
            "violating_rows",
            F.lit(status).alias("status"),
            F.col("total_rows").alias("rows_after"),
        )

    first_attempt = try_replace_marts(1)
    upserts.apply_zone_releases(warehouse, sources.zone_releases())
    return first_attempt.unionByName(try_replace_marts(2))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply accepted late files to Silver and all five marts, and return the route mart with added trip counts."""
    sources = Inputs(spark, data_dir)
    warehouse = sources.gold_warehouse()
    added = late_data.refresh_with_late_files(
        warehouse, sources.table("late_trips"), sources.table("late_files")
    )
    added = marts.route_summary(added, min_trips=1).selectExpr(
        *ROUTE_MART.key, "trip_count AS added_trips"
    )
    routes = warehouse.read(ROUTE_MART).select(*ROUTE_MART.data_columns)
    return routes.join(added, list(ROUTE_MART.key), "left").fillna(0, ["added_trips"])


def backfill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill December 2025 to February 2026, including reissued days, and return each month's hourly mart."""
    sources = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bronze = reissues.apply_extracts(sources.bronze_trips(), sources.extracts())
    periods.backfill(warehouse, _WINTER_MONTHS, trips=bronze, zones=sources.zones())
    return warehouse.read(periods.HISTORY_TABLES[HOURLY_MART]).drop(UPDATED_AT)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantine for a wider period, December through February, and return trips promoted to Silver."""
    bronze = Inputs(spark, data_dir).bronze_trips()
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(SILVER_TRIPS.unconstrained(), clean_trips(bronze)),
            lambda: txn.replace(QUARANTINE, build_quarantine_rows(bronze)),
        )
    return periods.replay_quarantine(
        warehouse, Period(_WINTER_MONTHS[0].first, _WINTER_MONTHS[-1].last)
    ).select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocation_id",
        "dolocation_id",
        "passenger_count",
        "trip_distance",
        "payment_type_label",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "pickup_date",
        "trip_duration_minutes",
    )


def _released_zones(sources: Inputs) -> DataFrame:
    """Return the zone lookup with all valid releases upserted."""
    updates = zone_releases.latest_versions(
        zone_releases.filter_valid_releases(sources.zone_releases())
    )
    return upsert_by_key(sources.zones(), updates, SILVER_ZONES.key)

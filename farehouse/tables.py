"""Warehouse table definitions: schemas, keys, constraints and partitioning.

IDs, counts and totals are 64-bit or `decimal(20,2)` so that they scale to trillions of trips.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from farehouse.constraints import (
    Constraint,
    in_range,
    max_length,
    non_negative,
    not_null,
    one_of,
    positive,
)
from farehouse.functions.money import AMOUNT_TYPE, PERCENT_TYPE, TOTAL_TYPE

UPDATED_AT = "updated_at"


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    Attributes:
        name: Qualified name in the form `layer.table`.
        columns: Ordered mapping of column names to SQL types. A missing `updated_at` is populated on write.
        key: Primary key columns, also used as the merge key for upserts.
        constraints: Validated on every write; any violation prevents the whole transaction from being committed.
        zone_keys: Foreign key columns that must reference a `location_id` in the Silver zones table.
        generated_id: Surrogate key column. Rows without a value are assigned a unique ID on write.
        partition_by: Partition column. If it is not in `columns`, it is hidden from readers and its type is
            `partition_type`.
        partition_default: SQL expression used for the partition column when a writer omits it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    constraints: tuple[Constraint, ...] = ()
    zone_keys: tuple[str, ...] = ()
    generated_id: str | None = None
    partition_by: str | None = None
    partition_type: str = "date"
    partition_default: str | None = None

    @property
    def hidden_columns(self) -> dict[str, str]:
        is_hidden = self.partition_by and self.partition_by not in self.columns
        return {self.partition_by: self.partition_type} if is_hidden else {}

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.hidden_columns}

    @property
    def data_columns(self) -> list[str]:
        """Column names excluding the surrogate key and `updated_at`, which vary between builds."""
        return [
            name for name in self.columns if name not in (self.generated_id, UPDATED_AT)
        ]

    def unconstrained(self) -> Table:
        """Return this table without constraints or foreign keys, for writers that skip validation."""
        return replace(self, constraints=(), zone_keys=())


_UPDATED_AT_SCHEMA = {UPDATED_AT: "timestamp_ntz"}
_ZONE_COLUMNS = {
    "location_id": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

ZONE_TEXT_COLUMNS = ("borough", "zone", "service_zone")
BRONZE_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Monetary trip columns, in source file order. Silver drops the last one.
BRONZE_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
SILVER_AMOUNT_COLUMNS = BRONZE_AMOUNT_COLUMNS[:-1]

STARTED, SUCCESS, FAILED = STATUSES = ("STARTED", "SUCCESS", "FAILED")

BRONZE_ZONES = Table(
    "bronze.raw_taxi_zones",
    _ZONE_COLUMNS,
    key=("location_id",),
    constraints=not_null("location_id")
    + max_length(borough=255, zone=255, service_zone=255),
)

BRONZE_TRIPS = Table(
    "bronze.raw_taxi_trips",
    {
        "vendor_id": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "decimal(12,3)",
        "ratecode_id": "int",
        "store_and_fwd_flag": "string",
        "pu_location_id": "bigint",
        "do_location_id": "bigint",
        "payment_type": "int",
        **dict.fromkeys(BRONZE_AMOUNT_COLUMNS, "decimal(12,2)"),
    },
    partition_by="load_date",
    partition_default="to_date(tpep_pickup_datetime)",
)

LOAD_AUDIT = Table(
    "audit.load_audit",
    {
        "audit_id": "bigint",
        "run_id": "string",
        "stage": "string",
        "object_name": "string",
        "rows_affected": "bigint",
        "status": "string",
        "message": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
    },
    key=("audit_id",),
    constraints=not_null("run_id", "stage", "object_name", "status", "started_at")
    + max_length(stage=50, object_name=200)
    + non_negative("rows_affected")
    + one_of(status=STATUSES),
    generated_id="audit_id",
)

SILVER_ZONES = Table(
    "silver.taxi_zones",
    {**_ZONE_COLUMNS, **_UPDATED_AT_SCHEMA},
    key=("location_id",),
    constraints=not_null("location_id", "borough", "zone")
    + max_length(borough=50, zone=100, service_zone=50),
)

SILVER_TRIPS = Table(
    "silver.taxi_trips_cleaned",
    {
        "trip_id": "bigint",
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": AMOUNT_TYPE,
        "ratecode_id": "int",
        "store_and_fwd_flag": "string",
        "pulocation_id": "bigint",
        "dolocation_id": "bigint",
        "payment_type": "int",
        "payment_type_label": "string",
        **dict.fromkeys(SILVER_AMOUNT_COLUMNS, AMOUNT_TYPE),
        "pickup_date": "date",
        "pickup_hour": "int",
        "pickup_day_name": "string",
        "is_weekend": "boolean",
        "time_period": "string",
        "trip_duration_minutes": AMOUNT_TYPE,
        **_UPDATED_AT_SCHEMA,
    },
    key=("trip_id",),
    constraints=not_null(
        "pickup_datetime",
        "dropoff_datetime",
        "pulocation_id",
        "dolocation_id",
        "fare_amount",
        "total_amount",
    )
    + positive("passenger_count")
    + non_negative("trip_distance", "fare_amount", "total_amount")
    + in_range(pickup_hour=(0, 23))
    + max_length(store_and_fwd_flag=1),
    zone_keys=("pulocation_id", "dolocation_id"),
    generated_id="trip_id",
    partition_by="pickup_date",
)

QUARANTINE = Table(
    "silver.data_quality_issues",
    {
        "issue_id": "bigint",
        "issue_type": "string",
        "severity": "string",
        "description": "string",
        "raw_data": "string",
        **_UPDATED_AT_SCHEMA,
    },
    key=("issue_id",),
    constraints=not_null("issue_type"),
    generated_id="issue_id",
)

DAILY_MART = Table(
    "gold.daily_trip_summary",
    {
        "summary_date": "date",
        "total_trips": "bigint",
        "total_revenue": TOTAL_TYPE,
        "avg_fare": AMOUNT_TYPE,
        "avg_trip_distance": AMOUNT_TYPE,
        "avg_duration_min": AMOUNT_TYPE,
        "unique_pickup_zones": "bigint",
        "unique_dropoff_zones": "bigint",
        **_UPDATED_AT_SCHEMA,
    },
    key=("summary_date",),
    constraints=not_null("summary_date", "total_trips", "total_revenue"),
)

HOURLY_MART = Table(
    "gold.hourly_demand_summary",
    {
        "hour_slot": "int",
        "avg_trips": AMOUNT_TYPE,
        "max_trips": "bigint",
        "total_revenue": TOTAL_TYPE,
        **_UPDATED_AT_SCHEMA,
    },
    key=("hour_slot",),
    constraints=not_null("hour_slot"),
)

ZONE_MART = Table(
    "gold.zone_performance_summary",
    {
        "location_id": "bigint",
        "borough": "string",
        "zone": "string",
        "total_pickups": "bigint",
        "total_dropoffs": "bigint",
        "total_revenue": TOTAL_TYPE,
        "avg_fare": AMOUNT_TYPE,
        "avg_tip": AMOUNT_TYPE,
        **_UPDATED_AT_SCHEMA,
    },
    key=("location_id",),
    constraints=not_null("location_id"),
    zone_keys=("location_id",),
)

PAYMENT_MART = Table(
    "gold.payment_behavior_summary",
    {
        "payment_type_label": "string",
        "total_trips": "bigint",
        "total_revenue": TOTAL_TYPE,
        "avg_tip": AMOUNT_TYPE,
        "percentage_of_total": PERCENT_TYPE,
        **_UPDATED_AT_SCHEMA,
    },
    key=("payment_type_label",),
    constraints=not_null("payment_type_label"),
)

ROUTE_MART = Table(
    "gold.route_performance_summary",
    {
        "route_id": "bigint",
        "pickup_zone_id": "bigint",
        "dropoff_zone_id": "bigint",
        "trip_count": "bigint",
        "avg_fare": AMOUNT_TYPE,
        "avg_duration": AMOUNT_TYPE,
        **_UPDATED_AT_SCHEMA,
    },
    key=("pickup_zone_id", "dropoff_zone_id"),
    zone_keys=("pickup_zone_id", "dropoff_zone_id"),
    generated_id="route_id",
)

BRONZE_TABLES = (BRONZE_ZONES, BRONZE_TRIPS)
SILVER_TABLES = (SILVER_ZONES, SILVER_TRIPS, QUARANTINE)
MARTS = (DAILY_MART, HOURLY_MART, ZONE_MART, PAYMENT_MART, ROUTE_MART)
CORE_TABLES = (*BRONZE_TABLES, LOAD_AUDIT, *SILVER_TABLES, *MARTS)

# The widest decimal that Spark and Parquet store in 64 bits. With ANSI mode off, a sum that overflows becomes null
# and fails the not-null constraint.
_SUBTOTAL = "decimal(18,2)"

# The marts store rounded averages, which are not additive. These two tables store the exact underlying sums so that
# the marts can be updated incrementally without rescanning Silver. Each refresh can add one row per key.
ROUTE_TOTALS = Table(
    "gold.route_day_totals",
    {
        "pickup_date": "date",
        "pulocation_id": "bigint",
        "dolocation_id": "bigint",
        "trips": "bigint",
        "revenue": _SUBTOTAL,
        "fares": _SUBTOTAL,
        "miles": _SUBTOTAL,
        "minutes": _SUBTOTAL,
        "tips": _SUBTOTAL,
        "tip_count": "bigint",
    },
    constraints=not_null("revenue", "fares", "miles", "minutes", "tips"),
)

HOUR_TOTALS = Table(
    "gold.hour_payment_totals",
    {
        "pickup_date": "date",
        "pickup_hour": "int",
        "payment_type_label": "string",
        "trips": "bigint",
        "revenue": _SUBTOTAL,
        "tips": _SUBTOTAL,
        "tip_count": "bigint",
    },
    constraints=not_null("revenue", "tips"),
)

TOTALS_TABLES = (ROUTE_TOTALS, HOUR_TOTALS)

# Totals for trips streamed into the daily mart, but not into Silver, since the last Gold build.
STREAMED_TOTALS = replace(ROUTE_TOTALS, name="stream.route_day_totals")

# Source row count and post-load Bronze row count for each successful load.
LOAD_COUNTS = Table(
    "audit.load_counts",
    {"audit_id": "bigint", "source_rows": "bigint", "loaded_rows": "bigint"},
    key=("audit_id",),
)

# Late-arriving files applied to Silver since its last rebuild, tracked so that no file is applied twice.
SILVER_FILES = Table(
    "silver.applied_files",
    {"file_id": "bigint", **_UPDATED_AT_SCHEMA},
    key=("file_id",),
)

"""Source table readers, plus the common DataFrames and warehouses that queries use as inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.audit import aggregate_attempts
from farehouse.operators.bronze import cluster_by_day, conform_trips
from farehouse.operators.late_files import conform_uploads
from farehouse.operators.silver import clean_trips
from farehouse.operators.staging import normalize_zone_cells
from farehouse.plans import layers
from farehouse.session import limit_codegen_method_size, enable_concurrent_writers
from farehouse.sources.files import save, scan_parquet
from farehouse.sources.scratch import scratch_folder
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import BRONZE_TRIPS


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one Parquet dataset per source table. The README describes the eight tables."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_codegen_method_size(self.spark)
        enable_concurrent_writers(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, self.path(name))

    def bronze_trips(self) -> DataFrame:
        return conform_trips(self.table("raw_trips"))

    def clean_trips(self) -> DataFrame:
        return clean_trips(self.bronze_trips())

    def extracts(self) -> DataFrame:
        return conform_trips(self.table("daily_trips"), keep=["run_date"])

    def typed_uploads(self) -> DataFrame:
        return conform_uploads(self.table("late_trips"))

    def attempts(self, messages: bool = False) -> DataFrame:
        return aggregate_attempts(self.table("audit_events"), messages)

    def zones(self) -> DataFrame:
        return normalize_zone_cells(self.table("raw_zones"))

    def zone_releases(self) -> DataFrame:
        return normalize_zone_cells(self.table("zone_updates"))

    def zones_as_csv(self) -> str:
        """Write the raw zone lookup as CSV for staging to read, and return its path."""
        path = f"{scratch_folder(self.spark)}/raw_zones.csv"
        save(self.table("raw_zones"), path)
        return path

    def trips_warehouse(self) -> Warehouse:
        """Create a temporary warehouse containing only the Bronze trips table."""
        warehouse = Warehouse.temporary(self.spark)
        with warehouse.transaction() as txn:
            txn.replace(
                BRONZE_TRIPS, conform_trips(cluster_by_day(self.table("raw_trips")))
            )
        return warehouse

    def bronze_warehouse(self) -> Warehouse:
        """Create a temporary warehouse with the raw trips and zones loaded into Bronze."""
        warehouse = Warehouse.temporary(self.spark)
        layers.load_bronze(warehouse, trips=self.table("raw_trips"), zones=self.zones())
        return warehouse

    def silver_warehouse(self) -> Warehouse:
        """Create a temporary warehouse with the Bronze and Silver layers."""
        warehouse = self.bronze_warehouse()
        layers.build_silver(warehouse)
        return warehouse

    def gold_warehouse(self) -> Warehouse:
        """Create a temporary warehouse with the Bronze, Silver and Gold layers."""
        warehouse = self.bronze_warehouse()
        layers.build_silver_and_gold(warehouse)
        return warehouse

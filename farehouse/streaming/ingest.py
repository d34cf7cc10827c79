"""Streaming trip ingestion jobs. The queries are stateless and rely only on their target tables.

Each job takes a stream of raw rows and an `every` trigger interval (see `runner.start`).
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators import rules
from farehouse.operators.bronze import conform_trips
from farehouse.operators.conform import LOADABLE, try_conform
from farehouse.operators.merge import prune_to_matching_files, match_offered_rows
from farehouse.operators.silver import build_quarantine_rows
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.session import run_concurrently
from farehouse.sources.batches import rebalance_by_partition, list_partition_values
from farehouse.sources.feeds import UPLOAD_FILE_SCHEMA
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.streaming import runner
from farehouse.tables import BRONZE_TIMESTAMP_COLUMNS, BRONZE_TRIPS, QUARANTINE, Table

DISTINCT_TRIPS = replace(
    BRONZE_TRIPS, name="stream.distinct_trips", partition_by="pickup_date"
)

_TYPED_UPLOAD_SCHEMA = {"file_id": "bigint", **BRONZE_TRIPS.columns}
CLEAN_UPLOADS = Table("stream.clean_trips", _TYPED_UPLOAD_SCHEMA)
DROPPED_UPLOADS = Table("stream.dropped_trips", _TYPED_UPLOAD_SCHEMA)
REJECTED_UPLOADS = replace(QUARANTINE, name="stream.quarantine")
UNLOADABLE_UPLOADS = Table("stream.unloadable_trips", UPLOAD_FILE_SCHEMA)
ROUTING_TABLES = (CLEAN_UPLOADS, REJECTED_UPLOADS, DROPPED_UPLOADS, UNLOADABLE_UPLOADS)


def ingest_bronze(
    warehouse: Warehouse, raw_trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming trips to Bronze and record each micro-batch in the audit table as a `bronze_load`."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> int:
        return txn.append(
            BRONZE_TRIPS, rebalance_by_partition(BRONZE_TRIPS, batch_df)
        ).row_count

    warehouse.create(BRONZE_TRIPS)
    trips_df = conform_trips(raw_trips)
    return runner.start(
        warehouse,
        "bronze_ingest",
        trips_df,
        append_batch,
        every=every,
        audit_as="bronze_load",
    )


def deduplicate_trips(
    warehouse: Warehouse, raw_trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming trips into the target table, regardless of how late duplicates arrive.

    Without a watermark, `dropDuplicates` would keep every trip in the state store indefinitely. Instead, each
    micro-batch is compared against the target table. Duplicates share a pickup date, so only the affected date
    partitions are read. For a small batch, only the two timestamp columns are scanned at first, and full rows are
    read only from files where both timestamps match.
    """

    def append_new_trips(txn: Transaction, batch_df: DataFrame) -> None:
        trips_df = conform_trips(batch_df)
        existing_df = txn.read_partitions(
            DISTINCT_TRIPS, list_partition_values(DISTINCT_TRIPS, trips_df)
        )
        candidates_df = prune_to_matching_files(
            existing_df, trips_df, probe=BRONZE_TIMESTAMP_COLUMNS
        )
        new_df = match_offered_rows(
            candidates_df, trips_df, probe=BRONZE_TIMESTAMP_COLUMNS
        ).filter("old_copies = 0")
        txn.append(DISTINCT_TRIPS, rebalance_by_partition(DISTINCT_TRIPS, new_df))

    warehouse.create(DISTINCT_TRIPS)
    return runner.start(
        warehouse, "deduplicate", raw_trips, append_new_trips, every=every
    )


def route_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Route each uploaded row to exactly one of four tables: clean, rejected, dropped or unloadable.

    Unloadable rows are stored with their raw values and do not fail the stream.
    """

    def route_batch(txn: Transaction, batch_df: DataFrame) -> None:
        typed_df = try_conform(
            batch_df.withColumn("raw", F.struct("*")),
            BRONZE_TRIPS.columns,
            keep=["file_id", "raw"],
        )
        loadable_df = typed_df.filter(LOADABLE)
        dfs_by_table = {
            CLEAN_UPLOADS: loadable_df.filter(rules.is_clean(period)),
            REJECTED_UPLOADS: build_quarantine_rows(loadable_df, period),
            DROPPED_UPLOADS: loadable_df.filter(rules.is_dropped(period)),
            UNLOADABLE_UPLOADS: typed_df.filter(f"NOT {LOADABLE}").select("raw.*"),
        }
        run_concurrently(
            txn.spark,
            *(partial(txn.append, table, df) for table, df in dfs_by_table.items()),
        )

    warehouse.create(*ROUTING_TABLES)
    return runner.start(warehouse, "trip_routing", uploads, route_batch, every=every)

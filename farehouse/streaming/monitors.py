"""Streaming jobs that maintain summaries and alerts.

Trips can arrive days late and must still be counted, so these jobs use no watermark. State size stays manageable
because the state store holds one row per window rather than one per trip. Each job takes a stream of raw rows and an
`every` trigger interval (see `runner.start`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.money import TOTAL_TYPE, money_sum
from farehouse.operators import rules
from farehouse.operators.audit import (
    PAIR_COLUMNS,
    pairs_to_attempts,
    events_to_partial_pairs,
    merge_pairs,
)
from farehouse.operators.bronze import conform_trips
from farehouse.operators.joins import with_borough
from farehouse.operators.marts import daily_summary, filter_affected_rows
from farehouse.operators.silver import clean_trips
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans.late_data import add_to_totals
from farehouse.plans.upserts import upsert
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.streaming import runner
from farehouse.tables import DAILY_MART, ROUTE_TOTALS, STREAMED_TOTALS, Table

ZONE_DEMAND_WINDOWS = Table(
    "stream.zone_demand_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "pulocation_id": "bigint",
        "borough": "string",
        "total_trips": "bigint",
        "total_revenue": TOTAL_TYPE,
    },
    key=("window_start", "pulocation_id"),
    partition_by="window_date",
    partition_default="to_date(window_start)",
)

VENDOR_QUALITY_WINDOWS = Table(
    "stream.vendor_quality_windows",
    {
        "window_start": "timestamp_ntz",
        "vendor_id": "bigint",
        "total_trips": "bigint",
        "rejected_trips": "bigint",
        "high_severity_trips": "bigint",
        "alert": "boolean",
    },
    key=("window_start", "vendor_id"),
)

# Attempt start/end pairs. Micro-batches append small files to RECENT_ATTEMPTS, later compacted into STAGE_ATTEMPTS.
STAGE_ATTEMPTS = Table("stream.stage_attempts", PAIR_COLUMNS)
RECENT_ATTEMPTS = Table("stream.recent_stage_attempts", PAIR_COLUMNS)
_MAX_RECENT_BATCHES = 64


def _start_upsert_stream(
    warehouse: Warehouse, table: Table, agg_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into a table on each micro-batch."""
    warehouse.create(table)
    job_name = table.name.split(".")[1]
    return runner.start(
        warehouse,
        job_name,
        agg_df,
        lambda txn, batch_df: upsert(txn, table, batch_df),
        every=every,
    )


def maintain_daily_summary(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily mart, correcting earlier dates when late trips arrive.

    Streaming aggregations do not support exact distinct counts. Instead, each micro-batch is added to the stream's own
    totals, and the affected dates are recomputed from those and the Gold totals, so the stream can continue from a
    batch build. Streamed trips are not written to Silver, so they are removed from the mart when a rebuild or refresh
    reconciles it with Silver.
    """

    def update_daily_mart(txn: Transaction, batch_df: DataFrame) -> None:
        increment = add_to_totals(
            txn, STREAMED_TOTALS, clean_trips(conform_trips(batch_df), period)
        )
        summary_df = daily_summary(
            txn.read(ROUTE_TOTALS).unionByName(txn.read(STREAMED_TOTALS))
        )
        upsert(
            txn,
            DAILY_MART,
            filter_affected_rows(summary_df, DAILY_MART, increment, ["pickup_date"]),
        )

    warehouse.create(DAILY_MART, ROUTE_TOTALS)
    return runner.start(
        warehouse, "daily_summary", raw_trips, update_daily_mart, every=every
    )


def track_zone_demand(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate the period's pickups and revenue per zone over one-hour windows that slide every 15 minutes."""
    windowed_df = (
        clean_trips(conform_trips(raw_trips), period)
        .groupBy(
            F.window("pickup_datetime", "60 minutes", "15 minutes"), "pulocation_id"
        )
        .agg(
            F.count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    return _start_upsert_stream(
        warehouse,
        ZONE_DEMAND_WINDOWS,
        with_borough(windowed_df, zones, "pulocation_id"),
        every,
    )


def watch_vendor_quality(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    period: Period = DEFAULT_PERIOD,
    min_rejected: int = 5,
    min_percent: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Count rejected trips per vendor in six-hour tumbling windows, and set `alert` when both thresholds are met."""
    windowed_df = (
        conform_trips(raw_trips)
        .withColumn("severity", rules.issue_severity(period))
        .groupBy(F.window("tpep_pickup_datetime", "6 hours"), "vendor_id")
        .agg(
            F.count("*").alias("total_trips"),
            F.count("severity").alias("rejected_trips"),
            F.count_if(F.col("severity") == rules.HIGH_SEVERITY).alias(
                "high_severity_trips"
            ),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            f"rejected_trips >= {min_rejected} AND 100 * rejected_trips >= {min_percent} * total_trips AS alert",
        )
    )
    return _start_upsert_stream(warehouse, VENDOR_QUALITY_WINDOWS, windowed_df, every)


def track_stage_attempts(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store the start and end events that determine each stage attempt's status, for `current_attempts` to read.

    The number of attempts is unbounded, so state is kept only in the tables. An out-of-order end event is stored there
    until its start arrives. Each micro-batch, however late, appends data only for its own attempts, so its cost does
    not grow with the history.
    """

    def append_attempts(txn: Transaction, batch_df: DataFrame) -> None:
        target_table = RECENT_ATTEMPTS
        if txn.batch_count(RECENT_ATTEMPTS) >= _MAX_RECENT_BATCHES:
            target_table = STAGE_ATTEMPTS
            batch_df = batch_df.unionByName(txn.read(RECENT_ATTEMPTS))
            txn.truncate(RECENT_ATTEMPTS)
        txn.append(target_table, merge_pairs(batch_df))

    warehouse.create(STAGE_ATTEMPTS, RECENT_ATTEMPTS)
    return runner.start(
        warehouse,
        "stage_attempts",
        events_to_partial_pairs(events),
        append_attempts,
        every=every,
    )


def current_attempts(warehouse: Warehouse) -> DataFrame:
    """Return the state of each attempt whose start `track_stage_attempts` has recorded, in the audit table schema."""
    return pairs_to_attempts(
        merge_pairs(
            warehouse.read(RECENT_ATTEMPTS).unionByName(warehouse.read(STAGE_ATTEMPTS))
        )
    )

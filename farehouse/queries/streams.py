"""Queries that replay a source table through a streaming job in several batches, restarting the job between them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.analytics.operations import attempts_needing_attention
from farehouse.functions.money import money_sum
from farehouse.operators.checks import union_all
from farehouse.operators.silver import unpack_quarantine
from farehouse.queries.inputs import Inputs
from farehouse.sources.feeds import (
    AUDIT_EVENT_FILE_SCHEMA,
    TRIP_FILE_SCHEMA,
    UPLOAD_FILE_SCHEMA,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import ingest, monitors
from farehouse.streaming.replay import replay
from farehouse.tables import BRONZE_TRIPS, DAILY_MART


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trip file exactly once and return the Bronze trips."""
    return _replay_trips(spark, data_dir, ingest.ingest_bronze).read(BRONZE_TRIPS)


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and return the remaining row count and total amount per pickup date."""
    return (
        _replay_trips(spark, data_dir, ingest.deduplicate_trips)
        .read(ingest.DISTINCT_TRIPS, with_partition=True)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("kept_rows"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart maintained by the streaming job, which matches a batch build."""
    warehouse = _replay_trips(spark, data_dir, monitors.maintain_daily_summary)
    return warehouse.read(DAILY_MART).select(*DAILY_MART.data_columns)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per zone over one-hour windows that slide every 15 minutes."""
    job = partial(monitors.track_zone_demand, zones=Inputs(spark, data_dir).zones())
    return _replay_trips(spark, data_dir, job).read(monitors.ZONE_DEMAND_WINDOWS)


def stream_vendor_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected trips per vendor and six-hour window, flagging windows that reach both five rejects and 20%."""
    return _replay_trips(spark, data_dir, monitors.watch_vendor_quality).read(
        monitors.VENDOR_QUALITY_WINDOWS
    )


def stream_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed late trips to four sinks and return row counts and amounts by sink, issue type and severity."""
    warehouse = Warehouse.temporary(spark)
    replay(
        Inputs(spark, data_dir).table("late_trips"),
        UPLOAD_FILE_SCHEMA,
        partial(ingest.route_uploads, warehouse),
    )

    null_issue_exprs = ("string(NULL) AS issue_type", "string(NULL) AS severity")
    rejected = unpack_quarantine(
        warehouse.read(ingest.REJECTED_UPLOADS), ["total_amount"]
    )
    destinations = {
        "clean": warehouse.read(ingest.CLEAN_UPLOADS).selectExpr(
            *null_issue_exprs, "total_amount"
        ),
        "quarantine": rejected.select("issue_type", "severity", "total_amount"),
        "dropped": warehouse.read(ingest.DROPPED_UPLOADS).selectExpr(
            *null_issue_exprs, "total_amount"
        ),
        "unloadable": warehouse.read(ingest.UNLOADABLE_UPLOADS).selectExpr(
            *null_issue_exprs, "NULL AS total_amount"
        ),
    }
    total_amount = F.when(
        F.col("destination") != "unloadable", money_sum("total_amount")
    )
    return (
        union_all(
            df.withColumn("destination", F.lit(name))
            for name, df in destinations.items()
        )
        .groupBy("destination", "issue_type", "severity")
        .agg(F.count("*").alias("total_rows"), total_amount.alias("total_amount"))
    )


def stream_stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair all streamed audit events into stage attempts and return the failed, hung or slow ones."""
    warehouse = Warehouse.temporary(spark)
    events = Inputs(spark, data_dir).table("audit_events")
    replay(
        events,
        AUDIT_EVENT_FILE_SCHEMA,
        partial(monitors.track_stage_attempts, warehouse),
    )
    return attempts_needing_attention(monitors.current_attempts(warehouse))


def _replay_trips(spark: SparkSession, data_dir: str, job: Callable) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    replay(
        Inputs(spark, data_dir).table("raw_trips"),
        TRIP_FILE_SCHEMA,
        partial(job, warehouse),
    )
    return warehouse

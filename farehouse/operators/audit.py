"""Aggregate the stage event log into one row per attempt.

An attempt is determined by its first start event and last end event, ordered by `event_id`. These are stored as a
*pair*: `audit_id` plus `opening` and `closing`, either of which may be null. Merging pairs is order-independent and
supports map-side aggregation, so duplicates, late events and skewed attempts need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.tables import FAILED, STARTED, STATUSES, SUCCESS

# Audited stages in execution order, mapped to the table recorded in their audit rows.
STAGES = {
    "bronze_load": "bronze.raw_taxi_trips",
    "bronze_validation": "bronze.raw_taxi_trips",
    "silver_transform": "silver.taxi_trips_cleaned",
    "silver_validation": "silver.taxi_trips_cleaned",
    "gold_build": "gold.daily_trip_summary",
    "gold_validation": "gold.daily_trip_summary",
}

DEFAULT_MESSAGE = "Stage execution completed successfully"
MAX_ERROR_LENGTH = 1000

PAIR_COLUMNS = {
    "audit_id": "bigint",
    "opening": "struct<event_id:bigint,run_id:string,stage:string,object_name:string,logged_at:timestamp_ntz>",
    "closing": "struct<event_id:bigint,status:string,rows_affected:bigint,message:string,logged_at:timestamp_ntz>",
}


def stage_order() -> Column:
    """Return the 1-based position of `stage` in execution order."""
    return (
        F.array_position(F.lit(list(STAGES)), F.col("stage"))
        .cast("int")
        .alias("stage_no")
    )


def events_to_partial_pairs(events: DataFrame) -> DataFrame:
    """Convert each event to a pair with one side set, dropping events with an unknown status or negative row count."""
    rows_affected = f"if(status = '{SUCCESS}', coalesce(rows_affected, 0), 0)"
    success_message = f"coalesce(nullif(message, ''), '{DEFAULT_MESSAGE}')"
    message = (
        f"if(status = '{FAILED}', left(message, {MAX_ERROR_LENGTH}), {success_message})"
    )
    opening = "struct(event_id, run_id, stage, object_name, logged_at)"
    closing = f"struct(event_id, status, {rows_affected} AS rows_affected, {message} AS message, logged_at)"
    return (
        events.filter(F.col("status").isin(*STATUSES))
        .filter("rows_affected IS NULL OR rows_affected >= 0")
        .selectExpr(
            "audit_id",
            f"if(status = '{STARTED}', {opening}, NULL) AS opening",
            f"if(status = '{STARTED}', NULL, {closing}) AS closing",
        )
    )


def merge_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("audit_id").agg(
        F.min_by("opening", "opening.event_id").alias("opening"),
        F.max_by("closing", "closing.event_id").alias("closing"),
    )


def pairs_to_attempts(pairs: DataFrame) -> DataFrame:
    """Project merged pairs that have a start event onto the `audit.load_audit` schema."""
    return pairs.filter("opening IS NOT NULL").selectExpr(
        "audit_id",
        "opening.run_id",
        "opening.stage",
        "opening.object_name",
        "coalesce(closing.rows_affected, 0) AS rows_affected",
        f"coalesce(closing.status, '{STARTED}') AS status",
        "closing.message",
        "opening.logged_at AS started_at",
        "closing.logged_at AS finished_at",
    )


def aggregate_attempts(events: DataFrame, include_messages: bool = True) -> DataFrame:
    """Return one row per started attempt. Excluding messages avoids reading and shuffling most of the log data."""
    if include_messages:
        return pairs_to_attempts(merge_pairs(events_to_partial_pairs(events)))
    return aggregate_attempts(events.withColumn("message", F.lit("-"))).drop("message")

"""Validation of uploaded files of late-arriving trips. A file is the set of rows that share a `file_id`.

All files are validated in one job. Map-side aggregation reduces their rows to a few counts per file, so the job scales
regardless of the number of files or skew in their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.constraints import fits_decimal
from farehouse.operators import rules
from farehouse.operators.checks import any_violation_predicate
from farehouse.operators.conform import LOADABLE, try_conform
from farehouse.operators.joins import look_up_zone
from farehouse.operators.silver import clean_trips, to_silver_columns
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.tables import BRONZE_TRIPS, SILVER_TRIPS

ACCEPTED = "accepted"

# File rejection rules as (outcome, stage, condition), in the order a pipeline run would evaluate them.
_REJECTION_RULES = (
    ("unloadable", "bronze_load", "unloadable_rows > 0"),
    ("empty", "bronze_validation", "source_rows IS NULL"),
    ("null_timestamp", "bronze_validation", "untimed_rows > 0"),
    ("constraint_violation", "silver_transform", "violating_rows > 0"),
    ("no_clean_trips", "silver_validation", "clean_rows = 0"),
)


def conform_uploads(uploads: DataFrame) -> DataFrame:
    """Conform uploaded rows to the Bronze schema, keeping `file_id` and adding a `loadable` flag."""
    return try_conform(uploads, BRONZE_TRIPS.columns, keep=["file_id"])


def find_unloadable_files(conformed: DataFrame) -> DataFrame:
    """Return the files that cannot be fully loaded, with their `unloadable_rows` count."""
    return (
        conformed.filter(f"NOT {LOADABLE}")
        .groupBy("file_id")
        .agg(F.count("*").alias("unloadable_rows"))
    )


def exclude_files(conformed: DataFrame, files: DataFrame) -> DataFrame:
    return conformed.join(files, "file_id", "left_anti").drop(LOADABLE)


def get_clean_trips_for_files(
    conformed: DataFrame, files: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the clean trips from the given files, including the columns of `files`."""
    return clean_trips(conformed.join(files, "file_id"), period, keep=files.columns)


def validate_files(
    conformed: DataFrame,
    manifest: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the manifest with the result each file would have if it were run through the pipeline on its own.

    Adds `outcome`, `failed_stage` (if any), `source_rows` and, for accepted files, `clean_rows`.
    """
    decimal_types = {
        name: dtype
        for name, dtype in SILVER_TRIPS.columns.items()
        if dtype.startswith("decimal")
    }
    violates_constraint = any_violation_predicate(
        SILVER_TRIPS.constraints + fits_decimal(**decimal_types)
    )
    has_unmatched_zone = "pickup_listed IS NULL OR dropoff_listed IS NULL"

    trips = to_silver_columns(
        conformed.withColumn("clean", rules.is_clean(period)),
        keep=["file_id", LOADABLE, "clean"],
    )
    trips = look_up_zone(trips, zones, "pulocation_id", pickup_listed="true")
    trips = look_up_zone(trips, zones, "dolocation_id", dropoff_listed="true")
    counts = trips.groupBy("file_id").agg(
        F.expr("count(1) AS source_rows"),
        F.expr(f"count_if(NOT {LOADABLE}) AS unloadable_rows"),
        F.expr(
            "count_if(pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS untimed_rows"
        ),
        F.expr(
            f"count_if(clean AND ({has_unmatched_zone} OR {violates_constraint})) AS violating_rows"
        ),
        F.expr("count_if(clean) AS clean_rows"),
    )

    outcome_cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, _, condition in _REJECTION_RULES
    )
    stage_cases = " ".join(
        f"WHEN {condition} THEN '{stage}'" for _, stage, condition in _REJECTION_RULES
    )
    return (
        manifest.join(counts, "file_id", "left")
        .selectExpr(
            "*",
            f"CASE {outcome_cases} ELSE '{ACCEPTED}' END AS outcome",
            f"CASE {stage_cases} END AS failed_stage",
        )
        .selectExpr(
            *manifest.columns,
            "outcome",
            "failed_stage",
            "coalesce(source_rows, 0) AS source_rows",
            "if(failed_stage IS NULL, clean_rows, NULL) AS clean_rows",
        )
    )


def get_accepted_files(
    conformed: DataFrame,
    manifest: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return the manifest rows for the files that pass validation."""
    return (
        validate_files(conformed, manifest, zones, period)
        .filter("failed_stage IS NULL")
        .select(*manifest.columns)
    )


def reconcile_files(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each file's actual and declared row counts, including files missing from the manifest."""
    actual_counts = uploads.groupBy("file_id").agg(F.count("*").alias("actual_rows"))
    return (
        manifest.selectExpr("file_id", "declared_rows", "true AS registered")
        .join(actual_counts, "file_id", "full")
        .fillna(0, ["actual_rows"])
        .selectExpr(
            "file_id",
            "declared_rows",
            "actual_rows",
            "actual_rows - declared_rows AS difference",
            """CASE WHEN registered IS NULL THEN 'unregistered'
                    WHEN declared_rows IS NULL THEN 'undeclared'
                    WHEN actual_rows < declared_rows THEN 'short'
                    WHEN actual_rows > declared_rows THEN 'excess'
                    ELSE 'match' END AS status""",
        )
    )

"""Updated releases of the zone lookup. Each row has `release_date`, `location_id` and the three text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.checks import any_violation_predicate
from farehouse.tables import SILVER_ZONES, ZONE_TEXT_COLUMNS


def check_releases(releases: DataFrame) -> DataFrame:
    """Validate each release against the zone table's constraints: null keys, duplicate keys and maximum lengths."""
    exceeds_max_length = any_violation_predicate(
        [rule for rule in SILVER_ZONES.constraints if rule.rule == "max_length"]
    )
    return (
        releases.groupBy("release_date", "location_id")
        .agg(
            F.expr("count(1) AS copies"),
            F.expr(f"count_if({exceeds_max_length}) AS overlong"),
        )
        .groupBy("release_date")
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr("sum(if(location_id IS NULL, copies, 0)) AS null_keys"),
            F.expr("count_if(location_id IS NOT NULL AND copies > 1) AS repeated_keys"),
            F.expr("sum(overlong) AS overlong_rows"),
        )
        .selectExpr("*", "null_keys + repeated_keys + overlong_rows = 0 AS passed")
    )


def filter_valid_releases(
    releases: DataFrame, check_results: DataFrame | None = None
) -> DataFrame:
    """Return the rows of the releases that pass `check_releases`. Each release is accepted or rejected as a whole."""
    check_results = check_releases(releases) if check_results is None else check_results
    return releases.join(check_results.filter("passed"), "release_date", "left_semi")


def latest_versions(releases: DataFrame) -> DataFrame:
    """Return the latest record for each zone, equivalent to applying the releases in chronological order."""
    latest_record = F.max_by(
        F.struct(*ZONE_TEXT_COLUMNS, "release_date"), "release_date"
    )
    return (
        releases.groupBy("location_id")
        .agg(latest_record.alias("newest"))
        .select("location_id", "newest.*")
    )


def build_zone_history(zones: DataFrame, releases: DataFrame) -> DataFrame:
    """Build the SCD Type 2 zone history: one row per version over [`valid_from`, `valid_to`). Null is unbounded."""
    initial = zones.selectExpr(
        "location_id", "CAST(NULL AS date) AS valid_from", *ZONE_TEXT_COLUMNS
    )
    updates = filter_valid_releases(releases).selectExpr(
        "location_id", "release_date AS valid_from", *ZONE_TEXT_COLUMNS
    )
    version_window = Window.partitionBy("location_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return initial.unionByName(updates).withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )

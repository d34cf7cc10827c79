"""The five Gold marts.

Each accepts clean trips, or `aggregate_totals` output that still has the mart's grouping columns. `by` adds grouping
columns, such as a period, to build the mart for each of their values in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.money import exact_ratio, money_sum, percentage
from farehouse.operators.joins import join_either_key
from farehouse.operators.totals import MEASURES, ROUTE_KEYS, aggregate_totals
from farehouse.tables import (
    DAILY_MART,
    HOURLY_MART,
    PAYMENT_MART,
    ROUTE_MART,
    ZONE_MART,
    Table,
)

MIN_ROUTE_TRIPS = 10


def percent_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each row's percentage of its group total. Intended for aggregated data with few rows per group."""
    return percentage(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def daily_summary(source: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trip count, revenue, averages and exact distinct zone counts per pickup date."""
    route_totals = (
        source
        if "trips" in source.columns
        else aggregate_totals(source, *by, "pickup_date", *ROUTE_KEYS)
    )
    return route_totals.groupBy(*by, F.col("pickup_date").alias("summary_date")).agg(
        F.sum("trips").alias("total_trips"),
        money_sum("revenue").alias("total_revenue"),
        exact_ratio(money_sum("fares"), "sum(trips)").alias("avg_fare"),
        exact_ratio(money_sum("miles"), "sum(trips)").alias("avg_trip_distance"),
        exact_ratio(money_sum("minutes"), "sum(trips)").alias("avg_duration_min"),
        F.count_distinct("pulocation_id").alias("unique_pickup_zones"),
        F.count_distinct("dolocation_id").alias("unique_dropoff_zones"),
    )


def hourly_summary(source: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average and peak daily trips per hour of day. The average excludes dates with no trips in that hour."""
    return (
        aggregate_totals(source, *by, "pickup_hour", "pickup_date")
        .groupBy(*by, F.col("pickup_hour").alias("hour_slot"))
        .agg(
            exact_ratio("sum(trips)", "count(1)").alias("avg_trips"),
            F.max("trips").alias("max_trips"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def zone_summary(
    source: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize pickups and dropoffs per zone, including unused zones. Amounts are attributed to the pickup zone only.

    With `by`, `zones` must contain one row per zone for each combination of those columns.
    """

    def pickup_only(measure: str) -> str:
        return f"if(pulocation_id = location_id, {measure}, 0)"

    def pickup_avg(sum_col: str, count_col: str) -> Column:
        return exact_ratio(
            money_sum(pickup_only(sum_col)), f"sum({pickup_only(count_col)})", default=0
        )

    return (
        join_either_key(
            zones,
            aggregate_totals(source, *by, *ROUTE_KEYS),
            "location_id",
            ROUTE_KEYS,
            by,
        )
        .groupBy(*by, "location_id", "borough", "zone")
        .agg(
            F.expr(f"sum({pickup_only('trips')})").alias("total_pickups"),
            F.expr("sum(if(dolocation_id = location_id, trips, 0))").alias(
                "total_dropoffs"
            ),
            money_sum(pickup_only("revenue")).alias("total_revenue"),
            pickup_avg("fares", "trips").alias("avg_fare"),
            pickup_avg("tips", "tip_count").alias("avg_tip"),
        )
    )


def payment_summary(source: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute trip count, revenue, average tip and trip share for each of the seven payment labels that has trips."""
    return aggregate_totals(source, *by, "payment_type_label").select(
        *by,
        "payment_type_label",
        F.col("trips").alias("total_trips"),
        F.col("revenue").alias("total_revenue"),
        exact_ratio("tips", "tip_count", default=0).alias("avg_tip"),
        percent_of_total("trips", *by).alias("percentage_of_total"),
    )


def route_summary(
    source: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute trip count, average fare and average duration per directed zone pair with at least `min_trips` trips."""
    return (
        aggregate_totals(source, *by, *ROUTE_KEYS)
        .filter(F.col("trips") >= min_trips)
        .select(
            *by,
            F.col("pulocation_id").alias("pickup_zone_id"),
            F.col("dolocation_id").alias("dropoff_zone_id"),
            F.col("trips").alias("trip_count"),
            exact_ratio("fares", "trips").alias("avg_fare"),
            exact_ratio("minutes", "trips").alias("avg_duration"),
        )
    )


def build_totals_table(
    table: Table, source: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one of the two totals tables from clean trips or finer-grained totals."""
    keys = [name for name in table.columns if name not in MEASURES]
    return aggregate_totals(source, *by, *keys).select(*by, *table.columns)


def marts_from_totals(
    route_totals: DataFrame,
    hour_totals: DataFrame,
    zones: DataFrame,
    by: Sequence[str] = (),
) -> dict[Table, DataFrame]:
    """Build every mart from the two totals tables."""
    return {
        DAILY_MART: daily_summary(route_totals, by=by),
        HOURLY_MART: hourly_summary(hour_totals, by=by),
        ZONE_MART: zone_summary(route_totals, zones, by=by),
        PAYMENT_MART: payment_summary(hour_totals, by=by),
        ROUTE_MART: route_summary(route_totals, by=by),
    }


def filter_affected_rows(
    mart: DataFrame, table: Table, new_totals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the mart rows whose key appears in the `join_keys` columns of `new_totals`."""
    return mart.join(
        new_totals.select(*join_keys).toDF(*table.key).distinct(),
        list(table.key),
        "left_semi",
    )

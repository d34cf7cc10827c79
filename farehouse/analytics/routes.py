"""Reports on routes, which are ordered (pickup zone, dropoff zone) pairs. All take clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import look_up_zone
from farehouse.operators.marts import MIN_ROUTE_TRIPS, route_summary
from farehouse.operators.ordered import (
    exact_quantiles,
    quantile,
    top_k_per_group,
    cumulative_value_counts,
)
from farehouse.operators.totals import ROUTE_KEYS
from farehouse.sources.scratch import materialize


def top_routes_by_borough(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` busiest mart routes per pickup borough, with zone names and reverse-direction trip counts."""
    zone_id_cols = ("pickup_zone_id", "dropoff_zone_id")
    bidirectional_count = F.sum("trip_count").over(
        Window.partitionBy(F.least(*zone_id_cols), F.greatest(*zone_id_cols))
    )
    routes = (
        route_summary(trips, min_trips=1)
        .withColumn(
            "return_trips",
            bidirectional_count
            - F.expr("if(pickup_zone_id = dropoff_zone_id, 0, trip_count)"),
        )
        .filter(f"trip_count >= {MIN_ROUTE_TRIPS}")
    )
    routes = look_up_zone(
        routes, zones, "pickup_zone_id", "inner", borough="borough", pickup_zone="zone"
    )
    routes = look_up_zone(
        routes, zones, "dropoff_zone_id", "inner", dropoff_zone="zone"
    )
    return top_k_per_group(
        routes, ["borough"], [F.desc("trip_count"), *zone_id_cols], k, "route_rank"
    ).select(
        "borough",
        "route_rank",
        *zone_id_cols,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "avg_fare",
        "return_trips",
    )


def duration_percentiles(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Compute exact p10, p50 and p90 trip durations per route, and count trips longer than twice the median."""
    duration_col = "trip_duration_minutes"
    return (
        cumulative_value_counts(trips, ROUTE_KEYS, duration_col)
        .filter(f"group_size >= {min_trips}")
        .withColumn(
            "median", quantile(duration_col, 0.5).over(Window.partitionBy(*ROUTE_KEYS))
        )
        .groupBy(
            F.col("pulocation_id").alias("pickup_zone_id"),
            F.col("dolocation_id").alias("dropoff_zone_id"),
        )
        .agg(
            F.sum("copies").alias("trip_count"),
            quantile(duration_col, 0.1).alias("p10_minutes"),
            quantile(duration_col, 0.5).alias("median_minutes"),
            quantile(duration_col, 0.9).alias("p90_minutes"),
            F.expr(f"sum(if({duration_col} > 2 * median, copies, 0)) AS slow_trips"),
        )
    )


def fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return trips with fares more than `iqr_multiplier` interquartile ranges below Q1 or above Q3 for their route."""
    quartiles = exact_quantiles(
        trips, ROUTE_KEYS, "fare_amount", q1_fare=0.25, q3_fare=0.75
    )
    fare_bounds = quartiles.filter(f"group_size >= {min_trips}").selectExpr(
        *ROUTE_KEYS,
        "q1_fare",
        "q3_fare",
        f"q1_fare - {iqr_multiplier} * (q3_fare - q1_fare) AS lowest",
        f"q3_fare + {iqr_multiplier} * (q3_fare - q1_fare) AS highest",
    )
    return (
        trips.join(materialize(fare_bounds), list(ROUTE_KEYS))
        .filter("fare_amount < lowest OR fare_amount > highest")
        .selectExpr(
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE_KEYS,
            "fare_amount",
            "q1_fare",
            "q3_fare",
            "if(fare_amount > highest, 'high', 'low') AS direction",
        )
    )

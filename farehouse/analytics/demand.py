"""Taxi demand reports by time and location. All take clean trips and aggregate them before any join or window."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import DAY_NAMES, hour_start
from farehouse.functions.money import TOTAL_TYPE, exact_ratio, money_sum
from farehouse.operators.joins import join_either_key
from farehouse.operators.marts import percent_of_total
from farehouse.operators.ordered import top_k_per_group
from farehouse.operators.totals import ROUTE_KEYS, aggregate_totals
from farehouse.period import DEFAULT_PERIOD, Period

_MINUTES_PER_DAY = 24 * 60


def zone_daily_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips that start or end in each zone by day. A zone with no trips gets one row with a null date."""
    starts_in_zone = "pulocation_id = location_id"
    ends_in_zone = "dolocation_id = location_id"
    trip_conditions = {
        "touching_trips": f"{starts_in_zone} OR {ends_in_zone}",
        "internal_trips": f"{starts_in_zone} AND {ends_in_zone}",
        "outbound_trips": f"NOT {ends_in_zone}",
        "inbound_trips": f"NOT {starts_in_zone}",
    }
    return (
        join_either_key(
            zones,
            aggregate_totals(trips, "pickup_date", *ROUTE_KEYS),
            "location_id",
            ROUTE_KEYS,
        )
        .groupBy("location_id", "pickup_date")
        .agg(
            *(
                F.expr(f"sum(if({condition}, trips, 0)) AS {name}")
                for name, condition in trip_conditions.items()
            ),
            money_sum("revenue").alias("touching_revenue"),
        )
    )


def weekday_period_demand(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate demand, revenue and average speed by day of week and time of day."""
    weekday_counts = Counter(DAY_NAMES[day.weekday()] for day in period.days())
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {count}L" for name, count in weekday_counts.items()
    )
    group_keys = ("pickup_day_name", "time_period", "is_weekend")
    return aggregate_totals(trips, *group_keys).select(
        *group_keys,
        F.col("trips").alias("total_trips"),
        F.col("revenue").alias("total_revenue"),
        exact_ratio(
            "trips", f"CASE rtrim(pickup_day_name) {when_clauses} END", TOTAL_TYPE
        ).alias("trips_per_day"),
        exact_ratio("60 * miles", "minutes", TOTAL_TYPE).alias("avg_speed_mph"),
    )


def peak_hours(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return each pickup zone's `k` busiest hours on weekdays and on weekends, breaking ties by earliest hour."""
    group_keys = ("pulocation_id", "is_weekend")
    hourly_counts = (
        trips.groupBy(*group_keys, "pickup_hour")
        .agg(F.count("*").alias("total_trips"))
        .withColumn("percentage_of_zone", percent_of_total("total_trips", *group_keys))
    )
    top_hours = top_k_per_group(
        hourly_counts,
        group_keys,
        [F.desc("total_trips"), "pickup_hour"],
        k,
        "peak_rank",
    )
    return top_hours.select(
        *group_keys, "peak_rank", "pickup_hour", "total_trips", "percentage_of_zone"
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total that resets at midnight."""
    trip_events_expr = """inline(array(
        struct(pulocation_id AS location_id, pickup_date AS day, pickup_hour AS hour, 1 AS pickups),
        struct(dolocation_id AS location_id, to_date(dropoff_datetime) AS day, hour(dropoff_datetime) AS hour,
               0 AS pickups)))"""
    cumulative_window = Window.partitionBy("location_id", "day").orderBy("hour")
    return (
        trips.selectExpr(trip_events_expr)
        .groupBy("location_id", "day", "hour")
        .agg(F.expr("sum(pickups) AS pickups"), F.expr("sum(1 - pickups) AS dropoffs"))
        .withColumn("net_flow", F.expr("dropoffs - pickups"))
        .select(
            "location_id",
            hour_start("day", "hour").alias("hour_start"),
            "pickups",
            "dropoffs",
            "net_flow",
            F.sum("net_flow").over(cumulative_window).alias("running_net_flow"),
        )
    )


def trips_in_progress(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Count active trips and passengers at each minute boundary in the period.

    A sweep line avoids a range join: each trip emits +1 at its first minute and -1 after its last, and a running sum
    of these deltas gives the active count. Trips are split at midnight so the window can be partitioned by day.
    """
    period_start = f"TIMESTAMP_NTZ '{period.first} 00:00:00'"
    day_minutes = _MINUTES_PER_DAY
    total_minutes = _MINUTES_PER_DAY * len(period.days())

    def ceil_minute_offset(timestamp_col: str) -> str:
        return f"({timestamp_col} - {period_start} + INTERVAL '59.999999' SECOND) div INTERVAL '1' MINUTE"

    deltas = (
        trips.selectExpr(
            f"greatest({ceil_minute_offset('pickup_datetime')}, 0) AS enters",
            f"least({ceil_minute_offset('dropoff_datetime')}, {total_minutes}) AS leaves",
            "passenger_count",
        )
        .selectExpr(
            "*",
            f"explode(if(enters < leaves, sequence(enters div {day_minutes}, (leaves - 1) div {day_minutes}), NULL)) day",
        )
        .selectExpr(
            "day",
            f"""inline(array(
                struct(greatest(enters - day * {day_minutes}, 0) AS minute, 1 AS cabs, passenger_count AS passengers),
                struct(leaves - day * {day_minutes} AS minute, -1 AS cabs, -passenger_count AS passengers)))""",
        )
        .filter(f"minute < {day_minutes}")
    )
    minute_spine = trips.sparkSession.range(total_minutes).selectExpr(
        f"id div {day_minutes} AS day",
        f"id % {day_minutes} AS minute",
        "0 AS cabs",
        "0 AS passengers",
    )
    cumulative_window = Window.partitionBy("day").orderBy("minute")
    return (
        deltas.unionByName(minute_spine)
        .groupBy("day", "minute")
        .agg(F.sum("cabs").alias("cabs"), F.sum("passengers").alias("passengers"))
        .select(
            F.expr(
                f"{period_start} + (day * {day_minutes} + minute) * INTERVAL '1' MINUTE AS minute_mark"
            ),
            F.sum("cabs").over(cumulative_window).alias("active_trips"),
            F.sum("passengers").over(cumulative_window).alias("active_passengers"),
        )
    )

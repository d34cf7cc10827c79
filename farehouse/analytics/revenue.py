"""Revenue breakdown reports. All take clean trips and aggregate them before any join or window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.money import TOTAL_TYPE, exact_ratio, money_sum, round_money
from farehouse.operators.joins import with_borough
from farehouse.operators.marts import percent_of_total
from farehouse.operators.totals import ROUTE_KEYS, aggregate_totals
from farehouse.period import DEFAULT_PERIOD, Period


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean duration for each origin-destination borough pair."""
    routes = with_borough(
        aggregate_totals(trips, *ROUTE_KEYS), zones, "pulocation_id", "pickup_borough"
    )
    routes = with_borough(routes, zones, "dolocation_id", "dropoff_borough")
    return aggregate_totals(routes, "pickup_borough", "dropoff_borough").select(
        "pickup_borough",
        "dropoff_borough",
        F.col("trips").alias("total_trips"),
        F.col("revenue").alias("total_revenue"),
        exact_ratio("minutes", "trips").alias("avg_duration"),
        percent_of_total("trips", "pickup_borough").alias("percentage_of_origin"),
    )


def revenue_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of totals by pickup borough, time of day and payment method. Null marks a rolled-up dimension."""
    base_totals = aggregate_totals(
        trips, *ROUTE_KEYS, "time_period", "payment_type_label"
    )
    return (
        with_borough(base_totals, zones, "pulocation_id")
        .cube("borough", "time_period", "payment_type_label")
        .agg(
            F.sum("trips").alias("total_trips"),
            money_sum("revenue").alias("total_revenue"),
            exact_ratio(money_sum("tips"), "sum(tip_count)", default=0).alias(
                "avg_tip"
            ),
            F.count_distinct(*ROUTE_KEYS).alias("distinct_routes"),
        )
    )


def zone_revenue_trend(
    trips: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute revenue for every zone and day in the period, with 7-day and running totals and week-over-week change."""
    daily_totals = aggregate_totals(trips, "pulocation_id", "pickup_date").selectExpr(
        "pulocation_id AS location_id",
        "pickup_date AS summary_date",
        "trips",
        "revenue",
    )
    zone_window = Window.partitionBy("location_id").orderBy("summary_date")
    return (
        zones.select("location_id", period.each_day().alias("summary_date"))
        .join(daily_totals, ["location_id", "summary_date"], "left")
        .select(
            "location_id",
            "summary_date",
            F.expr("coalesce(trips, 0) AS total_trips"),
            round_money("revenue", TOTAL_TYPE, default=0).alias("total_revenue"),
        )
        .withColumns(
            {
                "revenue_7d": F.sum("total_revenue")
                .over(zone_window.rowsBetween(-6, 0))
                .cast(TOTAL_TYPE),
                "revenue_to_date": F.sum("total_revenue")
                .over(zone_window)
                .cast(TOTAL_TYPE),
                "week_change": (
                    F.col("total_revenue") - F.lag("total_revenue", 7).over(zone_window)
                ).cast(TOTAL_TYPE),
            }
        )
    )


def revenue_by_zone_version(trips: DataFrame, zone_versions: DataFrame) -> DataFrame:
    """Attribute trips and revenue to the pickup zone version in effect on the pickup date.

    This is an as-of join: each zone's versions and daily totals are unioned and ordered by date, then the latest
    version is forward-filled onto each day.
    """
    version_cols = ("valid_from", "valid_to", "borough", "zone")
    changes = zone_versions.select(
        "location_id",
        F.col("valid_from").alias("day"),
        F.struct(*version_cols).alias("version"),
    )
    daily_totals = aggregate_totals(trips, "pulocation_id", "pickup_date").selectExpr(
        "pulocation_id AS location_id", "pickup_date AS day", "trips", "revenue"
    )
    # The default range frame includes all rows on the current day, so `valid_from` is inclusive.
    as_of_window = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("day"))
    return (
        changes.unionByName(daily_totals, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(as_of_window))
        .filter("version IS NOT NULL")
        .select("location_id", "version.*", "trips", "revenue")
        .groupBy("location_id", *version_cols)
        .agg(
            F.expr("coalesce(sum(trips), 0) AS total_pickups"),
            money_sum("revenue").alias("total_revenue"),
        )
    )

"""Dashboard views and key business metrics. They read only the marts, so their cost is independent of trip volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.money import TOTAL_TYPE, exact_ratio, money_sum
from farehouse.operators.checks import union_all
from farehouse.operators.joins import look_up_zone
from farehouse.operators.ordered import top_k_per_group
from farehouse.tables import (
    DAILY_MART,
    HOURLY_MART,
    PAYMENT_MART,
    ROUTE_MART,
    UPDATED_AT,
    ZONE_MART,
    Table,
)

# Ranking definitions: (metric name, source view, subject SQL expression, value SQL expression).
_RANKINGS = (
    ("days_by_revenue", "daily_performance", "summary_date", "total_revenue"),
    ("days_by_trips", "daily_performance", "summary_date", "total_trips"),
    (
        "hours_by_mean_trips",
        "hourly_demand",
        "format_string('%02d:00', hour_slot)",
        "avg_trips",
    ),
    ("boroughs_by_revenue", "borough_performance", "borough", "total_revenue"),
    (
        "zones_by_revenue",
        "zone_performance",
        "concat(zone, ' (', location_id, ')')",
        "total_revenue",
    ),
    (
        "zones_by_pickups",
        "zone_performance",
        "concat(zone, ' (', location_id, ')')",
        "total_pickups",
    ),
    (
        "zones_by_cab_shortage",
        "zone_performance",
        "concat(zone, ' (', location_id, ')')",
        "-net_inflow",
    ),
    (
        "payments_by_trip_share",
        "payment_mix",
        "payment_type_label",
        "percentage_of_total",
    ),
    ("payments_by_mean_tip", "payment_mix", "payment_type_label", "avg_tip"),
    ("routes_by_trips", "route_performance", "route", "trip_count"),
    ("routes_by_fare_per_minute", "route_performance", "route", "fare_per_minute"),
)


def build_dashboard_views(marts: Mapping[Table, DataFrame]) -> dict[str, DataFrame]:
    """Enrich the marts with display names, ratios and comparisons, and return the views keyed by name."""
    daily, hourly, zones, payments, routes = (
        marts[table].drop(UPDATED_AT)
        for table in (DAILY_MART, HOURLY_MART, ZONE_MART, PAYMENT_MART, ROUTE_MART)
    )
    prior_week = daily.selectExpr(
        "summary_date + 7 AS summary_date", "total_revenue AS revenue_week_earlier"
    )
    routes = look_up_zone(routes, zones, "pickup_zone_id", pickup_zone="zone")
    routes = look_up_zone(routes, zones, "dropoff_zone_id", dropoff_zone="zone")
    return {
        "daily_performance": daily.join(prior_week, "summary_date", "left").withColumns(
            {
                "day_name": F.rtrim(clock.day_name("summary_date")),
                "is_weekend": clock.is_weekend("summary_date"),
                "revenue_per_trip": exact_ratio("total_revenue", "total_trips"),
                "week_change_percent": exact_ratio(
                    "100 * (total_revenue - revenue_week_earlier)",
                    "revenue_week_earlier",
                    TOTAL_TYPE,
                ),
            }
        ),
        "hourly_demand": hourly.withColumn(
            "peak_to_mean", exact_ratio("max_trips", "avg_trips")
        ),
        "zone_performance": zones.withColumns(
            {
                "net_inflow": F.expr("total_dropoffs - total_pickups"),
                "revenue_per_pickup": exact_ratio("total_revenue", "total_pickups"),
            }
        ),
        "borough_performance": zones.groupBy("borough").agg(
            F.count("*").alias("zones"),
            F.sum("total_pickups").alias("total_pickups"),
            F.sum("total_dropoffs").alias("total_dropoffs"),
            money_sum("total_revenue").alias("total_revenue"),
        ),
        "payment_mix": payments.withColumn(
            "revenue_per_trip", exact_ratio("total_revenue", "total_trips")
        ),
        "route_performance": routes.withColumns(
            {
                "route": F.format_string(
                    "%s (%d) to %s (%d)",
                    "pickup_zone",
                    "pickup_zone_id",
                    "dropoff_zone",
                    "dropoff_zone_id",
                ),
                "fare_per_minute": exact_ratio("avg_fare", "avg_duration", TOTAL_TYPE),
            }
        ),
    }


def key_metrics(views: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Return the period's summary KPIs and the top `k` entries of each ranking.

    The output columns are `metric`, `place`, `subject` and `value`. KPI rows have `place` 1 and a null `subject`.
    """

    def avg_trips_per_day(day_filter: str) -> Column:
        return exact_ratio(
            f"sum(if({day_filter}, total_trips, 0))",
            f"count_if({day_filter})",
            TOTAL_TYPE,
        )

    kpi_exprs = {
        "total_trips": money_sum("total_trips"),
        "total_revenue": money_sum("total_revenue"),
        "revenue_per_trip": exact_ratio(
            "sum(total_revenue)", "sum(total_trips)", TOTAL_TYPE
        ),
        "days_with_trips": F.count("*").cast(TOTAL_TYPE),
        "trips_per_weekday": avg_trips_per_day("NOT is_weekend"),
        "trips_per_weekend_day": avg_trips_per_day("is_weekend"),
    }
    kpis = (
        views["daily_performance"]
        .agg(*(expr.alias(name) for name, expr in kpi_exprs.items()))
        .unpivot([], list(kpi_exprs), "metric", "value")
        .selectExpr("metric", "CAST(NULL AS string) AS subject", "value")
    )
    rankings = (
        views[view]
        .selectExpr(f"'{name}'", f"string({subject})", f"CAST({value} AS {TOTAL_TYPE})")
        .toDF(*kpis.columns)
        for name, view, subject, value in _RANKINGS
    )
    ranked = top_k_per_group(
        union_all([kpis, *rankings]),
        ["metric"],
        [F.desc("value"), "subject"],
        k,
        "place",
    )
    return ranked.select("metric", "place", "subject", "value")

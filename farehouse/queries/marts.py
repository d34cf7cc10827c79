"""Standalone queries that build each Gold mart in one pass over the raw trips, write it and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import marts
from farehouse.plans.business_report import publish_business_report
from farehouse.queries.inputs import Inputs
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    DAILY_MART,
    HOURLY_MART,
    PAYMENT_MART,
    ROUTE_MART,
    ZONE_MART,
)


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue, mean fare, distance and duration, and distinct zones per day."""
    trips = Inputs(spark, data_dir).clean_trips()
    return Warehouse.temporary(spark).replace(DAILY_MART, marts.daily_summary(trips))


def hourly_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean and peak daily trip counts and total revenue per hour of day."""
    trips = Inputs(spark, data_dir).clean_trips()
    return Warehouse.temporary(spark).replace(HOURLY_MART, marts.hourly_summary(trips))


def zone_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups, dropoffs, revenue, mean fare and mean tip for every zone."""
    sources = Inputs(spark, data_dir)
    return Warehouse.temporary(spark).replace(
        ZONE_MART, marts.zone_summary(sources.clean_trips(), sources.zones())
    )


def payment_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue, mean tip and share of all trips per payment method."""
    trips = Inputs(spark, data_dir).clean_trips()
    return Warehouse.temporary(spark).replace(
        PAYMENT_MART, marts.payment_summary(trips)
    )


def route_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, mean fare and mean duration for each route with at least ten trips."""
    trips = Inputs(spark, data_dir).clean_trips()
    return Warehouse.temporary(spark).replace(ROUTE_MART, marts.route_summary(trips))


def business_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, publish the dashboard views, then log and return the KPIs and top-five rankings."""
    return publish_business_report(Inputs(spark, data_dir).gold_warehouse())

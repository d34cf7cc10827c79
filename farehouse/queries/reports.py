"""Demand, revenue and route reports built from clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import demand, revenue, routes, sketches
from farehouse.analytics.quality import RIDE_KEY
from farehouse.operators.joins import with_zone_names
from farehouse.operators.sampling import stratified_sample
from farehouse.operators.zone_releases import build_zone_history
from farehouse.queries.inputs import Inputs
from farehouse.sources.warehouse import Warehouse


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its pickup and dropoff borough and zone names."""
    sources = Inputs(spark, data_dir)
    return with_zone_names(
        sources.clean_trips().select(*RIDE_KEY, "trip_distance", "total_amount"),
        sources.zones(),
    )


def zone_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips that start or end in each zone, by day."""
    sources = Inputs(spark, data_dir)
    return demand.zone_daily_activity(sources.clean_trips(), sources.zones())


def weekday_period_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, revenue and traffic speed by day of week and time of day."""
    return demand.weekday_period_demand(Inputs(spark, data_dir).clean_trips())


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's three busiest hours on weekdays and on weekends."""
    return demand.peak_hours(Inputs(spark, data_dir).clean_trips())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow per zone to show cab surpluses and shortages."""
    return demand.hourly_net_flow(Inputs(spark, data_dir).clean_trips())


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and their passengers for every minute of the month."""
    return demand.trips_in_progress(Inputs(spark, data_dir).clean_trips())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and duration for each origin-destination borough pair."""
    sources = Inputs(spark, data_dir)
    return revenue.borough_flows(sources.clean_trips(), sources.zones())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and tips by borough, time of day and payment method, with all subtotals."""
    sources = Inputs(spark, data_dir)
    return revenue.revenue_cube(sources.clean_trips(), sources.zones())


def zone_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per zone with its rolling seven-day total, month-to-date total and week-over-week change."""
    sources = Inputs(spark, data_dir)
    return revenue.zone_revenue_trend(sources.clean_trips(), sources.zones())


def revenue_by_zone_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue by each zone's borough and name as of the trip date."""
    sources = Inputs(spark, data_dir)
    return revenue.revenue_by_zone_version(
        sources.clean_trips(),
        build_zone_history(sources.zones(), sources.zone_releases()),
    )


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count from each borough, with their reverse-direction traffic."""
    sources = Inputs(spark, data_dir)
    return routes.top_routes_by_borough(sources.clean_trips(), sources.zones())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration percentiles per route, covering typical and tail travel times."""
    return routes.duration_percentiles(Inputs(spark, data_dir).clean_trips())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare is an outlier for their route."""
    return routes.fare_outliers(Inputs(spark, data_dir).clean_trips())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and month-to-date distinct route counts from stored daily sketches."""
    daily_sketches = sketches.daily_route_sketches(
        Inputs(spark, data_dir).clean_trips()
    )
    return sketches.distinct_routes(
        Warehouse.temporary(spark).replace(sketches.ROUTE_SKETCHES, daily_sketches)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare quantiles per pickup zone."""
    return sketches.fare_quantiles(Inputs(spark, data_dir).clean_trips())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all trips, with estimated counts."""
    return sketches.frequent_routes(Inputs(spark, data_dir).clean_trips())


def sample_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of Bronze trips, stratified by day, for lightweight test runs."""
    trips = (
        Inputs(spark, data_dir)
        .bronze_trips()
        .selectExpr("to_date(tpep_pickup_datetime) AS pickup_date", "*")
    )
    return stratified_sample(trips, "pickup_date", fraction=0.1)

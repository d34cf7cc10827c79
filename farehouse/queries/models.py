"""Models and graph algorithms. Predictive models train on January 1 to 24 and score the following week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics.quality import RIDE_KEY
from farehouse.models import (
    anomalies,
    districts,
    duration,
    forecast,
    tipping,
    zone_graph,
    zone_profiles,
)
from farehouse.operators.marts import route_summary
from farehouse.operators.silver import clean_trips
from farehouse.operators.totals import ROUTE_KEYS
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.queries.inputs import Inputs

_TRAINING_PERIOD = Period(DEFAULT_PERIOD.first, date(2026, 1, 24))
_LAST_WEEK = Period(date(2026, 1, 25), DEFAULT_PERIOD.last)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by a random walk over the observed trip flows."""
    return zone_graph.rank_zones(
        zone_graph.route_flows(Inputs(spark, data_dir).clean_trips())
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path by travel time for every reachable zone pair, excluding low-volume routes."""
    return zone_graph.fastest_paths(
        route_summary(Inputs(spark, data_dir).clean_trips())
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone to a service district and report how many of its pickups end in the same district."""
    return districts.find_districts(
        zone_graph.route_flows(Inputs(spark, data_dir).clean_trips())
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zone_profiles.cluster_profiles(
        zone_profiles.hourly_profiles(Inputs(spark, data_dir).clean_trips())
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout week's trips with actual and predicted durations in minutes."""
    bronze = Inputs(spark, data_dir).bronze_trips()
    model = duration.fit_duration_model(clean_trips(bronze, _TRAINING_PERIOD))
    return duration.predict_durations(model, clean_trips(bronze, _LAST_WEEK)).select(
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "trip_duration_minutes",
        "predicted_minutes",
    )


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout week's card trips with the label and probability of tipping at least 20% of the fare."""
    sources = Inputs(spark, data_dir)
    bronze = sources.bronze_trips()
    zones = sources.zones()
    model = tipping.fit_tip_model(
        tipping.build_tip_training_set(clean_trips(bronze, _TRAINING_PERIOD)), zones
    )
    scored = tipping.score_tips(
        model, tipping.build_tip_training_set(clean_trips(bronze, _LAST_WEEK)), zones
    )
    return scored.select(*RIDE_KEY, "fare_amount", "generous", "probability")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly pickups per zone for the holdout week."""
    return forecast.forecast_pickups(
        Inputs(spark, data_dir).clean_trips(), _TRAINING_PERIOD, _LAST_WEEK
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean trip by how far its fare, duration and distance deviate from its peer group's baseline."""
    trips = Inputs(spark, data_dir).clean_trips()
    scored = anomalies.score_trips(trips, anomalies.fit_trip_baseline(trips))
    keep_cols = (*RIDE_KEY, "trip_distance", "trip_duration_minutes", "fare_amount")
    return scored.drop(*(col for col in trips.columns if col not in keep_cols))

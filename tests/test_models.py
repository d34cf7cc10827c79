"""Evaluate the trained models on holdout trips."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from farehouse.models import anomalies, duration, forecast, tipping, zone_profiles
from farehouse.period import Period
from farehouse.queries import models
from farehouse.queries.inputs import Inputs
from tests.awkward_tables import write_tables
from tests.builders import make_clean_df, make_trip, zones
from tests.comparing import rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def trips(spark, folder):
    return (
        Inputs(spark, folder)
        .clean_trips()
        .selectExpr("*", "pickup_date < DATE '2026-01-25' AS training")
        .toPandas()
    )


def test_duration_model_outperforms_median_baseline(spark, folder, trips):
    predictions = models.predict_trip_duration(spark, folder).toPandas()
    minutes = predictions.trip_duration_minutes.astype(float)
    baseline = trips[trips.training].trip_duration_minutes.astype(float).median()
    assert len(predictions) == (~trips.training).sum()
    assert (
        np.isfinite(predictions.predicted_minutes).all()
        and (predictions.predicted_minutes >= 0).all()
    )
    assert (minutes - predictions.predicted_minutes).abs().median() <= 0.45 * (
        minutes - baseline
    ).abs().median()


def test_tip_scores_meet_auc_and_calibration_thresholds(spark, folder):
    predictions = models.predict_generous_tip(spark, folder).toPandas()
    positives = predictions.generous.sum()
    negatives = (~predictions.generous).sum()
    rank_sum = predictions.probability.rank()[predictions.generous].sum()
    area_under_roc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert predictions.probability.between(0, 1).all()
    assert area_under_roc >= 0.7
    assert predictions.probability.mean() == pytest.approx(
        predictions.generous.mean(), abs=0.02
    )


def test_forecast_outperforms_zone_hourly_mean_baseline(spark, folder, trips):
    predictions = models.forecast_zone_demand(spark, folder).toPandas()
    hourly_mean = trips[trips.training].pulocation_id.value_counts() / (24 * 24)
    assert len(predictions) == 168 * len(hourly_mean)
    assert (
        predictions.actual_trips.sum()
        == trips[~trips.training].pulocation_id.isin(hourly_mean.index).sum()
    )
    baseline_error = (
        (predictions.actual_trips - predictions.pulocation_id.map(hourly_mean)) ** 2
    ).sum()
    assert (
        (predictions.actual_trips - predictions.predicted_trips) ** 2
    ).sum() <= 0.65 * baseline_error


def test_forecast_reproduces_weekly_pattern_and_ignores_holdout_data(spark):
    weekday_trips = [
        make_trip(f"2026-01-{day:02d} 08:00")
        for day in (5, 6, 7, 8, 9, 9, 12, 13, 14, 15, 16, 16)
    ]
    holdout_trips = [make_trip("2026-01-20 15:00")] * 50 + [
        make_trip("2026-01-20 15:00", route=(3, 1))
    ]
    periods = Period(date(2026, 1, 5), date(2026, 1, 18)), Period(
        date(2026, 1, 19), date(2026, 1, 25)
    )
    predictions = forecast.forecast_pickups(
        make_clean_df(spark, weekday_trips + holdout_trips), *periods
    )
    nonzero_predictions = predictions.where("predicted_trips > 0")
    assert predictions.count() == 168
    assert rows(
        nonzero_predictions,
        "day(hour_start)",
        "hour(hour_start)",
        "round(predicted_trips, 9)",
    ) == [(day, 8, 2 if day == 23 else 1) for day in range(19, 24)]


@pytest.mark.parametrize("size", [10, 1000])
def test_forecast_preserves_weekly_peak_magnitude(spark, size):
    training = Period(date(2026, 1, 1), date(2026, 1, 24))
    horizon = Period(date(2026, 1, 25), date(2026, 1, 31))
    daily_trips = [make_trip(f"{day} 08:00") for day in training.days()] * 20
    friday_trips = [
        make_trip(f"2026-01-{day:02d} 22:00") for day in (2, 9, 16, 23)
    ] * size
    predictions = forecast.forecast_pickups(
        make_clean_df(spark, daily_trips + friday_trips), training, horizon
    )
    predicted_trips = {
        row[:2]: row[2]
        for row in rows(
            predictions, "day(hour_start)", "hour(hour_start)", "predicted_trips"
        )
    }
    assert predicted_trips[30, 22] == pytest.approx(size, rel=0.1)
    assert predicted_trips[29, 22] < 3 and predicted_trips[29, 8] == pytest.approx(
        20, abs=3
    )


def test_zone_and_vendor_features_do_not_collide(spark):
    examples = [
        make_trip(route=(1, 2), minutes=5, VendorID=1),
        make_trip(route=(321, 2), minutes=60, VendorID=1),
    ]
    model = duration.fit_duration_model(make_clean_df(spark, examples * 300))
    predictions = duration.predict_durations(
        model, make_clean_df(spark, [*examples, make_trip(route=(641, 2))])
    )
    expected = {1: 5, 321: 60, 641: (5 * 60) ** 0.5}
    assert dict(
        rows(predictions, "pulocation_id", "predicted_minutes")
    ) == pytest.approx(expected, rel=0.05)

    vendor_trips = make_clean_df(
        spark, [make_trip(VendorID=1), make_trip(VendorID=33, tip_amount=0.0)] * 300
    )
    model = tipping.fit_tip_model(
        tipping.build_tip_training_set(vendor_trips), zones(spark)
    )
    predictions = tipping.score_tips(model, vendor_trips, zones(spark))
    assert dict(rows(predictions, "vendor_id", "probability")) == pytest.approx(
        {1: 1, 33: 0}, abs=0.1
    )


def test_duration_model_fits_extreme_trips_and_is_robust_to_outliers(spark):
    long_trip = make_trip(minutes=600, trip_distance=400.0)
    short_trip = make_trip(minutes=0.5, trip_distance=0.02)
    model = duration.fit_duration_model(
        make_clean_df(
            spark,
            [long_trip, short_trip, make_trip()] * 200 + [make_trip(minutes=9000)] * 40,
        )
    )
    predictions = rows(
        duration.predict_durations(
            model, make_clean_df(spark, [long_trip, short_trip, make_trip()])
        ),
        "predicted_minutes",
    )
    assert [minutes for (minutes,) in predictions] == pytest.approx(
        [0.5, 10, 600], rel=0.1
    )


@pytest.mark.parametrize(
    "training",
    [[make_trip()], [make_trip(minutes=9000, tip_amount=0.0)] * 2],
    ids=["one trip", "only faults"],
)
def test_models_handle_minimal_training_data_and_extreme_inputs(spark, training):
    outliers = [
        make_trip(route=(-7, 2**62), VendorID=None, trip_distance=9e7, fare_amount=9e7),
        make_trip(trip_distance=0.0),
    ]
    training = make_clean_df(spark, training)
    outliers = make_clean_df(spark, outliers)

    minutes = rows(
        duration.predict_durations(duration.fit_duration_model(training), outliers),
        "predicted_minutes",
    )
    assert len(minutes) == 2 and all(0 <= value < 1e5 for (value,) in minutes)
    model = tipping.fit_tip_model(
        tipping.build_tip_training_set(training), zones(spark)
    )
    probabilities = rows(
        tipping.score_tips(model, outliers, zones(spark)), "probability"
    )
    assert len(probabilities) == 2 and all(
        0 <= value <= 1 for (value,) in probabilities
    )


@pytest.mark.parametrize(
    "query",
    [
        models.predict_trip_duration,
        models.predict_generous_tip,
        models.forecast_zone_demand,
    ],
)
def test_no_data_leakage_from_holdout_week(spark, tmp_path, query):
    def get_predictions(name: str, trips: list[dict]) -> set[float]:
        folder = write_tables(tmp_path / name, {"raw_trips": trips})
        return {round(row[-1], 9) for row in rows(query(spark, str(folder)))}

    training = [
        make_trip(f"2026-01-{day:02d} 08:00", 5 + day, tip_amount=day % 4.0)
        for day in range(1, 25)
    ]
    holdout = [make_trip("2026-01-25 08:00")] * 30
    relabelled = [make_trip("2026-01-25 08:00", minutes=500, tip_amount=0.0)] * 300
    assert (
        get_predictions("first", training + holdout)
        == get_predictions("second", training + relabelled)
        != set()
    )
    assert get_predictions("untrained", holdout) == set()


def test_kmeans_converges_to_compact_clusters(spark, folder, trips):
    clusters = (
        models.cluster_zone_profiles(spark, folder)
        .toPandas()
        .sort_values("pulocation_id")
    )
    hourly_counts = (
        trips.groupby(["pulocation_id", "pickup_hour"]).size().unstack(fill_value=0)
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 10]
    assert (
        dict(zip(clusters.pulocation_id, clusters.total_pickups))
        == hourly_counts.sum(axis=1).to_dict()
    )
    assert list(clusters.cluster_no.unique()) == [1, 2, 3, 4]

    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()
    labels = clusters.cluster_no.to_numpy() - 1
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert clusters.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (clusters.centre_distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ([8, 8], [1, 1]),
        ([8, 9, 8], [1, 2, 1]),
        ([8] * 60 + [9, 10, 11], [1] * 60 + [2, 3, 4]),
    ],
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, hours, expected):
    trips = [
        make_trip(f"2026-01-05 {hour:02d}:00", route=(zone, 1))
        for zone, hour in enumerate(hours)
    ] * 10
    clusters = zone_profiles.cluster_profiles(
        zone_profiles.hourly_profiles(make_clean_df(spark, trips))
    )
    assert [row[2:] for row in rows(clusters)] == [
        (cluster_no, 0) for cluster_no in expected
    ]


def test_flags_only_injected_anomalies_with_correct_reasons(spark):
    rng = random.Random(0)

    def make_metered_trip(
        miles: float, pace: float = 5, markup: float = 1, **overrides
    ) -> dict:
        return make_trip(
            minutes=miles * pace,
            trip_distance=miles,
            fare_amount=(3 + 3 * miles) * markup,
            **overrides,
        )

    normal_trips = [
        make_metered_trip(rng.uniform(2, 4), rng.uniform(4, 6), rng.uniform(0.95, 1.05))
        for _ in range(600)
    ]
    anomalies_by_reason = {
        "fare too high": make_metered_trip(3, markup=8, VendorID=10),
        "fare too low": make_metered_trip(3, markup=0, VendorID=11),
        "too slow": make_metered_trip(3, pace=400, VendorID=12),
        "too fast": make_metered_trip(3, pace=0.05, VendorID=13),
        "distance too long": make_metered_trip(8000, VendorID=14),
    }
    trips = make_clean_df(
        spark,
        [
            *normal_trips,
            *anomalies_by_reason.values(),
            make_metered_trip(30, route=(3, 4)),
        ],
    )
    scored = anomalies.score_trips(trips, anomalies.fit_trip_baseline(trips))
    assert scored.where("anomaly_score >= 0").count() == trips.count()
    assert rows(scored.where("is_anomaly"), "vendor_id", "reason") == list(
        enumerate(anomalies_by_reason, start=10)
    )


def test_trip_without_peer_group_falls_back_to_global_baseline(spark):
    rng = random.Random(0)
    distances = [rng.uniform(2, 4) for _ in range(600)]
    normal_trips = [
        make_trip(minutes=5 * miles, trip_distance=miles, fare_amount=3 + 3 * miles)
        for miles in distances
    ]
    outlier = make_trip(
        minutes=1, route=(3, 4), trip_distance=30.0, fare_amount=90_000.0
    )
    for training in ([*normal_trips, outlier], normal_trips):
        scored = anomalies.score_trips(
            make_clean_df(spark, [outlier]),
            anomalies.fit_trip_baseline(make_clean_df(spark, training)),
        )
        assert rows(scored, "is_anomaly", "reason") == [(True, "fare too high")]


def test_scores_all_sample_trips_and_flags_extreme_outliers(spark, folder, trips):
    scored = models.trip_anomaly_scores(spark, folder).toPandas()
    assert len(scored) == len(trips)
    assert np.isfinite(
        scored[["fare_deviation", "duration_deviation", "distance_deviation"]]
    ).all(axis=None)
    outliers = scored[
        (scored.trip_distance > 1000)
        | (scored.trip_duration_minutes > 1440)
        | (scored.fare_amount > 2000)
    ]
    assert len(outliers) and outliers.is_anomaly.all()
    assert scored.is_anomaly.mean() < 0.03

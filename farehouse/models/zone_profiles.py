"""Cluster pickup zones by their hourly demand profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize


def hourly_profiles(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Return `total_pickups` and a `profile` of 24 hourly fractions for each zone with at least `min_trips` pickups."""
    fractions = (
        "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / total_pickups)"
    )
    return (
        trips.groupBy("pulocation_id", "pickup_hour")
        .agg(F.count("*").alias("trips"))
        .groupBy("pulocation_id")
        .agg(
            F.sum("trips").alias("total_pickups"),
            F.map_from_entries(F.collect_list(F.struct("pickup_hour", "trips"))).alias(
                "by_hour"
            ),
        )
        .filter(f"total_pickups >= {min_trips}")
        .selectExpr("pulocation_id", "total_pickups", f"{fractions} AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster zones with k-means and return each zone's `cluster_no` and `centre_distance`.

    Fits several initializations concurrently to convergence and keeps the lowest-cost model. Returns fewer clusters
    only if there are fewer distinct profiles. Clusters are numbered from 1, ordered by their smallest zone id.
    """
    profiles = materialize(profiles.sortWithinPartitions("pulocation_id"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.selectExpr(
            "* EXCEPT (profile)", "1 AS cluster_no", "0D AS centre_distance"
        )

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    estimators = [
        KMeans(k=num_clusters, seed=seed + run, tol=0.0, maxIter=1000)
        for run in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=get_selection_key)

    predictions = best_model.transform(features_df)
    min_zone_ids = dict(
        predictions.groupBy("prediction").min("pulocation_id").collect()
    )
    centres = ", ".join(
        f"array({', '.join(f'{float(x)!r}D' for x in centre)})"
        for centre in best_model.clusterCenters()
    )
    squared_diffs = f"zip_with(profile, array({centres})[prediction], (own, centre) -> pow(own - centre, 2))"
    return predictions.select(
        *(name for name in profiles.columns if name != "profile"),
        F.array_position(
            F.lit(sorted(min_zone_ids, key=min_zone_ids.get)), F.col("prediction")
        )
        .cast("int")
        .alias("cluster_no"),
        F.expr(
            f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance"
        ),
    )

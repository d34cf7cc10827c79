"""Approximate aggregations over the clean trips, using mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.totals import ROUTE_KEYS
from farehouse.sources.scratch import materialize_and_measure
from farehouse.tables import UPDATED_AT, Table

ROUTE_SKETCHES = Table(
    "gold.daily_route_sketches",
    {
        "summary_date": "date",
        "total_trips": "bigint",
        "routes": "binary",
        UPDATED_AT: "timestamp_ntz",
    },
    key=("summary_date",),
)

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact trip count and a HyperLogLog sketch of the routes for each pickup date."""
    return trips.groupBy(F.col("pickup_date").alias("summary_date")).agg(
        F.count("*").alias("total_trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _HLL_LG_CONFIG_K).alias("routes"),
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and month-to-date distinct route counts from the daily sketches."""
    window_conditions = {
        "day_routes": "day = summary_date",
        "week_routes": "day > summary_date - 7",
        "month_routes": "day >= trunc(summary_date, 'month')",
    }
    window_end_dates = "explode(sequence(summary_date, greatest(summary_date + 6, last_day(summary_date))))"
    return (
        sketches.selectExpr(
            "summary_date AS day",
            "total_trips",
            "routes",
            f"{window_end_dates} AS summary_date",
        )
        .groupBy("summary_date")
        .agg(
            F.expr("max(if(day = summary_date, total_trips, NULL)) AS total_trips"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(if({condition}, routes, NULL))) AS {name}"
                )
                for name, condition in window_conditions.items()
            ),
        )
        .filter("total_trips IS NOT NULL")
    )


def fare_quantiles(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p50, p90 and p99 fare for each pickup zone.

    Each result is an observed fare whose rank is within `rank_error` of the target quantile.
    """
    # Request twice the accuracy to offset the error from merging per-task summaries.
    fare_percentiles = F.percentile_approx(
        "fare_amount", [0.5, 0.9, 0.99], math.ceil(2 / rank_error)
    )
    return (
        trips.groupBy("pulocation_id")
        .agg(F.count("*").alias("total_trips"), fare_percentiles.alias("fares"))
        .selectExpr(
            "pulocation_id",
            "total_trips",
            "fares[0] AS p50_fare",
            "fares[1] AS p90_fare",
            "fares[2] AS p99_fare",
        )
    )


def frequent_routes(
    trips: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find routes with at least `min_share` of all trips, using fixed-size frequent-items sketches.

    Estimates are off by at most `error` times the total trip count, regardless of row order. No route above `min_share`
    is missed, and none below `min_share - 2 * error` is reported. Per-task sketches are merged in groups and the group
    estimates are then summed, so no single task receives every sketch.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("The error must be above 0 and below half of min_share")
    # A sketch has a 0.75 load factor and an error bound of 3.5 / slots of its input, and omits counts up to twice that.
    max_items = math.ceil(0.75 * 2 * 3.5 / error)
    merge_group = F.expr(
        f"pmod(spark_partition_id(), {trips.sparkSession.sparkContext.defaultParallelism})"
    )
    sketches, metrics = materialize_and_measure(
        trips.select(
            merge_group.alias("group"), F.concat_ws(" ", *ROUTE_KEYS).alias("route")
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(route, {max_items}, {max_items}) AS routes"),
            F.expr("count(1) AS trips"),
        ),
        trips=F.sum("trips"),
    )
    return (
        sketches.select(F.inline("routes"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_trips"))
        .selectExpr(
            "bigint(split(item, ' ')[0]) AS pickup_zone_id",
            "bigint(split(item, ' ')[1]) AS dropoff_zone_id",
            "estimated_trips",
            f"{metrics['trips'] or 0}L AS all_trips",
        )
        .filter(f"estimated_trips >= {min_share - error} * all_trips")
    )

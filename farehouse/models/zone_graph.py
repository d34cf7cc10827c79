"""PageRank and shortest paths on the graph of routes between zones.

Trips are scanned once to aggregate the routes. Each iteration is then a join and an aggregation over the routes,
materialized to shared scratch storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.money import TOTAL_TYPE
from farehouse.sources.scratch import materialize, materialize_and_measure

_STEPS_PER_PASS = 8

# Path cost is encoded as hundredths of a minute * _LEG_LIMIT + legs, so one `min` compares duration, then leg count.
_LEG_LIMIT = 1_000_000


def route_flows(trips: DataFrame) -> DataFrame:
    """Count the `trips` from each `source` zone to each `target` zone."""
    routes = trips.groupBy(
        F.col("pulocation_id").alias("source"), F.col("dolocation_id").alias("target")
    )
    return routes.agg(F.count("*").alias("trips"))


def rank_zones(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each zone's `total_pickups` and trip-weighted PageRank `score`.

    Random jumps and dangling nodes (zones without pickups) are routed through a virtual node that links uniformly to
    all zones. The scores match direct teleportation, but each step is a plain join with no global aggregation.
    Iteration stops when the total absolute change in scores over a pass is below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    flows = materialize(flows)
    zones, metrics = materialize_and_measure(
        flows.selectExpr("stack(2, source, trips, target, 0L) AS (zone, trips)")
        .groupBy("zone")
        .agg(F.sum("trips").alias("total_pickups")),
        zones=F.count("*"),
    )
    uniform_prob = f"{1 / max(metrics['zones'], 1)!r}D"

    # The virtual node has a null zone id. Its self-loop with probability 0.5 keeps the scores from oscillating.
    virtual_node = "bigint(NULL)"
    trip_edges = flows.join(zones, F.expr("source = zone")).selectExpr(
        "source", "target", f"{damping}D * trips / total_pickups AS share"
    )
    teleport_edges = zones.selectExpr(
        f"""stack(3, zone, {virtual_node}, if(total_pickups = 0, 1D, 1 - {damping}D),
                     {virtual_node}, zone, {uniform_prob} / 2,
                     {virtual_node}, {virtual_node}, {uniform_prob} / 2) AS (source, target, share)"""
    )
    transitions = materialize(trip_edges.unionByName(teleport_edges))

    scores = zones.selectExpr("zone", f"{uniform_prob} AS score")
    while True:
        next_scores = scores
        for _ in range(_STEPS_PER_PASS):
            next_scores = next_scores.join(
                transitions, F.expr("zone <=> source")
            ).groupBy(F.expr("target AS zone"))
            next_scores = next_scores.agg(F.expr("sum(score * share) AS score"))
        scores, metrics = materialize_and_measure(
            next_scores.unionByName(
                scores.selectExpr("zone", "score AS before"), allowMissingColumns=True
            )
            .groupBy("zone")
            .agg(
                F.expr("sum(score) AS score"),
                F.expr("coalesce(sum(before), 0) AS before"),
            ),
            change=F.expr("coalesce(sum(abs(score - before)), 0)"),
            in_zones=F.expr("coalesce(sum(if(zone IS NULL, 0, score)), 1)"),
        )
        if metrics["change"] < tolerance:
            return zones.join(scores, "zone").selectExpr(
                "zone AS location_id",
                "total_pickups",
                f"score / {metrics['in_zones']!r}D AS score",
            )


def fastest_paths(routes: DataFrame) -> DataFrame:
    """Return `fastest_minutes`, `legs` and `direct_minutes` for each pair of zones connected in the route mart.

    Runs Bellman-Ford from all zones at once with integer costs. Each pass extends only the paths found in the previous
    pass by one leg, and the search stops when no extension improves on a known path.
    """
    edges = materialize(
        routes.filter("pickup_zone_id != dropoff_zone_id").selectExpr(
            "pickup_zone_id AS from_zone_id",
            "dropoff_zone_id AS to_zone_id",
            f"bigint(avg_duration * 100) * {_LEG_LIMIT} + 1 AS cost",
            "avg_duration AS direct_minutes",
        )
    )
    next_edges = edges.selectExpr(
        "from_zone_id AS to_zone_id", "to_zone_id AS next_zone_id", "cost AS next_cost"
    )
    num_partitions = routes.sparkSession.sparkContext.defaultParallelism

    paths = edges.drop("direct_minutes")
    for path_length in count(1):
        # The join fans out, so repartition explicitly: its input size underestimates the parallelism it needs.
        extended_paths = (
            paths.filter(f"cost % {_LEG_LIMIT} = {path_length}")
            .repartition(num_partitions, "from_zone_id")
            .join(next_edges, "to_zone_id")
            .filter("from_zone_id != next_zone_id")
            .selectExpr(
                "from_zone_id", "next_zone_id AS to_zone_id", "cost + next_cost AS cost"
            )
        )
        paths, metrics = materialize_and_measure(
            paths.unionByName(extended_paths)
            .groupBy("from_zone_id", "to_zone_id")
            .agg(F.min("cost").alias("cost")),
            found=F.expr(f"count_if(cost % {_LEG_LIMIT} > {path_length})"),
        )
        if not metrics["found"]:
            break

    return paths.join(
        edges.drop("cost"), ["from_zone_id", "to_zone_id"], "left"
    ).selectExpr(
        "from_zone_id",
        "to_zone_id",
        f"CAST((cost div {_LEG_LIMIT}) * 0.01 AS {TOTAL_TYPE}) AS fastest_minutes",
        f"int(cost % {_LEG_LIMIT}) AS legs",
        "direct_minutes",
    )

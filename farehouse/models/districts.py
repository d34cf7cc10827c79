"""Partition zones into service districts so that most trips start and end in the same district.

Implements Louvain community detection (Blondel et al., 2008) with joins and aggregations. It maximizes modularity: the
fraction of intra-district trips minus the fraction expected with random destinations. Each node moves to the
neighbouring district with the largest gain. Each district is then collapsed into one node, and the process repeats.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize, materialize_and_measure

# Minimum modularity gain that justifies another pass.
_MIN_GAIN = 1e-3

# Synchronous node moves can overshoot, so a level stops after this many consecutive passes without improvement.
_PATIENCE = 2


def find_districts(flows: DataFrame, resolution: float = 0.8) -> DataFrame:
    """Return one row per zone in `route_flows` with its `district_id`, the smallest zone id in the district.

    `staying_trips` is the number of the zone's `total_pickups` that end in its district. A lower `resolution` gives
    fewer, larger districts. At 1 (standard modularity), a dense city centre splits into parts that most trips leave.
    """
    flows = materialize(flows)
    edges = flows.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)",
        "trips AS weight",
    )
    members = edges.selectExpr("node AS zone", "node").distinct()
    while True:
        edges, metrics = materialize_and_measure(
            edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight")),
            weight=F.sum("weight"),
        )
        districts = (
            _move_nodes(edges, metrics["weight"], resolution)
            if metrics["weight"]
            else None
        )
        if districts is None:
            return _summarize_members(members, flows)
        members = _relabel(members, districts, "node")
        edges = _relabel(_relabel(edges, districts, "node"), districts, "neighbour")


def _relabel(df: DataFrame, districts: DataFrame, column: str) -> DataFrame:
    labels = districts.selectExpr(f"node AS {column}", "district")
    return df.join(labels, column).drop(column).withColumnRenamed("district", column)


def _move_nodes(
    edges: DataFrame, total_weight: int, resolution: float
) -> DataFrame | None:
    """Return the best `district` found for each `node`, or None if no assignment improves on singleton districts."""
    singletons = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    state = singletons = materialize(
        singletons.selectExpr("node", "degree", "node AS district", "degree AS volume")
    )
    best_state = singletons
    best_modularity = None
    best_pass = 0
    for pass_no in count():
        next_state, metrics = materialize_and_measure(
            _run_local_move_pass(
                edges, state, resolution / total_weight, upward=pass_no % 2 == 0
            ),
            quality=F.sum("staying") / total_weight,
            promise=F.sum(F.expr("greatest(leaving - staying, 0)")) * 2 / total_weight,
        )
        if best_modularity is None or metrics["quality"] > best_modularity + 1e-12:
            best_state = state
            best_modularity = metrics["quality"]
            best_pass = pass_no
        if (
            metrics["promise"] <= (0 if best_state is singletons else _MIN_GAIN)
            or pass_no - best_pass >= _PATIENCE
        ):
            return None if best_state is singletons else best_state
        state = next_state.select(*singletons.columns)


def _run_local_move_pass(
    edges: DataFrame, state: DataFrame, null_model_scale: float, upward: bool
) -> DataFrame:
    """Move each node to its best neighbouring district and record its `staying` and `leaving` scores.

    A node's score in a district is its edge weight to the other members, minus `null_model_scale` times its degree
    times their total degree. Summed over all nodes, this is the modularity up to a constant. Each pass allows moves in
    only one direction of the district ordering, which prevents two nodes from swapping districts indefinitely.
    """
    neighbours = state.selectExpr(
        "node AS neighbour", "district AS option", "volume AS option_volume"
    )
    candidates = (
        edges.filter("node != neighbour")
        .join(neighbours, "neighbour")
        .groupBy("node", "option", "option_volume")
        .agg(F.sum("weight").alias("weight"))
    )
    move_score = f"weight - {null_model_scale!r}D * degree * option_volume"
    internal_weight = "sum(if(option = district, weight, 0))"
    move_allowed = (
        f"((best.option_volume, best.option) > (volume, district)) = {upward}"
    )
    return (
        state.join(candidates, "node", "left")
        .groupBy(*state.columns)
        .agg(
            F.expr(
                f"{internal_weight} - {null_model_scale!r}D * degree * (volume - degree) AS staying"
            ),
            F.expr(
                f"max(if(option != district, struct({move_score} AS worth, option_volume, option), NULL)) AS best"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            f"if(best.worth > staying AND {move_allowed}, best.option, district) AS district",
            "staying",
            "best.worth AS leaving",
        )
        .withColumn("volume", F.sum("degree").over(Window.partitionBy("district")))
    )


def _summarize_members(members: DataFrame, flows: DataFrame) -> DataFrame:
    district_window = Window.partitionBy("node")
    members = materialize(
        members.select(
            F.col("zone").alias("location_id"),
            F.min("zone").over(district_window).alias("district_id"),
            F.count("*").over(district_window).alias("district_zones"),
        )
    )
    arrivals = flows.join(
        members.selectExpr("location_id AS target", "district_id AS target_district"),
        "target",
    )
    return (
        members.join(arrivals, F.expr("location_id = source"), "left")
        .groupBy(*members.columns)
        .agg(
            F.expr("coalesce(sum(trips), 0) AS total_pickups"),
            F.expr("sum(if(target_district = district_id, trips, 0)) AS staying_trips"),
        )
    )

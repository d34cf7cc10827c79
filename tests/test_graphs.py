"""Test the graph algorithms against dense, single-machine reference implementations."""

from __future__ import annotations

import random
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import DataFrame

from farehouse.models.districts import find_districts
from farehouse.models.zone_graph import fastest_paths, rank_zones
from farehouse.queries.expected_sql import with_shared_ctes
from farehouse.queries.models import zone_communities, zone_flow_rank, zone_travel_times
from tests.builders import make_df
from tests.comparing import connect_duckdb, rows

FLOWS_SCHEMA = {"source": "bigint", "target": "bigint", "trips": "bigint"}


def _random_edges(
    seed: int, zones: int, num_edges: int, weights: list[int]
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (*pair, rng.choice(weights))
        for pair in rng.sample(list(product(range(-1, zones), repeat=2)), num_edges)
    ]


def _query_sample_data(data_root, query: str) -> list[tuple]:
    with connect_duckdb(data_root / "sf0.001") as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def _assert_solves_pagerank(ranks: DataFrame, flows: list[tuple]) -> None:
    zones = sorted({zone for flow in flows for zone in flow[:2]})
    adjacency = np.zeros((len(zones), len(zones)))
    for source, target, count in flows:
        adjacency[zones.index(source), zones.index(target)] = count
    pickups = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        pickups > 0, adjacency / np.maximum(pickups, 1), 1 / len(zones)
    )
    expected = np.linalg.pinv(np.eye(len(zones)) - 0.85 * transitions.T) @ np.full(
        len(zones), 0.15 / len(zones)
    )

    actual = rows(ranks)
    assert [row[:2] for row in actual] == list(zip(zones, pickups[:, 0]))
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-8)


def _floyd_warshall(edges: list[tuple]) -> list[tuple]:
    edge_weights = {
        (source, target): minutes
        for source, target, minutes in edges
        if source != target
    }
    shortest = {pair: (minutes, 1) for pair, minutes in edge_weights.items()}
    for via, source, target in permutations(
        {zone for pair in edge_weights for zone in pair}, 3
    ):
        if (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                a + b for a, b in zip(shortest[source, via], shortest[via, target])
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )
    return [
        (*pair, *shortest[pair], edge_weights.get(pair)) for pair in sorted(shortest)
    ]


@pytest.mark.parametrize(
    "flows",
    [
        _random_edges(1, 25, 70, [1, 2, 500]),
        [(0, target, 1) for target in range(1, 30)],
        [(5, 5, 3)],
    ],
    ids=["random", "only dead ends", "one zone"],
)
def test_ranks_solve_pagerank_equations(spark, flows):
    _assert_solves_pagerank(rank_zones(make_df(spark, flows, FLOWS_SCHEMA)), flows)


def test_sample_data_ranks_solve_pagerank_equations(spark, data_root):
    flows = _query_sample_data(
        data_root, "SELECT pickup_zone_id, dropoff_zone_id, trip_count FROM routes"
    )
    _assert_solves_pagerank(zone_flow_rank(spark, str(data_root / "sf0.001")), flows)


def test_fastest_paths_match_floyd_warshall(spark):
    routes = make_df(
        spark, _random_edges(2, 18, 42, [0, 100, 100, 200, 333]), FLOWS_SCHEMA
    ).selectExpr(
        "source AS pickup_zone_id",
        "target AS dropoff_zone_id",
        "CAST(trips / 100 AS decimal(10,2)) AS avg_duration",
    )
    assert rows(fastest_paths(routes)) == _floyd_warshall(rows(routes))


def test_sample_data_travel_times_match_floyd_warshall(spark, data_root):
    edges = _query_sample_data(
        data_root,
        "SELECT pickup_zone_id, dropoff_zone_id, avg_duration FROM routes WHERE trip_count >= 10",
    )
    assert (
        rows(zone_travel_times(spark, str(data_root / "sf0.001")))
        == _floyd_warshall(edges)
        != []
    )


def test_find_districts_recovers_planted_communities(spark):
    rng = random.Random(3)
    intra_edges = [
        (a, b, rng.randint(5, 30))
        for a, b in product(range(24), repeat=2)
        if a // 8 == b // 8
    ]
    inter_edges = [
        (a, b, 1)
        for a, b in product(range(24), repeat=2)
        if a // 8 != b // 8 and rng.random() < 0.3
    ]
    actual = rows(
        find_districts(
            make_df(
                spark,
                [*intra_edges, *inter_edges, (50, 50, 4), (3, 60, 2)],
                FLOWS_SCHEMA,
            )
        )
    )

    assert {zone: district for zone, district, *_ in actual} == {
        **{n: n // 8 * 8 for n in range(24)},
        50: 50,
        60: 0,
    }
    assert actual[-2:] == [(50, 50, 1, 4, 4), (60, 0, 9, 0, 0)]
    assert sum(row[3] - row[4] for row in actual) == len(inter_edges)


def test_most_trips_stay_in_their_district(spark, data_root):
    communities = zone_communities(spark, str(data_root / "sf0.01")).toPandas()
    pickups = communities.groupby("district_id").total_pickups.sum()
    intra_district_share = communities.staying_trips.sum() / pickups.sum()
    random_baseline = ((pickups / pickups.sum()) ** 2).sum()
    assert intra_district_share > 0.6 and intra_district_share - random_baseline > 0.15

"""Distributed connected components, computed without collecting the graph on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.spreading import MaterializedLookup
from farehouse.sources.scratch import materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each connected `node` with a `label`: the representative node of its component.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours, then drops the
    resulting self-loops. The hash is reseeded each time, so even a path graph shrinks by a steady fraction and the
    number of iterations is logarithmic. Each iteration is materialized, and the loop ends when no edges remain.
    """
    contractions: list[MaterializedLookup] = []
    edges, edge_count = _materialize_distinct_links(edges)
    while edge_count:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.min_by(
            "neighbour", F.xxhash64(F.lit(len(contractions)), "neighbour")
        )
        contractions.append(
            MaterializedLookup(
                neighbours.groupBy("node").agg(representative.alias("label"))
            )
        )
        for _ in range(2):
            relabeled = contractions[-1].added_to(
                edges.toDF("node", "other"), "node", spread_by="other"
            )
            edges = relabeled.selectExpr("other AS a", "label AS b")
        edges, edge_count = _materialize_distinct_links(edges)

    labels = contractions.pop().rows if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        joined = MaterializedLookup(labels.toDF("label", "later")).added_to(
            contraction.rows, "label", spread_by="node"
        )
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    return labels


def _materialize_distinct_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    materialized_edges, metrics = materialize_and_measure(
        canonical_edges.distinct(), links=F.count("*")
    )
    return materialized_edges, metrics["links"]

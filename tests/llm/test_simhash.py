from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from farehouse.llm.bk_trees import (
    grow_trees,
    link_fingerprints,
    find_pairs_within_radius,
    build_bk_trees,
)
from farehouse.llm.components import connected_components
from farehouse.llm.queries import near_copies, read_table
from farehouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    broadcasts,
    make_documents_df,
    sort_rows,
    generate_prose,
)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _connected_components(nodes: list[int], edges: list[tuple]) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def _components_within_radius(
    radius: int, fingerprints: list[int]
) -> dict[int, frozenset]:
    return _connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(set(fingerprints), 2)
            if _hamming_distance(*pair) <= radius
        ],
    )


def _brute_force(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, _fingerprint(text)) for doc_id, text in records]
    components = _components_within_radius(
        3, [fingerprint for _, fingerprint in doc_fingerprints]
    )
    min_id_by_component = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sort_rows(doc_fingerprints)[::-1]
        if doc_id is not None
    }
    return [
        (doc_id, fingerprint, min_id_by_component.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def _clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints from random walks with steps within and beyond the Hamming radius, plus one dense cluster."""
    rng, fingerprints = Random(seed), set()

    def sample_bit_mask(max_bits: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits)))

    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            (fingerprint := fingerprint ^ sample_bit_mask(5)) for _ in range(10)
        }
    return sorted(
        map(
            _to_signed_int64,
            fingerprints | {fingerprint ^ sample_bit_mask(4) for _ in range(400)},
        )
    )


def test_query_matches_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    expected = _brute_force(
        rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    assert rows(near_copies(spark, corpus_dir)) == [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplicates_edge_case_rows_and_near_duplicates(spark, broadcast):
    near_duplicates = [
        (100 + i, f"{generate_prose(20, 400).upper()} {generate_prose(i, i % 9)}")
        for i in range(60)
    ]
    records = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (8, LONG_TEXT + " more"),
        (9, "two words"),
        (10, "a tie of shingles"),
    ]
    expected = _brute_force(records)
    with broadcasts(spark, broadcast):
        actual = rows(
            find_near_duplicates(make_documents_df(spark, records), tree_size=4)
        )
        deduplicated_rows = rows(
            drop_near_duplicates(make_documents_df(spark, records))
        )
    assert actual == sort_rows(
        (doc_id, _to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    )
    assert deduplicated_rows == sort_rows(
        {
            row
            for row, (doc_id, _, canonical_id) in zip(records, expected)
            if doc_id == canonical_id
        }
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 100
            }
        )
        > 5
    )


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast"),
    [(3, 1024, True), (3, 16, False), (5, 40, True)],
)
def test_bk_tree_components_match_brute_force(spark, radius, tree_size, broadcast):
    fingerprints = _clustered_fingerprints(radius)
    with broadcasts(spark, broadcast):
        edges = rows(
            link_fingerprints(
                make_df(spark, zip(fingerprints), {"fingerprint": "bigint"}),
                radius,
                tree_size,
            )
        )
    assert _connected_components(fingerprints, edges) == _components_within_radius(
        radius, fingerprints
    )


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = _clustered_fingerprints(0)
    trees = [fingerprints[::2], [0, -1, 1, -2], [7]]
    probes_by_tree = [fingerprints[::3], [-1, 0, 3], [6]]
    expected = [
        (a, b)
        for nodes, probes in zip(trees, probes_by_tree)
        for a in probes
        for b in nodes
        if _hamming_distance(a, b) <= radius
    ]
    actual = np.hstack(
        list(
            find_pairs_within_radius(
                radius,
                pa.array(probes_by_tree),
                *grow_trees(pa.array([[], *trees])[1:]),
            )
        )
    )
    assert sorted(zip(*actual.tolist())) == sorted(expected) != []


def test_splits_dense_group_into_few_small_trees_per_shard(spark):
    trees_df = build_bk_trees(
        spark.range(4096).toDF("fingerprint"), radius=3, tree_size=64
    )
    ((max_trees, max_nodes),) = rows(trees_df, "max(tree) + 1", "max(size(nodes))")
    assert max_trees <= 4 and max_nodes <= 2 * 64


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-1, -leaf) for leaf in range(2, 300)]
        + [(500, 501), (501, 500)]
    )
    node_labels = rows(
        connected_components(
            make_df(spark, [*edges, (600, 600)], {"a": "bigint", "b": "bigint"})
        )
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in node_labels] == nodes and len(
        {label for _, label in node_labels}
    ) == 3
    assert _connected_components(nodes, node_labels) == _connected_components(
        nodes, edges
    )

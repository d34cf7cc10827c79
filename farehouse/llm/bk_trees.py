"""Link near-duplicate 64-bit fingerprints using a distributed forest of BK-trees.

In a BK-tree, each edge is labeled with the Hamming distance between child and parent. By the triangle inequality, a
query at distance `d` from a node only needs to follow the edges from `d - radius` to `d + radius`.

A single tree over the corpus would not fit in memory, and querying every tree with every fingerprint would be
quadratic. Instead, the bits are split into `radius + 1` blocks, and each block value defines a shard. Two fingerprints
within `radius` match on at least one block, so they share a shard. Oversized shards are split recursively on their
remaining bits until each fits in a few trees. This handles both large corpora and dense clusters of near-duplicates
without missing any links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import map_last_column, split_batch
from farehouse.llm.spreading import MaterializedLookup, broadcast_if_small
from farehouse.sources.scratch import materialize

DEFAULT_TREE_SIZE = 256
MAX_RADIUS = 15
_TREES_PER_SHARD = 4
_QUERY_BATCH_SIZE = 2048


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int = DEFAULT_TREE_SIZE
) -> DataFrame:
    """Return links (`a`, `b`) with the same connected components as the graph of all pairs within `radius`.

    The input must be materialized and have a distinct `fingerprint` column. Each tree's fingerprints are queried
    against that tree and the earlier trees in its shard. The forest is broadcast if its measured size allows; otherwise
    it is joined to the queries with a shuffle. Each search returns only a spanning forest of the pairs it finds.
    """
    if not 0 <= radius <= MAX_RADIUS or _TREES_PER_SHARD * tree_size < 2**radius:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and tree_size at least 2^radius / {_TREES_PER_SHARD}"
        )
    forest = broadcast_if_small(build_bk_trees(fingerprints, radius, tree_size))
    queries = forest.select(
        "shard",
        F.col("nodes").alias("visitors"),
        F.explode(F.sequence(F.lit(0), "tree")).alias("tree"),
    ).repartition("shard", "tree")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch_slice for batch in batches for batch_slice in split_batch(batch)
        ):
            for pairs in find_pairs_within_radius(radius, *batch_slice.columns):
                yield pa.record_batch(_spanning_links(pairs), ["a", "b"])

    queries_with_trees = queries.join(forest, ["shard", "tree"]).select(
        "visitors", "nodes", "edges"
    )
    return queries_with_trees.mapInArrow(search_trees, "a long, b long")


def build_bk_trees(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Build one row per BK-tree, with its `shard`, its `tree` index, and the `nodes` and `edges` from `grow_trees`."""
    shard_key = F.xxhash64(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("shard")
    # Different split sequences can produce the same mask and duplicate members, so cap the count at the number of
    # distinct values the unmasked bits allow.
    tree_count = F.expr(
        f"ceil(least(count(1), pow(2, bit_count(~mask))) / {tree_size}) AS trees"
    )
    is_oversized = F.col("trees") > _TREES_PER_SHARD

    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_refine_masks(F.col("id"), radius))
        .first()[0]
    )
    to_split = fingerprints.select(
        "fingerprint", F.lit(initial_masks).cast("array<long>").alias("masks")
    )
    levels = []
    while True:
        members = to_split.select(
            "fingerprint", F.explode("masks").alias("mask")
        ).select("*", shard_key)
        large_shards = (
            members.groupBy("shard", "mask").agg(tree_count).filter("trees > 1")
        )
        large_shards = MaterializedLookup(
            large_shards.select(
                "shard", "trees", _refine_masks(F.col("mask"), radius).alias("masks")
            )
        )
        members = large_shards.added_to(
            members.drop("mask"), "shard", spread_by="fingerprint"
        ).fillna(1, ["trees"])
        levels.append(members.filter(~is_oversized))
        if large_shards.rows.filter(is_oversized).isEmpty():
            break
        to_split = materialize(
            members.filter(is_oversized).select("fingerprint", "masks")
        )

    grouped = (
        reduce(lambda acc, df: acc.unionByName(df), levels)
        .groupBy(
            "shard", "trees", F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree")
        )
        .agg(
            F.sort_array(F.array_distinct(F.collect_list("fingerprint"))).alias("nodes")
        )
        .filter("trees > 1 OR size(nodes) > 1")
    )
    return map_last_column(
        grouped.select("shard", "tree", "nodes"),
        grow_trees,
        "nodes array<long>, edges array<long>",
    )


def grow_trees(members: pa.ListArray) -> list[pa.ListArray]:
    """Build a BK-tree from each list of distinct fingerprints, level by level and vectorized across trees.

    Returns each tree's nodes in breadth-first order, and an edge bitmask per node: bit `d - 1` is set if the node has a
    child at distance `d`. Siblings are ordered by distance, so the popcount below an edge's bit is the child's offset.
    """
    values = members.flatten().to_numpy()
    tree_ids = pc.list_parent_indices(members).to_numpy()
    pending = np.arange(len(values))
    subtree_ids = tree_ids
    edges = np.zeros(len(values), np.int64)
    levels = []
    while len(pending):
        _, first_idx, parent_idx = np.unique(
            subtree_ids, return_index=True, return_inverse=True
        )
        levels.append(pending[first_idx])
        pending = np.delete(pending, first_idx)
        parent_idx = np.delete(parent_idx, first_idx)
        edge_bit = (
            _hamming_distance(values[pending], values[levels[-1][parent_idx]]) - 1
        )
        np.bitwise_or.at(edges, levels[-1][parent_idx], 1 << edge_bit)
        subtree_ids = 64 * parent_idx + edge_bit
    bfs_order = np.concatenate(levels)
    bfs_order = bfs_order[np.argsort(tree_ids[bfs_order], kind="stable")]
    return [
        pa.ListArray.from_arrays(_list_offsets(members), column[bfs_order])
        for column in (values, edges)
    ]


def find_pairs_within_radius(
    radius: int, queries: pa.ListArray, nodes: pa.ListArray, edges: pa.ListArray
) -> Iterator[np.ndarray]:
    """Search each tree for its query fingerprints. Yields (2, n) arrays with queries in row 0 and matches in row 1."""
    roots = _list_offsets(nodes)
    tree_ids = pc.list_parent_indices(nodes).to_numpy()
    query_roots = roots[pc.list_parent_indices(queries).to_numpy()]
    queries, nodes, edges = (
        lists.flatten().to_numpy() for lists in (queries, nodes, edges)
    )
    child_counts = _hamming_distance(edges, 0)
    first_child = np.cumsum(child_counts) - child_counts + tree_ids + 1
    # Edge bitmasks indexed by distance to a node: edges below the search range, and edges up to its upper bound.
    lower_masks, upper_masks = (
        np.array(
            [2 ** min(max(distance + shift, 0), 64) - 1 for distance in range(65)],
            np.uint64,
        ).view(np.int64)
        for shift in (-radius - 1, radius)
    )

    for i in range(0, len(queries), _QUERY_BATCH_SIZE):
        query, node_idx, matches = (
            queries[i : i + _QUERY_BATCH_SIZE],
            query_roots[i : i + _QUERY_BATCH_SIZE],
            [],
        )
        while len(node_idx):
            distance = _hamming_distance(query, nodes[node_idx])
            matches.append(
                [query[distance <= radius], nodes[node_idx[distance <= radius]]]
            )
            start, end = (
                _hamming_distance(edges[node_idx] & masks[distance], 0)
                for masks in (lower_masks, upper_masks)
            )
            fanout = end - start
            query = np.repeat(query, fanout)
            node_idx = np.repeat(
                first_child[node_idx] + end - np.cumsum(fanout), fanout
            ) + np.arange(len(query))
        yield np.hstack(matches)


def _refine_masks(mask: Column, radius: int) -> Column:
    """Split the unmasked bits round-robin into `radius + 1` blocks and return `mask` extended by each block."""
    bits = F.lit([*(1 << bit for bit in range(63)), -1 << 63])
    unmasked = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: Column) -> Column:
        return F.aggregate(
            F.filter(unmasked, lambda _, i: i % (radius + 1) == block),
            mask,
            lambda acc, x: acc.bitwiseOR(x),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def _spanning_links(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to a spanning forest that links each fingerprint to the minimum of its connected component."""
    values, endpoints = np.unique(pairs[:, pairs[0] != pairs[1]], return_inverse=True)
    root = np.arange(len(values))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = values != values[root]
    return [values[is_non_root], values[root][is_non_root]]


def _hamming_distance(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]

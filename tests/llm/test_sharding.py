from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from farehouse.llm.queries import document_shards, read_table
from farehouse.llm.sharding import (
    assign_shards,
    plan_rebalance,
    shard_for_key,
    write_shards,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    disable_partition_coalescing,
)


def _expected_shard(key: int | None, weights: list[float]) -> int:
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)

    def compute_rendezvous_score(shard: int) -> float:
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=compute_rendezvous_score)


def _assert_contiguous_slots(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_query_matches_reference_rendezvous_hashing(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    shards_df = document_shards(spark, corpus_dir)
    assert rows(shards_df.drop("slot")) == [
        (
            key,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "key",
            _expected_shard(key, [1] * 40),
            _expected_shard(key, [1] * 41),
        )
        for key, text in rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "coalesce(text, '')"
        )
    ]
    _assert_contiguous_slots(rows(shards_df, "shard", "slot"))


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = dict(
        rows(
            spark.range(80_000)
            .groupBy(shard_for_key(F.col("id"), [1, 0, 2, 5]))
            .count()
        )
    )
    assert shard_sizes == pytest.approx({0: 10_000, 2: 20_000, 3: 50_000}, rel=0.03)


@pytest.mark.parametrize(
    ("weights", "side", "shard", "share"),
    [
        ([1] * 5, "to_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "from_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "to_shard", 2, 1 / 4),
    ],
    ids=["added", "retired", "enlarged"],
)
def test_rebalance_minimizes_data_movement(spark, weights, side, shard, share):
    moves_df = plan_rebalance(spark.range(40_000), [1] * 4, weights, key_col="id")
    assert Counter(rows(moves_df, side)) == pytest.approx(
        {(shard,): share * 40_000}, rel=0.03
    )


def test_slots_are_independent_of_row_order_for_edge_cases_and_hot_keys(spark):
    records = (
        EDGE_CASE_ROWS + [(8, str(i)) for i in range(1000)] + [(9, "repeated")] * 1000
    )
    assignments = rows(assign_shards(make_documents_df(spark, records), [1, 2, 1]))
    assert [row[:3] for row in assignments] == sort_rows(
        (*row, _expected_shard(row[0], [1, 2, 1])) for row in records
    )
    with disable_partition_coalescing(spark):
        assert (
            rows(
                assign_shards(
                    make_documents_df(spark, records[::-1]).repartition(3), [1, 2, 1]
                )
            )
            == assignments
        )
    _assert_contiguous_slots([row[2:] for row in assignments])


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i, f"text {i}") for i in range(500)])
    write_shards(docs_df, str(tmp_path / "shards"), [1, 1])
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id
        for _, _, doc_id in rows(
            assign_shards(docs_df, [1, 1]), "shard", "slot", "doc_id"
        )
    ]


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, math.inf], [1, math.nan]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(make_documents_df(spark, []), weights)

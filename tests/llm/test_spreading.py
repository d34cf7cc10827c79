from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.llm.batches import limit_arrow_batches, split_batch
from farehouse.llm.spreading import (
    MaterializedLookup,
    broadcast_if_small,
    sample_per_group,
    sort_into_range_blocks,
    with_preceding_block_totals,
)
from tests.comparing import rows, session_setting
from tests.llm.corpora import broadcasts, disable_partition_coalescing


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (20_000, False)])
def test_broadcast_depends_on_in_memory_size_not_compressed_size(
    spark, width, is_broadcast
):
    with broadcasts(spark, True):
        lookup_df = broadcast_if_small(
            spark.range(1000).withColumn("padding", F.repeat(F.lit("x"), width))
        )
        plan = (
            spark.range(10**9)
            .join(lookup_df, "id", "left")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(9000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    lookup_df = spark.range(8500).selectExpr("id AS key", "-id AS value")
    with broadcasts(spark, False), session_setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = MaterializedLookup(lookup_df).added_to(
            facts_df, "key", spread_by="id"
        )
        assert (
            max(Counter(rows(joined_df, "spark_partition_id()", "value")).values())
            < 2000
        )
        assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_hot_key_spans_multiple_blocks_with_correct_running_totals(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 10 = 0, id, 7) AS key")
    with disable_partition_coalescing(spark):
        blocks_df = sort_into_range_blocks(skewed_df, "key", "id")
    actual = rows(
        with_preceding_block_totals(blocks_df, "key", before=F.count("*")),
        "key",
        "id",
        "block",
        "before",
    )
    block_sizes = Counter((key, block) for key, _, block, _ in actual)
    assert max(block_sizes.values()) < 1000 and [row[2] for row in actual] == sorted(
        row[2] for row in actual
    )
    assert all(
        preceding_total
        == sum(block_sizes[key, prior_block] for prior_block in range(block))
        for key, _, block, preceding_total in actual
    )


def test_sample_per_group_is_bounded_and_deterministic(spark):
    skewed_df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'hot' END AS kind"
    )
    sample = rows(sample_per_group(skewed_df, "kind", 50))
    assert Counter(kind for _, kind in sample) == {"rare": 3, "hot": 50}
    assert rows(sample_per_group(skewed_df.repartition(3), "kind", 50)) == sample


def test_samples_groups_containing_only_duplicates(spark):
    duplicates_df = spark.range(100_000).selectExpr("'same' AS text", "id % 5 AS kind")
    assert rows(sample_per_group(duplicates_df, "kind", 2)) == [
        ("same", kind) for kind in range(5)
    ]


def test_split_batch_preserves_rows_and_order():
    texts = ["a" * 900_000] * 5 + ["b" * 5_000_000, ""]
    batches = list(split_batch(pa.record_batch({"text": texts})))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 1 << 20 or batch.num_rows == 1 for batch in batches)


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batches(session := spark.newSession())
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert max(rows(texts_df.mapInArrow(get_batch_sizes, "size long"))) < (4 << 20,)

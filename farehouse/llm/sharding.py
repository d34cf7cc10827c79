"""Assign records to weighted shards using rendezvous hashing.

Each shard is scored from a hash of the record's key, and the record goes to the highest-scoring shard. Scores are
independent across shards, so adding a shard or increasing its weight only moves records into that shard, and disabling
a shard only moves the records it held.

`weights[n]` is the weight of shard `n`; zero disables it. Keys are cast to strings, so 7 and "7" go to the same shard.
Rows with equal keys share a shard, as do all rows with a null key. Rows are never dropped or deduplicated, and empty
input produces empty output. Added columns overwrite input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.spreading import (
    broadcast_if_small,
    sort_into_range_blocks,
    hash_to_unit_interval,
)
from farehouse.sources.scratch import materialize

_SLOT_ORDER = ("shard", "order", "repeat")


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Compute the shard for a key without a shuffle. Shards receive keys in proportion to their weights."""
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform_hash = hash_to_unit_interval(F.xxhash64(key.cast("string"), shard))
        return F.struct(
            (weight / -F.log(uniform_hash)).alias("score"), shard.alias("shard")
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], *, key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, so the order is pseudorandom but deterministic. Rows are numbered in
    evenly sized sorted blocks to avoid skew: no shard, hot key or set of duplicate rows is forced into a single task.
    """
    blocks = sort_into_range_blocks(
        _with_slot_order(df, weights, key_col), *_SLOT_ORDER
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("block"))
    block_offsets = (
        blocks.groupBy("shard", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select("shard", "block", (cumulative_size - 1 - F.col("last")).alias("shift"))
    )
    joined_df = blocks.join(broadcast_if_small(block_offsets), ["shard", "block"])
    return _unpack_rows(
        joined_df, shard=F.col("shard"), slot=F.col("serial") + F.col("shift")
    )


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], *, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitions `shard=<n>` to a new `path`. Reading a shard's files in name order yields slot order."""
    sorted_df = _with_slot_order(df, weights, key_col).orderBy(*_SLOT_ORDER)
    data_cols = [
        F.col("row")[name].alias(name) for name in df.columns if name.lower() != "shard"
    ]
    sorted_df.select(*data_cols, "shard").write.partitionBy("shard").parquet(path)


def plan_rebalance(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    *,
    key_col: str = "doc_id",
) -> DataFrame:
    """Return `key`, `from_shard` and `to_shard` for each row whose shard changes under the new weights."""
    key = df[key_col]
    return df.select(
        key.alias("key"),
        shard_for_key(key, old_weights).alias("from_shard"),
        shard_for_key(key, new_weights).alias("to_shard"),
    ).filter("from_shard != to_shard")


def _with_slot_order(
    df: DataFrame, weights: Sequence[float], key_col: str
) -> DataFrame:
    """Return a `row` struct and the `_SLOT_ORDER` columns, materialized so duplicates keep their numbers on retry."""
    packed_df = df.select(
        F.struct("*").alias("row"), shard_for_key(df[key_col], weights).alias("shard")
    )
    row_hash = F.xxhash64(F.col("row").cast("string"))
    return materialize(
        packed_df.withColumns(
            {"order": row_hash, "repeat": F.monotonically_increasing_id()}
        )
    )


def _unpack_rows(packed_df: DataFrame, **extra_cols: Column) -> DataFrame:
    row = F.col("row")
    for name, value in extra_cols.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")

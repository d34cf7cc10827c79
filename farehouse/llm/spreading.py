"""Skew-resistant joins, running totals and sampling that stay distributed when one key dominates the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize, materialize_and_measure

BROADCAST_THRESHOLD_KEY = "spark.farehouse.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_NUM_SALT_BUCKETS = 512


class MaterializedLookup:
    """Materialized side of a join. `fits` is true if its uncompressed size is within `BROADCAST_THRESHOLD_KEY`."""

    def __init__(self, df: DataFrame):
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
        self.rows, metrics = materialize_and_measure(df, size=size_bytes)
        threshold = df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.fits = (metrics["size"] or 0) <= int(threshold)

    def prefilter(self, rows: DataFrame, join_key: str) -> DataFrame:
        """Semi-join to the lookup if it can be broadcast, else return `rows` unchanged. Use only as an optimization."""
        return (
            rows.join(F.broadcast(self.rows), join_key, "left_semi")
            if self.fits
            else rows
        )

    def added_to(self, rows: DataFrame, join_key: str, spread_by: str) -> DataFrame:
        """Left-join the lookup to `rows`, falling back to a salted join if it is too large to broadcast.

        Salting distributes each key's rows across tasks by a hash of `spread_by`, and scans `rows` twice. Lookup rows
        are replicated only for the salts that occur with their key, so rare keys add no overhead.
        """
        if self.fits:
            return rows.join(F.broadcast(self.rows), join_key, "left")
        salted_df = rows.withColumn(
            "salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS))
        )
        salted_lookup_df = (
            salted_df.select(join_key, "salt")
            .distinct()
            .join(self.rows.hint("merge"), join_key)
        )
        return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and broadcast it if it fits. Otherwise force a sort-merge join, as Spark trusts file sizes."""
    lookup = MaterializedLookup(df)
    return lookup.rows.hint("broadcast" if lookup.fits else "merge")


def sort_into_range_blocks(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition, sort and materialize rows in evenly sized blocks, so a large group spans many partitions.

    Adds `block`, the partition id in ascending sort order, and `serial`, a row id that is consecutive within a block.
    """
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )


def with_preceding_block_totals(
    rows: DataFrame, group: str, combine: Callable = F.sum, **totals: Column
) -> DataFrame:
    """Add each named aggregate, combined over the preceding blocks of the row's non-null group (0 in its first block).

    `rows` must come from `sort_into_range_blocks` with `group` as the first sort column. At most one group then
    crosses each block boundary, so the broadcast table has fewer rows than there are blocks.
    """
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = (
        rows.groupBy(group, "block")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumns({name: combine(name).over(preceding_window) for name in totals})
        .dropna(subset=list(totals))
    )
    joined_df = rows.join(
        F.broadcast(materialize(preceding_totals_df)), [group, "block"], "left"
    )
    return joined_df.withColumns({name: F.coalesce(name, F.lit(0)) for name in totals})


def sample_per_group(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` distinct rows from each non-null group, using a hash of the row.

    Each group is first downsampled map-side to about twice the limit, so no single task receives all of a large group.
    """
    hashed_df = rows.withColumn(
        "draw", hash_to_unit_interval(F.xxhash64(*rows.columns))
    )
    rates_df = hashed_df.groupBy(group).agg(
        ((2 * limit + 20) / F.approx_count_distinct("draw")).alias("rate")
    )
    return (
        hashed_df.join(broadcast_if_small(rates_df), group)
        .filter("draw < rate")
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(group).orderBy("draw"))
        )
        .filter(F.col("place") <= limit)
        .select(*rows.columns)
    )


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / float(1 << 52)

"""Deterministic random sampling with exact sample sizes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.rows import row_hash
from farehouse.sources.scratch import materialize

# Probability that a stratum's cutoff falls outside its waitlist. In that case the job fails rather than undersampling.
_UNDERSAMPLE_PROBABILITY = 1e-20

_COPIES_PER_PIECE = 100_000


def stratified_sample(
    rows: DataFrame, stratum: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample exactly `ceil(fraction * n)` of each stratum's n rows, uniformly and without replacement.

    Each row gets a random key between 0 and 1 from a hash of the seed, its values and its index among its duplicates,
    so the sample is independent of row order and partitioning. The lowest keys are selected without a full sort: keys
    below a lower threshold are accepted, keys above an upper threshold are rejected, and only the waitlist in between,
    roughly the square root of the stratum's size, is ranked (Meng, "Scalable Simple Random Sampling and Stratified
    Sampling", 2013).

    Duplicates are counted by a 128-bit hash, so full rows are materialized only if duplicated or possibly selected.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    columns = rows.columns
    same_stratum = F.expr(f"{stratum} <=> stratum_key")

    def random_key(copy_no: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("row_hash", copy_no), 11) / 2.0**53

    hashes = {
        "row_hash": row_hash(columns, seed),
        "second_hash": row_hash(columns, ~seed),
    }
    hashed = rows.withColumns(hashes)
    duplicate_counts = materialize(
        hashed.groupBy(*hashes).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    eligible = materialize(
        hashed.join(duplicate_counts, list(hashes), "left")
        .fillna(1, ["copies"])
        .join(materialize(_stratum_sample_sizes(rows, stratum, fraction)), same_stratum)
        .filter(F.expr("copies > 1") | (random_key(F.expr("0L")) < F.col("lose_from")))
        .drop("stratum_key", "second_hash")
    )
    deduplicated = eligible.filter("copies = 1").unionByName(
        materialize(eligible.filter("copies > 1").distinct())
    )
    candidates = (
        _explode_copies(deduplicated)
        .withColumn("draw", random_key(F.col("copy_no")))
        .filter("draw < lose_from")
    )

    remaining_expr = "quota - count_if(draw < win_below)"
    waitlist_error = (
        "raise_error('The sample fell outside its waiting list; use another seed')"
    )
    remaining_quotas = candidates.groupBy(
        F.col(stratum).alias("stratum_key"), "quota"
    ).agg(
        F.expr(
            f"if({remaining_expr} >= 0 AND count(1) >= quota, {remaining_expr}, {waitlist_error}) AS open_places"
        )
    )
    waitlist_sample = (
        candidates.filter("draw >= win_below")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(stratum).orderBy("draw", *columns)),
        )
        .join(remaining_quotas.drop("quota"), same_stratum)
        .filter("place <= open_places")
    )
    return (
        candidates.filter("draw < win_below")
        .select(*columns)
        .unionByName(waitlist_sample.select(*columns))
    )


def _stratum_sample_sizes(rows: DataFrame, stratum: str, fraction: float) -> DataFrame:
    ratio = Fraction(str(fraction))
    neg_log_probability = -math.log(_UNDERSAMPLE_PROBABILITY)
    margin = f"(2 * {neg_log_probability}D + sqrt(2 * {neg_log_probability}D * quota))"
    return (
        rows.groupBy(F.col(stratum).alias("stratum_key"))
        .agg(F.count("*").alias("size"))
        .selectExpr(
            "*",
            f"(CAST(size AS decimal(19,0)) * {ratio.numerator} - 1) div {ratio.denominator} + 1 AS quota",
        )
        .selectExpr(
            "stratum_key",
            "quota",
            f"(quota - {margin}) / size AS win_below",
            f"(quota + {margin}) / size AS lose_from",
        )
    )


def _explode_copies(counted: DataFrame) -> DataFrame:
    """Explode each row `copies` times, indexed by `copy_no`. Large counts are split across tasks to avoid skew."""
    unskewed = counted.filter(f"copies <= {_COPIES_PER_PIECE}").selectExpr(
        "*", "0L AS first_copy"
    )
    skewed = (
        counted.filter(f"copies > {_COPIES_PER_PIECE}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, copies - 1, {_COPIES_PER_PIECE}L)) AS first_copy",
        )
        .repartition(
            counted.sparkSession.sparkContext.defaultParallelism,
            "first_copy",
            *counted.columns,
        )
    )
    copy_indices = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_PIECE}, copies) - 1)"
    )
    return unskewed.unionByName(skewed).selectExpr(
        "*", f"explode({copy_indices}) AS copy_no"
    )

"""Order-dependent operations within groups that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return distinct non-null values per group with count (`copies`), running count (`last_place`) and `group_size`.

    Only this histogram is sorted. For amounts, minutes or seconds it stays small regardless of the group's size.
    Each row is weighted by `weight`.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.filter(f"{value} IS NOT NULL")
        .groupBy(*keys, value)
        .agg(F.expr(f"sum({weight}) AS copies"))
        .withColumns(
            {
                "last_place": F.sum("copies").over(running_window),
                "group_size": F.sum("copies").over(group_window),
            }
        )
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate `cumulative_value_counts` to the value at rank `ceil(probability * n)`, without interpolation."""
    ratio = Fraction(str(probability))
    return F.min(
        F.expr(
            f"if(last_place * {ratio.denominator} >= group_size * {ratio.numerator}, {value}, NULL)"
        )
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    **probabilities: float,
) -> DataFrame:
    """Return one row per group with its `group_size` and the named quantiles, e.g. `median=0.5`."""
    quantiles = (
        quantile(value, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        cumulative_value_counts(rows, keys, value, weight)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("group_size"), *quantiles)
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per group, numbered in `rank_col`. Spark applies the limit before the shuffle."""
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k}")


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the previous row's `value` in each group, ordered by `bucket_cols` and then `order_by`.

    Each bucket is sorted independently, and only its last value is carried into the next bucket. Key and bucket
    columns must not be null, and `order_by` must be unique within a bucket.
    """
    rows = materialize(rows)
    boundary_values = (
        rows.groupBy(*keys, *bucket_cols)
        .agg(F.max_by(value, order_by).alias(name))
        .withColumn(
            name, F.lag(name).over(Window.partitionBy(*keys).orderBy(*bucket_cols))
        )
    )
    bucket_window = Window.partitionBy(*keys, *bucket_cols).orderBy(order_by)
    previous = F.when(F.row_number().over(bucket_window) == 1, F.col(name)).otherwise(
        F.lag(value).over(bucket_window)
    )
    return rows.join(boundary_values, [*keys, *bucket_cols]).withColumn(name, previous)

"""Daily distribution drift against a trailing baseline. Drifted data can still pass every quality gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.period import DEFAULT_PERIOD, Period

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
CODES = ("vendor_id", "ratecode_id", "payment_type", "pu_location_id", "do_location_id")

_WIDE_DECIMAL = "decimal(19,0)"


def distribution_drift(
    bronze: DataFrame,
    period: Period = DEFAULT_PERIOD,
    baseline_days: int = 7,
    numeric_cols: Sequence[str] = MEASURES,
    categorical_cols: Sequence[str] = CODES,
) -> DataFrame:
    """Compute `drift` (0 to 1) per pickup date and column against the preceding `baseline_days` within the period.

    Numeric columns use the Kolmogorov-Smirnov distance and ignore nulls. Categorical columns use the total variation
    distance and treat null as a category. Both distances are exact. Drift is null if either sample is empty.

    Trips are scanned once to build a histogram per day and column. Only the histograms are compared and sorted.
    """
    # Bronze stores at most three decimal places, so scaling by 1000 to integers preserves ordering and ties.
    stack_args = [
        f"'{name}', bigint({name} * {1000 if name in numeric_cols else 1}L)"
        for name in (*numeric_cols, *categorical_cols)
    ]
    is_numeric = F.col("column_name").isin(*numeric_cols)
    histograms = (
        bronze.filter(period.contains("tpep_pickup_datetime"))
        .selectExpr(
            "to_date(tpep_pickup_datetime) AS day",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)",
        )
        .groupBy("day", "column_name", "value")
        .agg(
            F.when(is_numeric & F.isnull("value"), 0)
            .otherwise(F.count("*"))
            .alias("copies")
        )
    )
    aligned_histograms = (
        histograms.selectExpr("*", f"explode(sequence(0, {baseline_days})) AS age")
        .groupBy(F.date_add("day", "age").alias("pickup_date"), "column_name", "value")
        .agg(
            F.expr("sum(if(age = 0, copies, 0)) AS own"),
            F.expr("sum(if(age > 0, copies, 0)) AS baseline"),
            F.expr("bool_or(age = 0) AS has_trips"),
        )
    )

    total_window = Window.partitionBy("pickup_date", "column_name")
    cumulative_window = total_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Multiply each sample's counts by the other sample's size to put both proportions over a common denominator.
    scaled_current, scaled_baseline = (
        F.when(is_numeric, F.sum(count_col).over(cumulative_window))
        .otherwise(F.col(count_col))
        .cast(_WIDE_DECIMAL)
        * F.sum(other_col).over(total_window)
        for count_col, other_col in (("own", "baseline"), ("baseline", "own"))
    )
    numerator = F.when(is_numeric, 2 * F.max("gap")).otherwise(F.sum("gap"))
    denominator = 2 * F.sum("own").cast(_WIDE_DECIMAL) * F.sum("baseline")
    return (
        aligned_histograms.withColumn("gap", F.abs(scaled_current - scaled_baseline))
        .groupBy("pickup_date", "column_name")
        .agg(
            F.sum("own").alias("day_values"),
            F.sum("baseline").alias("baseline_values"),
            F.try_divide(numerator.cast("double"), denominator.cast("double")).alias(
                "drift"
            ),
            F.bool_or("has_trips").alias("has_trips"),
        )
        .filter("has_trips")
        .drop("has_trips")
    )

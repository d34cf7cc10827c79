"""Daily extracts that overwrite dates in Bronze. An extract is the set of Bronze trips that share a `run_date`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.money import money_sum
from farehouse.operators.merge import compare_rows
from farehouse.operators.silver import clean_trips
from farehouse.period import ANY_DATE


def list_extract_dates(extracts: DataFrame) -> list[date]:
    return sorted(day for (day,) in extracts.select("run_date").distinct().collect())


def apply_extracts(bronze: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return the Bronze trips that would result from reloading the extracts, without writing anything."""
    is_replaced = F.to_date("tpep_pickup_datetime").isin(list_extract_dates(extracts))
    return bronze.filter(~is_replaced.eqNullSafe(True)).unionByName(
        extracts.drop("run_date")
    )


def clean_extract_trips(extracts: DataFrame) -> DataFrame:
    """Return the clean trips whose pickup date matches their extract's `run_date`."""
    return clean_trips(
        extracts.filter("to_date(tpep_pickup_datetime) = run_date"), ANY_DATE
    )


def diff_extracts(bronze: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per extract, including duplicates. A correction removes and adds one."""
    bronze_with_date = bronze.withColumn("run_date", F.to_date("tpep_pickup_datetime"))
    return (
        compare_rows(
            bronze_with_date.filter(
                F.col("run_date").isin(list_extract_dates(extracts))
            ),
            extracts,
        )
        .groupBy("run_date")
        .agg(
            F.expr("sum(least(old_copies, new_copies)) AS unchanged_rows"),
            F.expr("sum(greatest(old_copies - new_copies, 0)) AS removed_rows"),
            F.expr("sum(greatest(new_copies - old_copies, 0)) AS added_rows"),
            money_sum("total_amount * (new_copies - old_copies)").alias(
                "amount_change"
            ),
        )
    )

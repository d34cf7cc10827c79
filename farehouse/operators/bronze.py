"""Transform raw trip file rows into Bronze trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.conform import rename_by_position, conform
from farehouse.period import Period
from farehouse.tables import BRONZE_TRIPS

DAY_BUCKET = "day_piece"

_BUCKETS_PER_CORE = 4


def conform_trips(raw_trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the 20 trip columns to the Bronze schema, passing through `keep`. An unloadable row fails the job."""
    return conform(raw_trips, BRONZE_TRIPS.columns, keep)


def pickup_days(bronze: DataFrame, period: Period) -> list[date]:
    """Return the distinct pickup dates within the period."""
    days = bronze.filter(period.contains("tpep_pickup_datetime")).select(
        F.to_date("tpep_pickup_datetime")
    )
    return [day for (day,) in days.distinct().collect()]


def cluster_by_day(raw_trips: DataFrame) -> DataFrame:
    """Co-locate rows by pickup date so that each date is written as a few well-sized files.

    Output of `assign_day_buckets` is not counted again and keeps its `day_piece` column.
    """
    if raw_trips.columns == [*BRONZE_TRIPS.columns, DAY_BUCKET]:
        return raw_trips.hint("rebalance", DAY_BUCKET)
    trips, _ = assign_day_buckets(raw_trips)
    return trips.hint("rebalance", DAY_BUCKET).drop(DAY_BUCKET)


def assign_day_buckets(raw_trips: DataFrame) -> tuple[DataFrame, int]:
    """Return the trips with a `day_piece` write bucket based on pickup date, and the total row count.

    Rows are first counted per date, reading only that column, and skewed dates are salted across several buckets. The
    salt is the row position, so even a date of identical rows is split. Scans reproduce their positions on task retry;
    for other DataFrames, the shuffle checksums enabled by `build_session` make Spark recompute the stage.
    """
    trips = rename_by_position(raw_trips, list(BRONZE_TRIPS.columns))
    day_sql = "coalesce(unix_date(to_date(tpep_pickup_datetime)), 0)"
    num_buckets = _BUCKETS_PER_CORE * trips.sparkSession.sparkContext.defaultParallelism
    counts = trips.selectExpr(f"{day_sql} AS day").rollup("day").count()
    # Fewer than `num_buckets` dates can be skewed, so collect only the total and the largest dates to bound the result.
    sizes = dict(counts.orderBy(F.desc("count")).take(num_buckets + 1))
    total_rows = sizes.pop(None, 0)
    bucket_size = sum(sizes.values()) / num_buckets
    skew_cases = [
        f"WHEN {day} THEN {int(size / bucket_size)}"
        for day, size in sizes.items()
        if size >= 2 * bucket_size
    ]
    salt = (
        f"pmod(monotonically_increasing_id(), CASE {day_sql} {' '.join(skew_cases)} ELSE 1 END)"
        if skew_cases
        else "0"
    )
    return trips.selectExpr("*", f"hash({day_sql}, {salt}) AS {DAY_BUCKET}"), total_rows

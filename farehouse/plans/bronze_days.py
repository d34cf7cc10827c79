"""Track trip counts by pickup date for each Bronze partition, so that daily runs can prune partitions.

Extracts are partitioned by run date regardless of their pickup dates, so a partition's name does not indicate which
dates it contains. Parquet statistics do not help either, since Spark ignores them for `timestamp_ntz`. The counts are
committed with the load. Any other job that modifies Bronze trips invalidates them, and the next load recounts all
partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.plans.freshness import FreshnessMarker
from farehouse.sources.warehouse import Transaction
from farehouse.tables import BRONZE_TRIPS

_COUNTS = "bronze/day_counts"
_COUNTS_FRESHNESS = FreshnessMarker("bronze/counted_from", (BRONZE_TRIPS,))


class DayCount(NamedTuple):
    """Trip count per load and pickup date. Dates are ISO strings (empty if null), as bad ones may overflow `date`."""

    load_date: str
    pickup_date: str
    trips: int


def get_current_day_counts(change: Transaction) -> list[DayCount] | None:
    """Return the committed counts, or None if they are missing or stale."""
    if _COUNTS_FRESHNESS.stale_days(change) is None:
        return None
    return [DayCount(*count) for count in change.warehouse.bookmark(_COUNTS)]


def recount(
    change: Transaction, day: date, before: list[DayCount] | None
) -> list[DayCount]:
    """Update the counts after `day` is overwritten. Given the previous counts in `before`, scan only that partition."""
    trips = change.read(BRONZE_TRIPS, with_partition=True)
    counts = []
    if before is not None:
        trips = trips.filter(F.col("load_date") == day)
        counts = [count for count in before if count.load_date != str(day)]
    new_counts = trips.groupBy(
        "load_date", F.to_date("tpep_pickup_datetime").alias("pickup_date")
    ).count()
    counts += [
        DayCount(*row)
        for row in new_counts.select(
            _date_to_string("load_date"), _date_to_string("pickup_date"), "count"
        ).collect()
    ]
    change.bookmarks[_COUNTS] = counts
    _COUNTS_FRESHNESS.mark_current(change)
    return counts


def read_pruned_bronze(
    change: Transaction, pickup_date_filter: Callable[[str], bool]
) -> DataFrame:
    """Read Bronze trips, skipping partitions known to have no pickup date that matches `pickup_date_filter`."""
    counts = get_current_day_counts(change)
    if counts is None:
        return change.read(BRONZE_TRIPS)
    load_dates = sorted(
        {count.load_date for count in counts if pickup_date_filter(count.pickup_date)}
    )
    return (
        change.read(BRONZE_TRIPS, with_partition=True)
        .filter(_date_to_string("load_date").isin(load_dates))
        .drop("load_date")
    )


def _date_to_string(day: str) -> Column:
    return F.expr(f"coalesce(string({day}), '')")

"""Additive aggregates of clean trips, the first step of every mart and most reports.

Counts and sums are partially aggregated on the map side, so even a heavily skewed zone, route or day shuffles only one
row per task. Totals can also be re-aggregated, so late-arriving trips can be merged into stored results exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.money import money_sum

ROUTE_KEYS = ("pulocation_id", "dolocation_id")

# Map each measure to the Silver column that it counts or sums.
_COUNTS = {"trips": "1", "tip_count": "tip_amount"}
_SUMS = {
    "revenue": "total_amount",
    "fares": "fare_amount",
    "miles": "trip_distance",
    "minutes": "trip_duration_minutes",
    "tips": "tip_amount",
}
MEASURES = (*_COUNTS, *_SUMS)


def aggregate_totals(source: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `trips`, `revenue`, `fares`, `miles`, `minutes`, `tips` and `tip_count` by `keys`.

    `source` contains either clean trips or finer-grained totals, which are detected by their `trips` column. Unused
    measures cost nothing, since Spark's column pruning removes them all the way down to the scan.
    """
    columns = source.columns
    if "trips" in columns:
        counts = {name: f"sum({name})" for name in _COUNTS if name in columns}
        sums = {name: name for name in _SUMS if name in columns}
    else:
        counts, sums = {
            name: f"count({column})" for name, column in _COUNTS.items()
        }, _SUMS
    return source.groupBy(*keys).agg(
        *(F.expr(f"{count_expr} AS {name}") for name, count_expr in counts.items()),
        *(money_sum(column).alias(name) for name, column in sums.items()),
    )

"""Joins between trips and the zone lookup.

No broadcast hints are used. Spark broadcasts the lookup if it is below the session's broadcast threshold, and otherwise
shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.staging import fill_unknown


def look_up_zone(
    facts: DataFrame, zones: DataFrame, key: str, how: str = "left", **attributes: str
) -> DataFrame:
    """Add zone attributes, given as `new_name="zone column"`, by joining on the zone id in `key`."""
    lookup = zones.selectExpr(
        f"location_id AS {key}",
        *(f"{sql} AS {name}" for name, sql in attributes.items()),
    )
    return facts.join(lookup, key, how).select(*facts.columns, *attributes)


def with_borough(
    facts: DataFrame, zones: DataFrame, key: str, output_col: str = "borough"
) -> DataFrame:
    """Add the borough of the zone in `key`, defaulting to `Unknown` for unmatched ids."""
    return fill_unknown(
        look_up_zone(facts, zones, key, **{output_col: "borough"}), [output_col]
    )


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone names. Trips with unmatched ids are kept, with null names."""
    trips = look_up_zone(
        trips, zones, "pulocation_id", pickup_borough="borough", pickup_zone="zone"
    )
    return look_up_zone(
        trips, zones, "dolocation_id", dropoff_borough="borough", dropoff_zone="zone"
    )


def join_either_key(
    dimension: DataFrame,
    facts: DataFrame,
    key: str,
    fact_keys: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left join on `key = a OR key = b` and on equal `extra_keys`. A fact that matches both ways appears once.

    Spark can only run the OR condition as a nested loop join. Exploding each fact's distinct keys allows an equi-join.
    """
    exploded_facts = facts.withColumn(
        key, F.explode(F.array_distinct(F.array(*fact_keys)))
    )
    return dimension.join(exploded_facts, [*extra_keys, key], "left")

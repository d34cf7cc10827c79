"""Keeping rows with an unlisted zone id from being published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farehouse.constraints import ConstraintError
from farehouse.operators.checks import find_orphan_keys
from farehouse.sources.warehouse import Transaction
from farehouse.tables import SILVER_ZONES, Table

# Maximum number of zone IDs inlined in the observation. Any other IDs are validated by a join with the full lookup.
_MOST_KNOWN_ZONES = 10_000


def observe_unlisted_zones(
    change: Transaction, table: Table, rows: DataFrame
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects, during the write, the `partitions` that may contain unknown zone IDs.

    Only those partitions need to be reread for `require_listed_zones`. Unlike a join, this never causes a shuffle.
    """
    known_zones = (
        change.read(SILVER_ZONES).select("location_id").dropna().take(_MOST_KNOWN_ZONES)
    )
    zone_ids = ", ".join(str(zone.location_id) for zone in known_zones) or "NULL"
    in_lookup = " AND ".join(f"{key} IN ({zone_ids})" for key in table.zone_keys)
    observation = Observation()
    partitions_expr = (
        f"collect_set(if({in_lookup}, NULL, string({table.partition_by})))"
    )
    return (
        rows.observe(observation, F.expr(f"{partitions_expr} AS partitions")),
        observation,
    )


def require_listed_zones(change: Transaction, table: Table, rows: DataFrame) -> None:
    """Raise `ConstraintError` if any row references a zone ID missing from the Silver zones table.

    Validation is skipped if the warehouse has no Silver zones table to check against.
    """
    if not table.zone_keys or change.state(SILVER_ZONES) is None:
        return
    orphans = find_orphan_keys(
        rows, table.zone_keys, change.read(SILVER_ZONES), "location_id"
    )
    violations = sorted(
        orphans.groupBy("column_name")
        .agg(F.sum("violations"), F.min("location_id"))
        .collect()
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{count} values of {table.name}.{column} are not in the lookup, such as {example_id}"
                for column, count, example_id in violations
            )
        )

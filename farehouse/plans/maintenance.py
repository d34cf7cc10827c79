"""Warehouse maintenance between runs: compaction and integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.operators.checks import (
    Check,
    check_unique_key,
    find_orphan_keys,
    run_checks,
    union_all,
)
from farehouse.sources.batches import rebalance_by_partition
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import CORE_TABLES, SILVER_ZONES, Table


def compact(warehouse: Warehouse, table: Table, min_batches: int = 2) -> None:
    """Compact a fragmented table into one batch of well-sized files, preserving IDs and timestamps."""
    with warehouse.transaction() as change:
        if change.batch_count(table) >= min_batches:
            change.replace(
                table.unconstrained(),
                rebalance_by_partition(table, change.read(table, with_partition=True)),
            )


def verify_integrity(
    warehouse: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Validate stored tables against their declared constraints, unique keys and zone foreign keys.

    Unlike a database, Parquet does not enforce these on write, and jobs such as a quarantine replay bypass
    constraint checks. Returns `table_name`, `check_name`, `violations` and `passed`.
    """
    checks = []
    for table in tables:
        checks += [
            Check(table, f"{rule.column}_{rule.rule}", rule.violated_when)
            for rule in table.constraints
        ]
        unique_keys = dict.fromkeys(
            [table.key, (table.generated_id,) if table.generated_id else ()]
        )
        checks += [check_unique_key(table, key) for key in unique_keys if key]

    foreign_key_results = (
        find_orphan_keys(
            warehouse.read(table),
            table.zone_keys,
            warehouse.read(SILVER_ZONES),
            "location_id",
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "'zones_listed' AS check_name",
            "coalesce(sum(violations), 0) AS violations",
        )
        for table in tables
        if table.zone_keys
    )
    constraint_results = run_checks(checks, warehouse.read).select(
        "table_name", "check_name", "violations"
    )
    return union_all([constraint_results, *foreign_key_results]).selectExpr(
        "*", "violations = 0 AS passed"
    )

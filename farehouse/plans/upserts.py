"""Key-based upserts into warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from farehouse.functions.clock import timestamp_literal
from farehouse.operators.merge import upsert_by_key
from farehouse.operators.zone_releases import (
    check_releases,
    latest_versions,
    filter_valid_releases,
)
from farehouse.plans.zone_keys import require_listed_zones
from farehouse.session import run_concurrently
from farehouse.sources.batches import rebalance_by_partition, list_partition_values
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.tables import (
    SILVER_ZONES,
    UPDATED_AT,
    ZONE_MART,
    ZONE_TEXT_COLUMNS,
    Table,
)

log = logging.getLogger(__name__)

REFUSED_RELEASES = Table(
    "audit.refused_zone_releases",
    {
        "release_date": "date",
        "total_rows": "bigint",
        "null_keys": "bigint",
        "repeated_keys": "bigint",
        "overlong_rows": "bigint",
        UPDATED_AT: "timestamp_ntz",
    },
)

# Merges into the zone mart update only these measure columns; zone names keep their originally inserted values.
ZONE_MEASURES = tuple(
    name
    for name in ZONE_MART.columns
    if name not in (*ZONE_MART.key, *ZONE_TEXT_COLUMNS, UPDATED_AT)
)


def _upsert_rows(
    change: Transaction,
    table: Table,
    target: DataFrame,
    updates: DataFrame,
    columns: Sequence[str] | None,
) -> DataFrame:
    columns = updates.columns if columns is None else columns
    updates = updates.withColumn(UPDATED_AT, timestamp_literal(change.stamp))
    return upsert_by_key(target, updates, table.key, [*columns, UPDATED_AT])


def _replace(change: Transaction, table: Table, rows: DataFrame) -> None:
    require_listed_zones(change, table, change.replace(table, rows).read())


def upsert(
    change: Transaction,
    table: Table,
    updates: DataFrame,
    columns: Sequence[str] | None = None,
) -> None:
    """Insert rows with new keys and update `columns` (by default, all columns in `updates`) for existing keys.

    Only inserted or updated rows get a new `updated_at`, and only inserted rows get a new generated ID. Duplicate keys
    and unknown zones fail the job. For partitioned tables, only partitions with updates are read and rewritten, so a
    key must not move between partitions.
    """
    if table.partition_by:
        updates = materialize(updates)
        affected_partitions = list_partition_values(table, updates)
        merged = _upsert_rows(
            change,
            table,
            change.read_partitions(table, affected_partitions),
            updates,
            columns,
        )
        batch = change.replace_partitions(
            table, rebalance_by_partition(table, merged), affected_partitions
        )
        require_listed_zones(change, table, batch.read())
    else:
        _replace(
            change,
            table,
            _upsert_rows(change, table, change.read(table), updates, columns),
        )


def replace_marts(warehouse: Warehouse, marts: Mapping[Table, DataFrame]) -> None:
    """Replace the marts together. An unlisted zone in one of them raises `ConstraintError`, and none changes."""
    with warehouse.transaction() as change:
        run_concurrently(
            warehouse.spark,
            *(partial(_replace, change, mart, df) for mart, df in marts.items()),
        )


def merge_into(
    warehouse: Warehouse,
    mart: Table,
    updates: DataFrame,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert into a mart in a separate transaction. Returns all resulting rows, each with its `merge_action`.

    An unknown zone fails the job. Only the mart is modified; a later rebuild or refresh recomputes it from Silver.
    """
    with warehouse.transaction() as change:
        merged = materialize(
            _upsert_rows(change, mart, change.read(mart), updates, columns)
        )
        _replace(change, mart, merged)
    return merged


def apply_zone_releases(warehouse: Warehouse, releases: DataFrame) -> DataFrame:
    """Upsert zone lookup releases into the Silver zones and return the written rows with their `release_date`.

    An invalid release is rejected in full and recorded in `audit.refused_zone_releases`; later releases still apply.
    """
    check_results = materialize(check_releases(releases))
    updates = latest_versions(filter_valid_releases(releases, check_results))
    with warehouse.transaction() as change:
        # Skip constraints: incoming rows are already validated, and invalid existing rows should not block a release.
        upsert(change, SILVER_ZONES.unconstrained(), updates)
        rejected_count = change.append(
            REFUSED_RELEASES, check_results.filter("NOT passed")
        ).row_count
    if rejected_count:
        log.warning(
            "Refused %d zone releases; see %s", rejected_count, REFUSED_RELEASES.name
        )
    return updates

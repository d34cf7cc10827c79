"""Jobs for data outside the current period: multi-period backfills and quarantine replay for a wider period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators import rules
from farehouse.operators.silver import clean_trips, unpack_quarantine
from farehouse.period import Period
from farehouse.plans.layers import marts_from_totals, build_totals_table
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    MARTS,
    QUARANTINE,
    SILVER_TRIPS,
    TOTALS_TABLES,
    Table,
)

PERIOD_START = "period_start"


def _to_history_table(table: Table) -> Table:
    return replace(
        table.unconstrained(),
        name=f"history.{table.name.split('.')[1]}",
        columns={PERIOD_START: "date", **table.columns},
        key=(PERIOD_START, *table.key),
        partition_by=table.partition_by or PERIOD_START,
    )


# Maps the Silver trips table and each mart to the history table that stores its backfilled periods.
HISTORY_TABLES = {table: _to_history_table(table) for table in (SILVER_TRIPS, *MARTS)}


def backfill(
    warehouse: Warehouse,
    periods: Sequence[Period],
    *,
    trips: DataFrame | None = None,
    zones: DataFrame | None = None,
) -> None:
    """Backfill the `history` tables with the clean trips and five marts for each period, without quality gates.

    All periods are built in one pass over Bronze. Only the partitions for the requested periods are overwritten.
    """
    periods = sorted(periods)
    if not periods or any(
        later.first <= earlier.last for earlier, later in pairwise(periods)
    ):
        raise ValueError("A backfill needs one or more periods that do not overlap")
    start_dates = [period.first for period in periods]
    when_clauses = (
        f"WHEN pickup_date BETWEEN DATE '{p.first}' AND DATE '{p.last}' THEN DATE '{p.first}'"
        for p in periods
    )

    with warehouse.transaction() as change:
        trips = change.read(BRONZE_TRIPS) if trips is None else trips
        zones = change.read(BRONZE_ZONES) if zones is None else zones
        clean = (
            clean_trips(trips, Period(periods[0].first, periods[-1].last))
            .withColumn(PERIOD_START, F.expr(f"CASE {' '.join(when_clauses)} END"))
            .filter(f"{PERIOD_START} IS NOT NULL")
        )
        days = [day for period in periods for day in period.days()]
        clean = change.replace_partitions(
            HISTORY_TABLES[SILVER_TRIPS], clean, days
        ).read()

        spark = warehouse.spark
        group_cols = [PERIOD_START]
        route_totals, hour_totals = run_concurrently(
            spark,
            *(
                partial(materialize, build_totals_table(table, clean, group_cols))
                for table in TOTALS_TABLES
            ),
        )
        marts = marts_from_totals(
            route_totals,
            hour_totals,
            zones.withColumn(PERIOD_START, F.explode(F.lit(start_dates))),
            group_cols,
        )
        writes = (
            partial(change.replace_partitions, HISTORY_TABLES[mart], df, start_dates)
            for mart, df in marts.items()
        )
        run_concurrently(spark, *writes)


def replay_quarantine(warehouse: Warehouse, period: Period) -> DataFrame:
    """Move quarantined trips that are valid under a wider period into Silver, and return the written rows.

    Both tables are updated atomically, so the replay is idempotent. Zone IDs are not validated against the lookup, and
    the marts remain stale until Gold is rebuilt or refreshed.
    """
    with warehouse.transaction() as change:
        quarantine = change.read(QUARANTINE)
        out_of_period = F.col("issue_type") == rules.OUTSIDE_PERIOD
        candidates = unpack_quarantine(quarantine.filter(out_of_period))
        still_rejected = candidates.filter(
            F.coalesce(rules.is_rejected(period), F.lit(True))
        )
        remaining = quarantine.filter(~out_of_period).unionByName(
            still_rejected.select(*quarantine.columns)
        )
        replayed_batch, _ = run_concurrently(
            warehouse.spark,
            lambda: change.append(
                SILVER_TRIPS.unconstrained(), clean_trips(candidates, period)
            ),
            lambda: change.replace(QUARANTINE, remaining),
        )
    return replayed_batch.read()

"""Jobs for late-arriving trips: file uploads and reissued daily extracts for periods that are already loaded."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators import late_files
from farehouse.operators.marts import (
    marts_from_totals,
    filter_affected_rows,
    build_totals_table,
)
from farehouse.operators.merge import match_offered_rows
from farehouse.operators.reissues import list_extract_dates
from farehouse.operators.totals import ROUTE_KEYS
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans.freshness import GOLD_FRESHNESS
from farehouse.plans.layers import replace_gold
from farehouse.plans.upserts import upsert
from farehouse.session import run_concurrently
from farehouse.sources.batches import rebalance_by_partition
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.tables import (
    BRONZE_TIMESTAMP_COLUMNS,
    BRONZE_TRIPS,
    DAILY_MART,
    HOUR_TOTALS,
    HOURLY_MART,
    ROUTE_MART,
    ROUTE_TOTALS,
    SILVER_FILES,
    SILVER_TRIPS,
    SILVER_ZONES,
    TOTALS_TABLES,
    UPDATED_AT,
    Table,
)

log = logging.getLogger(__name__)

REFUSED_FILES = Table(
    "audit.refused_files",
    {"file_id": "bigint", "unloadable_rows": "bigint", UPDATED_AT: "timestamp_ntz"},
)

# A totals table with more batches than this is re-aggregated to one row per key.
_MAX_TOTALS_BATCHES = 16


def _filter_loadable_files(change: Transaction, uploads: DataFrame) -> DataFrame:
    """Return the Bronze trips from fully loadable files, and record rejected files in `audit.refused_files`."""
    conformed = late_files.conform_uploads(uploads)
    rejected_batch = change.append(
        REFUSED_FILES, late_files.find_unloadable_files(conformed)
    )
    if rejected_batch.row_count:
        log.warning(
            "Refused %d late files; see %s",
            rejected_batch.row_count,
            REFUSED_FILES.name,
        )
    return late_files.exclude_files(conformed, rejected_batch.read())


def append_late_files(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Append uploaded files to Bronze, all-or-nothing per file. Returns the appended rows with their `file_id`."""
    with warehouse.transaction() as change:
        trips = _filter_loadable_files(change, uploads)
        change.append(BRONZE_TRIPS, rebalance_by_partition(BRONZE_TRIPS, trips))
    return trips


def merge_late_trips(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Deduplicate trips from loadable files and insert those not already in Bronze, making redelivery idempotent.

    Returns each distinct incoming trip with its row count in Bronze (`old_copies`) and in the uploads (`new_copies`).
    """
    with warehouse.transaction() as change:
        incoming = _filter_loadable_files(change, uploads).drop("file_id")
        matched = materialize(
            match_offered_rows(
                change.read(BRONZE_TRIPS), incoming, probe=BRONZE_TIMESTAMP_COLUMNS
            )
        )
        change.append(
            BRONZE_TRIPS,
            rebalance_by_partition(BRONZE_TRIPS, matched.filter("old_copies = 0")),
        )
    return matched


def reload_days(
    warehouse: Warehouse, extracts: DataFrame, days: Iterable[date] | None = None
) -> list[date]:
    """Overwrite daily Bronze partitions with their extracts and return the reloaded dates.

    `extracts` holds Bronze trips whose `run_date` identifies the target partition. By default, all its dates are
    reloaded. No other partition is read or written. Requesting a date with no rows raises `ValueError`, since an empty
    extract is far more likely to be a failed export than a day without trips.
    """
    available_days = set(list_extract_dates(extracts))
    if days is not None:
        days = set(days)
        if missing_days := sorted(days - available_days):
            raise ValueError(
                f"The extract is empty for {', '.join(map(str, missing_days))}"
            )
        extracts = extracts.filter(F.col("run_date").isin(*days))
    days = sorted(available_days if days is None else days)
    with warehouse.transaction() as change:
        change.replace_partitions(
            BRONZE_TRIPS, extracts.withColumnRenamed("run_date", "load_date"), days
        )
    return days


def add_to_totals(change: Transaction, table: Table, trips: DataFrame) -> DataFrame:
    """Aggregate clean trips, append the result to a totals table, and return only the new aggregates."""
    new_totals = change.append(table, build_totals_table(table, trips)).read()
    if change.batch_count(table) > _MAX_TOTALS_BATCHES:
        change.replace(table, build_totals_table(table, change.read(table)))
    return new_totals


def refresh_with_late_files(
    warehouse: Warehouse,
    uploads: DataFrame,
    register: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Append clean trips from accepted files to Silver and refresh all five marts. Returns the appended trips.

    The marts match a full rebuild, but the cost scales only with the new trips: they are added to the stored totals
    without scanning existing trips. Gold is fully rebuilt only if another job has modified the Silver trips or a mart
    since it was last built. Previously processed files are skipped.
    """
    conformed = late_files.conform_uploads(uploads)
    with warehouse.transaction() as change:
        gold_is_current = GOLD_FRESHNESS.stale_days(change) == set()
        accepted = late_files.get_accepted_files(
            conformed, register, change.read(SILVER_ZONES), period
        )
        new_files = change.append(
            SILVER_FILES,
            accepted.join(change.read(SILVER_FILES), "file_id", "left_anti"),
        ).read()
        trips = late_files.get_clean_trips_for_files(
            conformed, new_files.select("file_id"), period
        )
        trips = change.append(
            SILVER_TRIPS, rebalance_by_partition(SILVER_TRIPS, trips)
        ).read()
        if gold_is_current:
            _update_gold_incrementally(change, trips)
        else:
            replace_gold(change)
    return trips


def _update_gold_incrementally(change: Transaction, trips: DataFrame) -> None:
    route_deltas, hour_deltas = run_concurrently(
        change.spark,
        *(partial(add_to_totals, change, table, trips) for table in TOTALS_TABLES),
    )
    marts = marts_from_totals(
        change.read(ROUTE_TOTALS), change.read(HOUR_TOTALS), change.read(SILVER_ZONES)
    )
    # The payment and zone marts are upserted in full: any trip changes every payment share, and zones may be renamed.
    marts[DAILY_MART] = filter_affected_rows(
        marts[DAILY_MART], DAILY_MART, hour_deltas, ["pickup_date"]
    )
    marts[HOURLY_MART] = filter_affected_rows(
        marts[HOURLY_MART], HOURLY_MART, hour_deltas, ["pickup_hour"]
    )
    marts[ROUTE_MART] = filter_affected_rows(
        marts[ROUTE_MART], ROUTE_MART, route_deltas, ROUTE_KEYS
    )
    run_concurrently(
        change.spark,
        *(partial(upsert, change, table, df) for table, df in marts.items()),
    )
    GOLD_FRESHNESS.mark_current(change)

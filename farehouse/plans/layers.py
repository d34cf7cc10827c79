"""Jobs that build the Bronze, Silver and Gold layers. Each can run independently.

A job reads its input from the stored upstream layer unless DataFrames are passed in.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.constraints import ConstraintError
from farehouse.functions.identifiers import run_id_for
from farehouse.operators.bronze import (
    DAY_BUCKET,
    cluster_by_day,
    pickup_days,
    assign_day_buckets,
    conform_trips,
)
from farehouse.operators.checks import check_unique_key, run_checks
from farehouse.operators.conform import conform
from farehouse.operators.marts import marts_from_totals, build_totals_table
from farehouse.operators.silver import (
    clean_trips,
    build_quarantine_rows,
    unpack_quarantine,
)
from farehouse.operators.staging import normalize_trips, normalize_zones
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans import bronze_days
from farehouse.plans.auditing import MAX_AUDIT_BATCHES, StageAttempt, audited
from farehouse.plans.freshness import GOLD_FRESHNESS, SILVER_FRESHNESS
from farehouse.plans.maintenance import compact
from farehouse.plans.zone_keys import require_listed_zones, observe_unlisted_zones
from farehouse.session import run_concurrently
from farehouse.sources.batches import Batch, rebalance_by_partition
from farehouse.sources.files import scan_csv, scan_parquet
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.tables import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    CORE_TABLES,
    DAILY_MART,
    HOUR_TOTALS,
    LOAD_AUDIT,
    LOAD_COUNTS,
    MARTS,
    QUARANTINE,
    ROUTE_MART,
    ROUTE_TOTALS,
    SILVER_TABLES,
    SILVER_FILES,
    SILVER_TRIPS,
    SILVER_ZONES,
    STREAMED_TOTALS,
    TOTALS_TABLES,
    UPDATED_AT,
    Table,
)

STAGED_TRIPS = "trips.parquet"
STAGED_ZONES = "zones.csv"

LAST_ATTEMPT_BEFORE_SETUP = "setup/last_audit_id"
_SILVER_PERIOD = "silver/period"


def stage_inputs(
    warehouse: Warehouse, trips_file: str | None = None, zones_file: str | None = None
) -> None:
    """Normalize the raw trips (Parquet) and zone lookup (CSV) and write them to staging. Either may be omitted."""
    spark, jobs = warehouse.spark, []
    if trips_file:
        jobs.append(
            lambda: warehouse.stage(
                normalize_trips(scan_parquet(spark, trips_file)), STAGED_TRIPS
            )
        )
    if zones_file:
        jobs.append(
            lambda: warehouse.stage(
                normalize_zones(scan_csv(spark, zones_file)), STAGED_ZONES
            )
        )
    run_concurrently(spark, *jobs)


def read_staged_trips(warehouse: Warehouse) -> DataFrame:
    return scan_parquet(warehouse.spark, warehouse.staged_path(STAGED_TRIPS))


def read_staged_zones(warehouse: Warehouse) -> DataFrame:
    return scan_csv(warehouse.spark, warehouse.staged_path(STAGED_ZONES))


def set_up(warehouse: Warehouse) -> None:
    """Create missing tables and truncate Silver and Gold. Bronze and the audit trail are preserved."""
    warehouse.create(*CORE_TABLES)
    with warehouse.transaction() as change:
        change.truncate(
            *SILVER_TABLES, SILVER_FILES, *MARTS, *TOTALS_TABLES, STREAMED_TOTALS
        )
        change.bookmarks[LAST_ATTEMPT_BEFORE_SETUP] = change.next_id(LOAD_AUDIT) - 1


def load_bronze(
    warehouse: Warehouse,
    run_id: str | None = None,
    *,
    trips: DataFrame | None = None,
    zones: DataFrame | None = None,
    append_trips: bool = False,
    append_zones: bool = False,
) -> int:
    """Load the staged files into the typed Bronze tables and return the number of trips loaded.

    The load fails for both tables if any trip is unloadable, a zone has a null or duplicate ID or exceeds a length
    limit, or the source and written trip counts differ.
    This is the only shuffle of full trip rows in a run: Silver inherits Bronze's clustering by day.
    """
    with audited(warehouse, "bronze_load", run_id) as attempt:
        change = attempt.change
        trips = read_staged_trips(warehouse) if trips is None else trips
        zones = conform(
            read_staged_zones(warehouse) if zones is None else zones,
            BRONZE_ZONES.columns,
        )

        def load_trips() -> tuple[int, int]:
            write = change.append if append_trips else change.replace
            bucketed, source_rows = assign_day_buckets(trips)
            return (
                source_rows,
                write(
                    BRONZE_TRIPS,
                    conform_trips(cluster_by_day(bucketed), keep=[DAY_BUCKET]),
                )
                .read()
                .count(),
            )

        def load_zones() -> None:
            write = change.append if append_zones else change.replace
            write(BRONZE_ZONES, zones)
            _require_unique_key(change, BRONZE_ZONES)

        (source_rows, loaded_rows), _ = run_concurrently(
            warehouse.spark, load_trips, load_zones
        )
        _reconcile_load_counts(attempt, source_rows, loaded_rows)
        attempt.rows_affected = loaded_rows
    return attempt.rows_affected


def load_day(
    warehouse: Warehouse, run_id: str | None = None, *, extracts: DataFrame, day: date
) -> int:
    """Overwrite one Bronze partition with the raw trips whose `run_date` is `day`. Returns Bronze's total trip count.

    An unloadable trip, an empty extract or a row count mismatch fails the load. No other partition is rewritten.
    """
    with audited(
        warehouse, "bronze_load", run_id
    ) as attempt, SILVER_FRESHNESS.tracking(attempt.change) as affected_days:
        change = attempt.change
        source = extracts.filter(F.col("run_date") == day).withColumnRenamed(
            "run_date", "load_date"
        )
        if not (source_rows := source.count()):
            raise ValueError(f"The extract is empty for {day}")
        old_trips = change.read_partitions(BRONZE_TRIPS, [day])
        old_counts = bronze_days.get_current_day_counts(change)
        change.replace_partitions(
            BRONZE_TRIPS, conform_trips(source, keep=["load_date"]), [day]
        )
        new_trips = change.read_partitions(BRONZE_TRIPS, [day])
        counts, pickup_dates = run_concurrently(
            warehouse.spark,
            partial(bronze_days.recount, change, day, old_counts),
            partial(
                pickup_days, old_trips.unionByName(new_trips), _silver_period(warehouse)
            ),
        )
        _reconcile_load_counts(
            attempt,
            source_rows,
            sum(count.trips for count in counts if count.load_date == str(day)),
        )
        attempt.rows_affected = sum(count.trips for count in counts)
        affected_days.update(pickup_dates)
    return attempt.rows_affected


def build_silver(
    warehouse: Warehouse,
    run_id: str | None = None,
    period: Period = DEFAULT_PERIOD,
    *,
    trips: DataFrame | None = None,
    zones: DataFrame | None = None,
    only_stale: bool = False,
) -> int:
    """Rebuild the zones, clean trips and quarantine tables from Bronze, and return the number of clean trips.

    If a clean trip violates a constraint or references an unknown zone, the build fails and all three tables are left
    unchanged. With `only_stale`, dates known to be up to date are skipped. The result matches a full rebuild.
    """
    use_stored_bronze = trips is None and zones is None
    with audited(warehouse, "silver_transform", run_id) as attempt:
        change = attempt.change
        stale_days = (
            SILVER_FRESHNESS.stale_days(change)
            if only_stale and use_stored_bronze
            else None
        )
        if stale_days is None:
            trips = (
                change.read(BRONZE_TRIPS)
                if trips is None
                else rebalance_by_partition(BRONZE_TRIPS, trips)
            )
            zones = change.read(BRONZE_ZONES) if zones is None else zones
            attempt.rows_affected, rejected_count = _replace_silver(
                change, period, trips, zones
            )
        else:
            attempt.rows_affected, rejected_count = _update_silver(
                change, period, stale_days
            )
        change.truncate(SILVER_FILES)
        change.bookmarks[_SILVER_PERIOD] = str(period)
        if use_stored_bronze:
            SILVER_FRESHNESS.mark_current(change)
        attempt.message = (
            f"Kept {attempt.rows_affected} clean trips and quarantined {rejected_count}"
        )
    return attempt.rows_affected


def build_gold(
    warehouse: Warehouse, run_id: str | None = None, *, only_stale: bool = False
) -> int:
    """Atomically rebuild the five marts from the stored Silver tables and return their total row count.

    With `only_stale`, trips are not rescanned for dates whose totals are known to be up to date.
    """
    with audited(warehouse, "gold_build", run_id) as attempt:
        stale_days = GOLD_FRESHNESS.stale_days(attempt.change) if only_stale else None
        attempt.rows_affected = replace_gold(attempt.change, stale_days)
        attempt.message = f"Built {len(MARTS)} marts"
    return attempt.rows_affected


def replace_gold(change: Transaction, days: set[date] | None = None) -> int:
    """Aggregate Silver trips, optionally only for `days`, into the two totals tables and derive the marts from them.

    Returns the total row count of the marts. Raises `ConstraintError` if a route references an unknown zone.
    """
    trips = (
        change.read(SILVER_TRIPS)
        if days is None
        else change.read_partitions(SILVER_TRIPS, days)
    )

    def rebuild_totals(table: Table) -> None:
        totals = build_totals_table(table, trips)
        if days is not None:
            totals = totals.unionByName(
                change.read(table).filter(~F.col("pickup_date").isin(*days))
            )
        change.replace(table, totals)

    run_concurrently(
        change.spark, *(partial(rebuild_totals, table) for table in TOTALS_TABLES)
    )
    marts = marts_from_totals(
        change.read(ROUTE_TOTALS), change.read(HOUR_TOTALS), change.read(SILVER_ZONES)
    )
    if days is not None:
        is_affected = F.col("summary_date").isin(*days)
        unchanged_rows = change.read(DAILY_MART).filter(~is_affected).drop(UPDATED_AT)
        marts[DAILY_MART] = (
            marts[DAILY_MART].filter(is_affected).unionByName(unchanged_rows)
        )
    batches = run_concurrently(
        change.spark,
        *(partial(change.replace, table, df) for table, df in marts.items()),
    )
    require_listed_zones(change, ROUTE_MART, change.read(ROUTE_MART))
    change.truncate(STREAMED_TOTALS)
    GOLD_FRESHNESS.mark_current(change)
    return sum(batch.row_count for batch in batches)


def build_silver_and_gold(
    warehouse: Warehouse,
    run_id: str | None = None,
    period: Period = DEFAULT_PERIOD,
    **bronze: DataFrame,
) -> None:
    """Rebuild Silver and Gold under one run ID, without quality gates. Forwards `trips` and `zones` to `build_silver`."""
    run_id = run_id or run_id_for(None)
    build_silver(warehouse, run_id, period, **bronze)
    build_gold(warehouse, run_id)


def _require_unique_key(change: Transaction, table: Table) -> None:
    duplicate_count = (
        run_checks([check_unique_key(table)], change.read).first().violations
    )
    if duplicate_count:
        raise ConstraintError(
            f"{duplicate_count} values of {', '.join(table.key)} would repeat in {table.name}"
        )


def _reconcile_load_counts(
    attempt: StageAttempt, source_rows: int, loaded_rows: int
) -> None:
    attempt.message = f"Stored {loaded_rows} of the source's {source_rows} trips"
    if loaded_rows != source_rows:
        raise ConstraintError(attempt.message)
    compact(attempt.change.warehouse, LOAD_COUNTS, MAX_AUDIT_BATCHES)
    counts = {
        "audit_id": attempt.audit_id,
        "source_rows": source_rows,
        "loaded_rows": loaded_rows,
    }
    attempt.change.append_records(LOAD_COUNTS, [counts])


def _silver_period(warehouse: Warehouse) -> Period:
    return Period.parse(warehouse.bookmark(_SILVER_PERIOD) or str(DEFAULT_PERIOD))


def _write_clean_trips(
    change: Transaction, clean: DataFrame, days: set[date] | None = None
) -> Batch:
    """Replace Silver's trips, or only the given dates'. A trip with an unlisted zone raises."""
    clean, observation = observe_unlisted_zones(change, SILVER_TRIPS, clean)
    batch = (
        change.replace(SILVER_TRIPS, clean)
        if days is None
        else change.replace_partitions(SILVER_TRIPS, clean, days)
    )
    require_listed_zones(
        change,
        SILVER_TRIPS,
        change.read_partitions(SILVER_TRIPS, observation.get["partitions"]),
    )
    return batch


def _replace_silver(
    change: Transaction, period: Period, trips: DataFrame, zones: DataFrame
) -> tuple[int, int]:
    """Fully rebuild Silver and return the clean and rejected trip counts."""
    change.replace(SILVER_ZONES, zones)
    clean_batch, rejected_batch = run_concurrently(
        change.spark,
        lambda: _write_clean_trips(change, clean_trips(trips, period)),
        lambda: change.replace(QUARANTINE, build_quarantine_rows(trips, period)),
    )
    return clean_batch.row_count, rejected_batch.row_count


def _update_silver(
    change: Transaction, period: Period, stale_days: set[date]
) -> tuple[int, int]:
    """Incrementally update Silver and return the total clean and rejected trip counts.

    Reprocesses stale dates, dates added to or removed from the period, and trips outside the period. Only the Bronze
    partitions containing those trips are read.
    """
    days = stale_days | (
        set(period.days()) ^ set(_silver_period(change.warehouse).days())
    )
    pickup_col = "tpep_pickup_datetime"
    out_of_period = f"{pickup_col} IS NULL OR NOT {period.contains(pickup_col)}"
    is_affected = F.expr(
        " OR ".join(
            [
                out_of_period,
                *(Period(day, day).contains(pickup_col) for day in sorted(days)),
            ]
        )
    )
    rebuild_days = set(map(str, days))
    unchanged_days = {str(day) for day in period.days() if day not in days}
    trips_to_clean = bronze_days.read_pruned_bronze(
        change, lambda day: day in rebuild_days
    ).filter(is_affected)
    trips_to_validate = bronze_days.read_pruned_bronze(
        change, lambda day: day not in unchanged_days
    ).filter(is_affected)
    still_rejected = unpack_quarantine(change.read(QUARANTINE), [pickup_col]).filter(
        ~is_affected
    )
    quarantine = still_rejected.unionByName(
        build_quarantine_rows(trips_to_validate, period), allowMissingColumns=True
    )
    unchanged_count = _count_silver_excluding_days(change, days)
    with GOLD_FRESHNESS.tracking(change) as affected_days:
        clean_batch, rejected_batch = run_concurrently(
            change.spark,
            lambda: _write_clean_trips(
                change, clean_trips(trips_to_clean, period), days
            ),
            lambda: change.replace(QUARANTINE, quarantine),
        )
        affected_days.update(days)
    return unchanged_count + clean_batch.row_count, rejected_batch.row_count


def _count_silver_excluding_days(change: Transaction, days: set[date]) -> int:
    """Count the Silver trips outside `days`, using up-to-date totals where available to avoid scanning trips."""
    stale_days = GOLD_FRESHNESS.stale_days(change)
    if stale_days is None:
        return (
            change.read(SILVER_TRIPS).filter(~F.col("pickup_date").isin(*days)).count()
        )
    aggregated = (
        change.read(HOUR_TOTALS)
        .filter(~F.col("pickup_date").isin(*stale_days, *days))
        .select("trips")
    )
    unaggregated = change.read_partitions(SILVER_TRIPS, stale_days - days).selectExpr(
        "1L AS trips"
    )
    return (
        aggregated.unionByName(unaggregated)
        .selectExpr("coalesce(sum(trips), 0)")
        .first()[0]
    )

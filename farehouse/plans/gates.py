"""Data quality gates: checks on a stored layer that must all pass before the next layer is built."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.functions.identifiers import run_id_for
from farehouse.operators.checks import (
    Check,
    check_min_support,
    check_non_negative,
    check_not_empty,
    check_not_null,
    check_range,
    check_unique_key,
    run_checks,
)
from farehouse.operators.marts import MIN_ROUTE_TRIPS
from farehouse.plans.auditing import MAX_AUDIT_BATCHES, audited
from farehouse.plans.maintenance import compact
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import (
    BRONZE_TIMESTAMP_COLUMNS,
    BRONZE_TRIPS,
    BRONZE_ZONES,
    DAILY_MART,
    HOURLY_MART,
    MARTS,
    PAYMENT_MART,
    ROUTE_MART,
    SILVER_TRIPS,
    SILVER_ZONES,
    Table,
)

# One row per check per gate attempt, whether it passed or failed.
GATE_RESULTS = Table(
    "audit.gate_results",
    {
        "audit_id": "bigint",
        "check_no": "int",
        "table_name": "string",
        "check_name": "string",
        "rows_checked": "bigint",
        "violations": "bigint",
        "passed": "boolean",
    },
    key=("audit_id", "check_no"),
)


class QualityGateError(ValueError):
    """Raised when a quality gate check finds violations."""


@dataclass(frozen=True)
class QualityGate:
    """An audited stage that runs data quality checks and records the total row count of the `counted` tables."""

    stage: str
    counted: tuple[Table, ...]
    checks: tuple[Check, ...]

    def report(self, warehouse: Warehouse) -> DataFrame:
        return run_checks(self.checks, warehouse.read)

    def enforce(self, warehouse: Warehouse, run_id: str | None = None) -> None:
        """Run all checks and store the results, then fail the stage on the first failed check."""
        compact(warehouse, GATE_RESULTS, MAX_AUDIT_BATCHES)
        with audited(warehouse, self.stage, run_id) as attempt:
            results = sorted(
                self.report(warehouse).collect(), key=lambda result: result.check_no
            )
            with warehouse.transaction() as change:
                change.append_records(
                    GATE_RESULTS,
                    [{"audit_id": attempt.audit_id, **row.asDict()} for row in results],
                )
            for row in results:
                if not row.passed:
                    raise QualityGateError(
                        f"Check {row.check_name} on {row.table_name} found {row.violations} violation(s)"
                    )
            row_counts = {row.table_name: row.rows_checked for row in results}
            attempt.rows_affected = sum(
                row_counts[table.name] for table in self.counted
            )
            attempt.message = f"Passed {len(results)} checks"


BRONZE_GATE = QualityGate(
    "bronze_validation",
    counted=(BRONZE_TRIPS,),
    checks=(
        check_not_empty(BRONZE_TRIPS),
        check_not_empty(BRONZE_ZONES),
        check_not_null(BRONZE_TRIPS, "timestamps_not_null", *BRONZE_TIMESTAMP_COLUMNS),
    ),
)

SILVER_GATE = QualityGate(
    "silver_validation",
    counted=(SILVER_TRIPS,),
    checks=(
        check_not_empty(SILVER_TRIPS),
        check_not_empty(SILVER_ZONES),
        check_non_negative(SILVER_TRIPS, "total_amount"),
        check_non_negative(SILVER_TRIPS, "trip_distance"),
        check_unique_key(SILVER_ZONES),
    ),
)

GOLD_GATE = QualityGate(
    "gold_validation",
    counted=MARTS,
    checks=(
        *map(check_not_empty, MARTS),
        check_range(PAYMENT_MART, "percentage_in_range", "percentage_of_total", 0, 100),
        check_min_support(ROUTE_MART, "trip_count", MIN_ROUTE_TRIPS),
        check_unique_key(DAILY_MART),
        check_unique_key(HOURLY_MART),
    ),
)


def enforce_all_gates(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Run the Bronze, Silver and Gold quality gates in order under one run ID."""
    run_id = run_id or run_id_for(None)
    for gate in (BRONZE_GATE, SILVER_GATE, GOLD_GATE):
        gate.enforce(warehouse, run_id)

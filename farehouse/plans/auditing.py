"""Record every stage attempt in `audit.load_audit`."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.functions.clock import utc_now
from farehouse.functions.identifiers import run_id_for
from farehouse.operators.audit import (
    DEFAULT_MESSAGE,
    MAX_ERROR_LENGTH,
    STAGES,
    aggregate_attempts,
)
from farehouse.plans.maintenance import compact
from farehouse.sources.catalog import register_views
from farehouse.sources.warehouse import Transaction, Warehouse
from farehouse.tables import FAILED, LOAD_AUDIT, STARTED, SUCCESS

log = logging.getLogger(__name__)

# Compaction threshold for the audit table, which gains one file per attempt.
MAX_AUDIT_BATCHES = 32


class StageError(RuntimeError):
    """Raised when a stage fails. Its tables are unchanged, and the error is recorded in the audit table."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"{stage} failed: {reason}")
        self.stage = stage


@dataclass
class StageAttempt:
    """State of a running stage: its write transaction and the values for its audit row."""

    audit_id: int
    change: Transaction
    rows_affected: int = 0
    message: str = DEFAULT_MESSAGE


@contextmanager
def audited(
    warehouse: Warehouse, stage: str, run_id: str | None = None
) -> Iterator[StageAttempt]:
    """Run a block as one attempt at `stage`. Without a `run_id`, it counts as a run of its own, started by hand.

    The STARTED row is published first, so it outlives a crash. SUCCESS is published in the same transaction as the
    stage's tables, so the two cannot disagree. Any error becomes a FAILED row and is raised again as `StageError`.
    """
    compact(warehouse, LOAD_AUDIT, MAX_AUDIT_BATCHES)
    with warehouse.transaction() as txn:
        audit_row = {
            "audit_id": txn.next_id(LOAD_AUDIT),
            "run_id": run_id or run_id_for(None),
            "stage": stage,
            "object_name": STAGES[stage],
            "rows_affected": 0,
            "status": STARTED,
            "started_at": utc_now(),
        }
        started_batch = txn.append_records(LOAD_AUDIT, [audit_row])
    log.info("%s started in run %s", stage, audit_row["run_id"])

    def record_outcome(txn: Transaction, **outcome) -> None:
        txn.append_records(
            LOAD_AUDIT,
            [{**audit_row, **outcome, "finished_at": utc_now()}],
            instead_of=started_batch,
        )

    try:
        with warehouse.transaction() as txn:
            attempt = StageAttempt(audit_row["audit_id"], txn)
            yield attempt
            record_outcome(
                txn,
                status=SUCCESS,
                rows_affected=attempt.rows_affected,
                message=attempt.message,
            )
    except Exception as error:
        reason = (str(error) or type(error).__name__)[:MAX_ERROR_LENGTH]
        with warehouse.transaction() as txn:
            record_outcome(txn, status=FAILED, message=reason)
        log.error("%s failed: %s", stage, reason)
        raise StageError(stage, reason) from error
    log.info(
        "%s succeeded with %d rows: %s", stage, attempt.rows_affected, attempt.message
    )


def import_attempts(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge a stage event log into the audit table, register it as the `audit.load_audit` view, and return it.

    Invalid attempts are imported as is. Attempts are upserted on `audit_id`, so a log can be re-imported after it
    grows. Use a separate warehouse for a log whose IDs are assigned independently.
    """
    attempts = aggregate_attempts(events)
    if warehouse.state(LOAD_AUDIT):
        attempts = attempts.unionByName(
            warehouse.read(LOAD_AUDIT).join(attempts, "audit_id", "left_anti")
        )
    audit_df = warehouse.replace(LOAD_AUDIT.unconstrained(), attempts)
    register_views(warehouse, [LOAD_AUDIT.name])
    return audit_df

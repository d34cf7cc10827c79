"""Reports on scheduled job runs and their stage-level audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import operations
from farehouse.plans.auditing import import_attempts
from farehouse.queries.inputs import Inputs
from farehouse.sources.warehouse import Warehouse


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audit events to one row per attempt, including invalid attempts, exposed as `audit.load_audit`."""
    return import_attempts(
        Warehouse.temporary(spark), Inputs(spark, data_dir).table("audit_events")
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheduled run's start and end in Jakarta time, duration, actual status and stage to resume from."""
    sources = Inputs(spark, data_dir)
    return operations.run_report(sources.table("job_runs"), sources.attempts())


def run_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration, row count, retries and status per run and stage, in Jakarta time."""
    return operations.stage_report(Inputs(spark, data_dir).attempts())


def recent_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started attempts."""
    return operations.recent_attempts(Inputs(spark, data_dir).attempts())


def audit_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unmatched or unknown events, attempts and runs in the audit log."""
    sources = Inputs(spark, data_dir)
    return operations.check_audit_log(
        sources.table("audit_events"), sources.table("job_runs")
    )


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each stage fails, how often it succeeds on retry, and how long it takes."""
    return operations.stage_reliability(Inputs(spark, data_dir).attempts())


def run_row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's loaded row count with the previous run of the same feed."""
    sources = Inputs(spark, data_dir)
    return operations.row_count_drift(sources.table("job_runs"), sources.attempts())

"""End-to-end pipeline runs through the six audited stages, from raw files or a daily extract."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farehouse.analytics.operations import REPORT_TIME_ZONE, stage_report
from farehouse.functions.identifiers import run_id_for
from farehouse.operators.audit import STAGES, stage_order
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans import layers
from farehouse.plans.business_report import publish_business_report
from farehouse.plans.gates import BRONZE_GATE, GOLD_GATE, SILVER_GATE
from farehouse.sources.warehouse import Warehouse
from farehouse.tables import CORE_TABLES, FAILED, LOAD_AUDIT, LOAD_COUNTS, SUCCESS

log = logging.getLogger(__name__)

RAW_TRIPS_FILE = "raw_trips.parquet"
RAW_ZONES_FILE = "raw_zones.csv"

_WRITING_STAGES = ("bronze_load", "silver_transform", "gold_build")
_LATEST_START = "run/latest_start"


class ResumeError(ValueError):
    """Raised when a run is resumed with a different period or input paths than its completed stages used."""


@dataclass(frozen=True)
class RunSummary:
    """Summary of a single run attempt. Timestamps are in the reporting time zone.

    `stages` holds one `analytics.operations.stage_report` row for each stage the run has attempted.
    """

    run_name: str
    run_id: str
    status: str
    start_time: datetime
    end_time: datetime
    skipped_stages: tuple[str, ...]
    stages: tuple[Row, ...]

    @property
    def duration_seconds(self) -> int:
        return int((self.end_time - self.start_time).total_seconds())

    def __str__(self) -> str:
        header = (
            f"Run {self.run_name} ({self.run_id}): {self.status} after {self.duration_seconds} s, "
            f"from {self.start_time:%Y-%m-%d %H:%M:%S} to {self.end_time:%Y-%m-%d %H:%M:%S %Z}"
        )
        stage_lines = (
            f"{row.stage}: {row.status}, {row.rows_affected} rows, {row.duration_seconds} s from {row.start_time:%X}"
            for row in self.stages
        )
        return "\n  ".join((header, *stage_lines))


def run_daily(
    spark: SparkSession,
    raw_dir: str,
    root: str | Warehouse,
    run_name: str,
    period: Period = DEFAULT_PERIOD,
    *,
    zones_file: str | None = None,
    business_report: bool = True,
) -> RunSummary:
    """Process the raw trips and zone lookup through staging, Bronze, Silver and Gold, with a quality gate per layer.

    The first failed stage aborts the run with a `StageError`, leaving downstream layers unchanged. Rerunning with the
    same name resumes from that stage, or raises `ResumeError` if the period or input paths have changed. A new run
    name triggers a full rebuild without duplicating rows.

    Args:
        raw_dir: Directory containing `raw_trips.parquet` and `raw_zones.csv`.
        root: The warehouse or its root directory.
        zones_file: Path to the zone lookup, if it is not in `raw_dir`.
        business_report: Whether to publish the dashboard views and key metrics at the end of the run.
    """
    warehouse = root if isinstance(root, Warehouse) else Warehouse(spark, root)
    run_id = run_id_for(run_name)
    raw_dir = str(raw_dir).rstrip("/")
    input_paths = [
        f"{raw_dir}/{RAW_TRIPS_FILE}",
        str(zones_file or f"{raw_dir}/{RAW_ZONES_FILE}"),
    ]
    params = {"run_id": run_id, "period": str(period), "files": input_paths}
    last_params = warehouse.bookmark(_LATEST_START)
    completed_stages = (
        finished_stages(warehouse, run_id)
        if last_params and last_params["run_id"] == run_id
        else ()
    )
    if completed_stages and params != last_params:
        raise ResumeError(
            f"Run {run_name} was started for {last_params['period']} on {last_params['files']}; use a new name"
        )

    def run_pipeline() -> None:
        if not completed_stages:
            with warehouse.transaction() as change:
                change.bookmarks[_LATEST_START] = params
            layers.stage_inputs(warehouse, *input_paths)
        _run_stages(
            warehouse, run_id, layers.load_bronze, period, skip=len(completed_stages)
        )
        if business_report:
            publish_business_report(warehouse)

    return _run_with_report(warehouse, run_name, run_pipeline, completed_stages)


def run_day(
    warehouse: Warehouse,
    extracts: DataFrame,
    day: date,
    period: Period = DEFAULT_PERIOD,
) -> RunSummary:
    """Overwrite one daily Bronze partition with its extract and refresh Silver and Gold, with a quality gate per layer.

    The result matches a full rebuild from Bronze, but only the changed pickup dates are recomputed. Rerunning a day
    is idempotent. The first failed stage aborts the run with a `StageError`.

    Args:
        extracts: Raw trips, each with the `run_date` of its source extract.
        period: Pickup date range accepted into Silver. Extended through `day` if it ends earlier.
    """
    run_name = day_run_name(day)
    load_fn = partial(layers.load_day, extracts=extracts, day=day)
    period = Period(period.first, max(period.last, day))
    return _run_with_report(
        warehouse,
        run_name,
        lambda: _run_stages(
            warehouse, run_id_for(run_name), load_fn, period, only_stale=True
        ),
    )


def day_run_name(day: date) -> str:
    return f"daily__{day}"


def build_run_reports(warehouse: Warehouse) -> DataFrame:
    """Return the `stage_report` for all runs, with source and loaded row counts for successful loads."""
    attempts = warehouse.read(LOAD_AUDIT)
    latest_attempts = attempts.groupBy("run_id", "stage").agg(
        F.max("audit_id").alias("audit_id")
    )
    load_counts = latest_attempts.join(warehouse.read(LOAD_COUNTS), "audit_id").drop(
        "audit_id"
    )
    return (
        stage_report(attempts)
        .join(load_counts, ["run_id", "stage"], "left")
        .select(stage_order(), "*")
    )


def _run_stages(
    warehouse: Warehouse,
    run_id: str,
    load_fn: Callable,
    period: Period,
    skip: int = 0,
    only_stale: bool = False,
) -> None:
    jobs = (
        load_fn,
        BRONZE_GATE.enforce,
        partial(layers.build_silver, period=period, only_stale=only_stale),
        SILVER_GATE.enforce,
        partial(layers.build_gold, only_stale=only_stale),
        GOLD_GATE.enforce,
    )
    for job in jobs[skip:]:
        job(warehouse, run_id)


def _run_with_report(
    warehouse: Warehouse, run_name: str, run_fn: Callable, skipped: tuple[str, ...] = ()
) -> RunSummary:
    """Call `run_fn` and log the run summary, even on failure. A run restarted from scratch reports only this attempt."""
    run_id = run_id_for(run_name)
    now = partial(datetime.now, ZoneInfo(REPORT_TIME_ZONE))
    start_time, status = now(), FAILED
    warehouse.create(*CORE_TABLES, LOAD_COUNTS)
    run_filter = f"run_id = '{run_id}' AND audit_id >= {0 if skipped else warehouse.state(LOAD_AUDIT).next_id}"
    try:
        run_fn()
        status = SUCCESS
    finally:
        end_time = now()
        attempts = warehouse.read(LOAD_AUDIT).filter(run_filter).coalesce(1)
        stages = tuple(stage_report(attempts).orderBy(stage_order()).collect())
        summary = RunSummary(
            run_name, run_id, status, start_time, end_time, skipped, stages
        )
        log.info("%s", summary)
    return summary


def finished_stages(warehouse: Warehouse, run_id: str) -> tuple[str, ...]:
    """Return the leading stages that a resumed run can skip, based on the audit table.

    A stage counts as complete only if it succeeded after the preceding stage did, and after another run or a setup
    last overwrote a layer. Otherwise its audit record does not reflect the current state of the tables.
    """
    if warehouse.state(LOAD_AUDIT) is None:
        return ()
    latest_successes = (
        warehouse.read(LOAD_AUDIT)
        .filter(F.col("status") == SUCCESS)
        .groupBy("stage", (F.col("run_id") == run_id).alias("own"))
        .agg(F.max("audit_id").alias("audit_id"))
        .filter(F.col("stage").isin(*STAGES))
        .collect()
    )
    other_write_ids = (
        row.audit_id
        for row in latest_successes
        if not row.own and row.stage in _WRITING_STAGES
    )
    high_water_mark = max(
        [warehouse.bookmark(layers.LAST_ATTEMPT_BEFORE_SETUP) or 0, *other_write_ids]
    )
    audit_id_by_stage = {row.stage: row.audit_id for row in latest_successes if row.own}
    completed_stages = []
    for stage in STAGES:
        if audit_id_by_stage.get(stage, 0) <= high_water_mark:
            break
        completed_stages.append(stage)
        high_water_mark = audit_id_by_stage[stage]
    return tuple(completed_stages)

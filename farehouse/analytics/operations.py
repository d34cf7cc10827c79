"""Operational reports on the warehouse's pipeline runs.

`attempts` has the schema of `audit.load_audit`. `runs` lists the scheduler's runs: `run_name`, `feed_id`, `run_date`
and `started_at`. `events` is the raw audit log consumed by `aggregate_attempts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import from_utc, seconds_between
from farehouse.functions.identifiers import run_id_column
from farehouse.operators.audit import STAGES
from farehouse.operators.checks import any_violation_predicate
from farehouse.operators.ordered import exact_quantiles, with_lag
from farehouse.sources.scratch import materialize
from farehouse.tables import FAILED, LOAD_AUDIT, STARTED, SUCCESS

REPORT_TIME_ZONE = "Asia/Jakarta"
NOT_RUN = "NOT_RUN"

# Audit ids are unique, so bucketing them into ranges of this size caps the number of runs a single task sorts.
_IDS_PER_BLOCK = 1_000_000


def _local_time_columns(time_zone: str) -> list[Column]:
    return [
        from_utc("start_time", time_zone).alias("start_time"),
        from_utc("end_time", time_zone).alias("end_time"),
        seconds_between("start_time", "end_time").alias("duration_seconds"),
    ]


def run_report(
    runs: DataFrame, attempts: DataFrame, time_zone: str = REPORT_TIME_ZONE
) -> DataFrame:
    """Report each scheduled run's timing, effective status and first stage whose latest attempt has not succeeded."""
    latest_status_exprs = (
        f"max_by(status, if(stage = '{stage}', audit_id, NULL)) AS {stage}"
        for stage in STAGES
    )
    run_summary = attempts.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        F.max(F.greatest("started_at", "finished_at")).alias("end_time"),
        *map(F.expr, latest_status_exprs),
    )
    when_incomplete = {
        stage: f"WHEN {stage} IS DISTINCT FROM '{SUCCESS}'" for stage in STAGES
    }
    status_cases = " ".join(
        f"{clause} THEN coalesce({stage}, '{NOT_RUN}')"
        for stage, clause in when_incomplete.items()
    )
    resume_cases = " ".join(
        f"{clause} THEN '{stage}'" for stage, clause in when_incomplete.items()
    )
    return (
        runs.withColumns(
            {"run_id": run_id_column("run_name"), "start_time": F.col("started_at")}
        )
        .join(run_summary, "run_id", "left")
        .select(
            "run_name",
            "run_id",
            "run_date",
            F.expr("coalesce(attempts, 0) AS attempts"),
            *_local_time_columns(time_zone),
            F.expr(f"CASE {status_cases} ELSE '{SUCCESS}' END AS status"),
            F.expr(f"CASE {resume_cases} END AS resume_stage"),
        )
    )


def stage_report(attempts: DataFrame, time_zone: str = REPORT_TIME_ZONE) -> DataFrame:
    """Report the latest outcome per run and stage, timed from the first attempt's start to the latest attempt's end."""
    return (
        attempts.groupBy("run_id", "stage")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "audit_id").alias("status"),
            F.max_by("rows_affected", "audit_id").alias("rows_affected"),
            F.min("started_at").alias("start_time"),
            F.max_by("finished_at", "audit_id").alias("end_time"),
        )
        .select(
            "run_id",
            "stage",
            "attempts",
            "status",
            "rows_affected",
            *_local_time_columns(time_zone),
        )
    )


def recent_attempts(attempts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most recently started attempts, ranked from 1 in `recency`."""
    newest_first = [F.desc("started_at"), F.desc("audit_id")]
    recency = F.row_number().over(Window.orderBy(*newest_first)).alias("recency")
    latest_attempts = attempts.orderBy(*newest_first).limit(k)
    return latest_attempts.select(
        recency,
        "run_id",
        "stage",
        "status",
        "rows_affected",
        "started_at",
        "finished_at",
    )


def attempts_needing_attention(
    attempts: DataFrame, slow_threshold_seconds: int = 600
) -> DataFrame:
    """Return attempts that failed, are unfinished, or took longer than `slow_threshold_seconds` to succeed."""
    alert_expr = f"""CASE WHEN status = '{FAILED}' THEN 'FAILED'
                     WHEN status = '{STARTED}' THEN 'UNFINISHED'
                     WHEN finished_at - started_at > INTERVAL '{slow_threshold_seconds}' SECOND THEN 'SLOW' END"""
    flagged = attempts.selectExpr(
        "audit_id",
        "run_id",
        "stage",
        f"{alert_expr} AS alert",
        "started_at",
        "finished_at",
    )
    return flagged.filter("alert IS NOT NULL")


def check_audit_log(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Count audit table constraint violations, attempts with mismatched start and end events, and unknown runs.

    Duplicate events are counted once. Events are reduced to a few boolean flags before the shuffle.
    """

    def build_violation_predicate(rule: str, *columns: str) -> str:
        constraints = LOAD_AUDIT.constraints
        return any_violation_predicate(
            [
                c
                for c in constraints
                if c.rule == rule and (not columns or c.column in columns)
            ]
        )

    flags = {
        "unknown_status": build_violation_predicate("one_of"),
        "negative_rows": build_violation_predicate("non_negative"),
        "missing_field": f"status = '{STARTED}' AND {build_violation_predicate('not_null', 'run_id', 'stage', 'object_name')}",
        "overlong_field": build_violation_predicate("max_length"),
        "starts": f"status = '{STARTED}'",
        "ends": f"status IN ('{SUCCESS}', '{FAILED}')",
    }
    event_aggs = {
        **{name: f"bool_or({condition})" for name, condition in flags.items()},
        "repeated_event": "count(1) > 1",
    }
    global_aggs = {
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in event_aggs
            if name not in ("starts", "ends")
        },
        "end_without_start": "count_if(ends > 0 AND starts = 0)",
        "start_without_end": "count_if(starts > 0 AND ends = 0)",
        "several_ends": "count_if(ends > 1)",
    }
    violation_counts = (
        events.groupBy("audit_id", "event_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in event_aggs.items()))
        .groupBy("audit_id")
        .agg(*(F.expr(f"count_if({name}) AS {name}") for name in event_aggs))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in global_aggs.items()))
        .unpivot([], list(global_aggs), "check_name", "violations")
    )
    unknown_runs = (
        events.select("run_id")
        .dropna()
        .distinct()
        .join(
            runs.select(run_id_column("run_name").alias("run_id")),
            "run_id",
            "left_anti",
        )
        .selectExpr("'unknown_run' AS check_name", "count(1) AS violations")
    )
    return violation_counts.unionByName(unknown_runs).selectExpr(
        "*", "violations = 0 AS passed"
    )


def stage_reliability(attempts: DataFrame) -> DataFrame:
    """Report per-stage outcome counts, runs recovered by retry, and exact duration quantiles of successful attempts."""
    duration_seconds = seconds_between("started_at", "finished_at").alias("seconds")
    attempts = materialize(
        attempts.select("audit_id", "run_id", "stage", "status", duration_seconds)
    )
    conditions = {
        "attempts": "true",
        "succeeded": f"status = '{SUCCESS}'",
        "failed": f"status = '{FAILED}'",
        "unfinished": f"status = '{STARTED}'",
    }
    is_recovered = f"min(if({conditions['failed']}, audit_id, NULL)) < max(if({conditions['succeeded']}, audit_id, NULL))"
    outcomes = (
        attempts.groupBy("stage", "run_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr(f"{is_recovered} AS recovered"),
        )
        .groupBy("stage")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.expr("count_if(recovered AND run_id IS NOT NULL) AS recovered_runs"),
        )
    )
    durations = exact_quantiles(
        attempts.filter(conditions["succeeded"]),
        ["stage"],
        "seconds",
        median_seconds=0.5,
        p95_seconds=0.95,
    ).withColumnRenamed("stage", "timed_stage")
    return outcomes.join(durations, F.expr("stage <=> timed_stage"), "left").drop(
        "timed_stage", "group_size"
    )


def row_count_drift(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each run's loaded row count with its feed's previous run to detect truncated or duplicated files."""
    load_id_expr, transform_id_expr = (
        f"if(stage = '{stage}', audit_id, NULL)"
        for stage in ("bronze_load", "silver_transform")
    )
    row_counts = (
        attempts.filter(
            f"status = '{SUCCESS}' AND stage IN ('bronze_load', 'silver_transform')"
        )
        .groupBy("run_id")
        .agg(
            F.expr(f"max({load_id_expr}) AS load_id"),
            F.expr(f"max_by(rows_affected, {load_id_expr}) AS bronze_rows"),
            F.expr(f"max_by(rows_affected, {transform_id_expr}) AS clean_rows"),
        )
        .filter("load_id IS NOT NULL")
    )
    loads = (
        runs.select(
            "run_name", "feed_id", "run_date", run_id_column("run_name").alias("run_id")
        )
        .join(row_counts, "run_id")
        .selectExpr("* EXCEPT (run_id)", f"load_id div {_IDS_PER_BLOCK} AS id_block")
    )
    loads_with_previous = with_lag(
        loads,
        ["feed_id"],
        ["run_date", "id_block"],
        "load_id",
        value="bronze_rows",
        name="previous_bronze_rows",
    )
    return loads_with_previous.selectExpr(
        "run_name",
        "feed_id",
        "run_date",
        "bronze_rows",
        "clean_rows",
        "previous_bronze_rows",
        "try_divide(bronze_rows, previous_bronze_rows) AS change_ratio",
        "try_divide(clean_rows, bronze_rows) AS clean_ratio",
    )

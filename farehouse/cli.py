"""Command-line interface with one subcommand per job. A scheduler calls these and retries on a non-zero exit code."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import operations
from farehouse.functions.identifiers import run_id_for
from farehouse.operators.bronze import conform_trips
from farehouse.operators.staging import normalize_zone_cells
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.plans import (
    daily_run,
    gates,
    late_data,
    layers,
    maintenance,
    periods,
    upserts,
)
from farehouse.plans.auditing import StageError, import_attempts
from farehouse.plans.business_report import publish_business_report
from farehouse.queries.directory import all_queries
from farehouse.session import build_session
from farehouse.sources import feeds
from farehouse.sources.catalog import register_views
from farehouse.sources.files import save, scan_parquet
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import ingest, monitors
from farehouse.streaming.runner import read_parquet_stream
from farehouse.tables import CORE_TABLES, LOAD_AUDIT, SILVER_ZONES

Arguments = argparse.Namespace

# Maps each streaming job name to its function and input file schema.
_STREAMS = {
    "bronze": (ingest.ingest_bronze, feeds.TRIP_FILE_SCHEMA),
    "deduplicate": (ingest.deduplicate_trips, feeds.TRIP_FILE_SCHEMA),
    "route-uploads": (ingest.route_uploads, feeds.UPLOAD_FILE_SCHEMA),
    "daily-summary": (monitors.maintain_daily_summary, feeds.TRIP_FILE_SCHEMA),
    "zone-demand": (monitors.track_zone_demand, feeds.TRIP_FILE_SCHEMA),
    "vendor-quality": (monitors.watch_vendor_quality, feeds.TRIP_FILE_SCHEMA),
    "stage-attempts": (monitors.track_stage_attempts, feeds.AUDIT_EVENT_FILE_SCHEMA),
}

_OPTIONS = {
    "--raw-dir": {
        "required": True,
        "help": "the folder with raw_trips.parquet and raw_zones.csv",
    },
    "--run-name": {
        "help": "names the run in the audit table; repeat a name to resume that run"
    },
    "--period": {
        "type": Period.parse,
        "default": DEFAULT_PERIOD,
        "help": "2026-01, or 2026-01-05..2026-01-11",
    },
    "--append": {
        "action": "store_true",
        "help": "keep the trips that Bronze already has",
    },
    "--uploads": {
        "required": True,
        "help": "Parquet with file_id and the trip columns",
    },
    "--register": {
        "required": True,
        "help": "Parquet with the file_id of every registered upload",
    },
    "--extracts": {
        "required": True,
        "help": "Parquet with run_date and the trip columns",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "by default, every run_date of the extracts",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the run_date of the extract to load",
    },
    "--events": {
        "required": True,
        "help": "Parquet with the start and end events of stages",
    },
    "--releases": {
        "required": True,
        "help": "Parquet with release_date and the zone columns",
    },
    "--landing": {"required": True, "help": "the folder to watch for Parquet files"},
    "--every": {
        "help": "a trigger interval such as '1 minute'; by default, stop once caught up"
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "work through a backlog in batches of about this size",
    },
    "periods": {"type": Period.parse, "nargs": "+"},
    "job": {"choices": _STREAMS},
    "statement": {"help": "Spark SQL over tables such as gold.daily_trip_summary"},
}

_COMMANDS: list[tuple[Callable, Sequence[str]]] = []


def _register_command(*options: str) -> Callable:
    """Register a `(warehouse, args)` handler as a subcommand, using its docstring as the help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_register_command("--raw-dir", "--run-name", "--period")
def run(warehouse: Warehouse, args: Arguments) -> None:
    """Process the raw files through all layers and quality gates, or resume a failed run."""
    run_name = args.run_name or f"manual__{datetime.now().astimezone().isoformat()}"
    daily_run.run_daily(warehouse.spark, args.raw_dir, warehouse, run_name, args.period)


@_register_command("--extracts", "--day", "--period")
def run_day(warehouse: Warehouse, args: Arguments) -> None:
    """Process one day's extract through all layers and quality gates, rebuilding only the affected dates."""
    daily_run.run_day(
        warehouse, scan_parquet(warehouse.spark, args.extracts), args.day, args.period
    )


@_register_command("--raw-dir")
def stage(warehouse: Warehouse, args: Arguments) -> None:
    """Stage the raw trips and zones."""
    raw_paths = (
        f"{args.raw_dir}/{name}"
        for name in (daily_run.RAW_TRIPS_FILE, daily_run.RAW_ZONES_FILE)
    )
    layers.stage_inputs(warehouse, *raw_paths)


@_register_command()
def setup(warehouse: Warehouse, args: Arguments) -> None:
    """Create missing tables and truncate Silver and Gold."""
    layers.set_up(warehouse)


@_register_command("--run-name", "--append")
def load(warehouse: Warehouse, args: Arguments) -> None:
    """Load the staged files into Bronze."""
    layers.load_bronze(warehouse, run_id_for(args.run_name), append_trips=args.append)


@_register_command("--run-name", "--period")
def transform(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild Silver and then Gold, without running quality gates."""
    layers.build_silver_and_gold(warehouse, run_id_for(args.run_name), args.period)


@_register_command("--run-name")
def build_gold(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild only the Gold marts from the current Silver tables."""
    layers.build_gold(warehouse, run_id_for(args.run_name))


@_register_command("--run-name")
def validate(warehouse: Warehouse, args: Arguments) -> None:
    """Run the Bronze, Silver and Gold quality gates."""
    gates.enforce_all_gates(warehouse, run_id_for(args.run_name))


@_register_command()
def report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild the dashboard tables from the marts, and show the key metrics."""
    return publish_business_report(warehouse).orderBy("metric", "place")


@_register_command()
def status(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show the stages of the latest runs."""
    return operations.stage_report(warehouse.read(LOAD_AUDIT)).orderBy(
        "start_time", ascending=False
    )


@_register_command("--events")
def import_audit(warehouse: Warehouse, args: Arguments) -> None:
    """Merge a stage event log into the audit table."""
    import_attempts(warehouse, scan_parquet(warehouse.spark, args.events))


@_register_command("statement")
def sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Query the warehouse with Spark SQL."""
    register_views(
        warehouse,
        [name for name in warehouse.stored_tables() if name in args.statement.lower()],
    )
    return warehouse.spark.sql(args.statement)


@_register_command("--uploads")
def append_late(warehouse: Warehouse, args: Arguments) -> None:
    """Append late-arriving files to Bronze, all-or-nothing per file."""
    late_data.append_late_files(warehouse, scan_parquet(warehouse.spark, args.uploads))


@_register_command("--uploads")
def merge_late(warehouse: Warehouse, args: Arguments) -> None:
    """Insert late-arriving trips that are not already in Bronze."""
    late_data.merge_late_trips(warehouse, scan_parquet(warehouse.spark, args.uploads))


@_register_command("--uploads", "--register", "--period")
def refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally update Silver and the marts with accepted late-arriving files."""
    uploads, upload_registry = (
        scan_parquet(warehouse.spark, path) for path in (args.uploads, args.register)
    )
    late_data.refresh_with_late_files(warehouse, uploads, upload_registry, args.period)


@_register_command("--extracts", "--days")
def reload(warehouse: Warehouse, args: Arguments) -> None:
    """Overwrite daily loads in Bronze with their reissued extracts."""
    extracts = conform_trips(
        scan_parquet(warehouse.spark, args.extracts), keep=["run_date"]
    )
    late_data.reload_days(warehouse, extracts, args.days)


@_register_command("--releases")
def update_zones(warehouse: Warehouse, args: Arguments) -> None:
    """Merge zone lookup releases into the Silver zones table."""
    upserts.apply_zone_releases(
        warehouse, normalize_zone_cells(scan_parquet(warehouse.spark, args.releases))
    )


@_register_command("periods")
def backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Backfill the clean trips and marts for multiple periods."""
    periods.backfill(warehouse, args.periods)


@_register_command("--period")
def replay_quarantine(warehouse: Warehouse, args: Arguments) -> None:
    """Move quarantined trips into Silver if they pass validation for a wider period."""
    periods.replay_quarantine(warehouse, args.period)


@_register_command("job", "--landing", "--every", "--max-batch-bytes", "--period")
def stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on files arriving in a landing directory."""
    job, schema = _STREAMS[args.job]
    job_params = inspect.signature(job).parameters
    options = {"period": args.period} if "period" in job_params else {}
    if "zones" in job_params:
        options["zones"] = warehouse.read(SILVER_ZONES)
    stream_df = read_parquet_stream(
        warehouse.spark, args.landing, schema, args.max_batch_bytes
    )
    job(warehouse, stream_df, every=args.every, **options).awaitTermination()


@_register_command()
def verify(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Validate every stored table against its constraints and keys, listing failures first."""
    return maintenance.verify_integrity(warehouse).orderBy(
        "passed", "table_name", "check_name"
    )


@_register_command()
def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact the small files created by appends and list unused directories."""
    for table in CORE_TABLES:
        maintenance.compact(warehouse, table)
    print("\n".join(warehouse.unused_folders()))


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master",
        help="a Spark master such as 'local[*]'; leave it out under spark-submit",
    )
    shared.add_argument(
        "--output",
        help="write any result to this new .parquet or .csv folder instead of showing it",
    )
    shared.add_argument(
        "--rows", type=int, default=60, help="how many rows of a result to show"
    )

    parser = argparse.ArgumentParser(
        prog="farehouse", description="A taxi trip warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), parents=[shared], help=help_text
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(
            start=lambda spark, args, job=handler: job(
                Warehouse(spark, args.warehouse), args
            )
        )

    queries = all_queries()
    subparser = subparsers.add_parser(
        "query", parents=[shared], help="Run a ready-made query on the source tables."
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help=", ".join(queries)
    )
    subparser.add_argument(
        "--data-dir", required=True, help="the folder with the source tables"
    )
    subparser.set_defaults(
        start=lambda spark, args: queries[args.name](spark, args.data_dir)
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a stage failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        result = args.start(spark or build_session(args.master), args)
    except StageError:
        return 1
    if result is not None and args.output:
        save(result, args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0

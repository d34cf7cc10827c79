from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from farehouse.analytics.operations import attempts_needing_attention
from farehouse.operators.merge import match_offered_rows
from farehouse.plans import late_data, layers
from farehouse.sources.feeds import (
    AUDIT_EVENT_FILE_SCHEMA,
    TRIP_FILE_SCHEMA,
    UPLOAD_FILE_SCHEMA,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import ingest, monitors
from farehouse.streaming.runner import read_parquet_stream
from farehouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    HOURLY_MART,
    LOAD_AUDIT,
    PAYMENT_MART,
    ZONE_MART,
)
from tests.builders import make_bronze_df, make_df, make_trip, write, zones
from tests.comparing import rows, rows_as_strings


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash immediately before or after committing a micro-batch."""

    def __init__(self, warehouse: Warehouse, when: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.when = when

    def publish(self, change) -> None:
        if self.when == "dead" or (self.when == "before" and change.bookmarks):
            raise OSError("made-up crash")
        super().publish(change)
        if change.bookmarks:
            self.when = "dead"
            raise OSError("made-up crash")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any records to the landing directory and runs a job on all available input."""
    file_ids = count()

    def write_and_process(job, warehouse, records=(), schema=TRIP_FILE_SCHEMA) -> None:
        if records:
            write(tmp_path / "landing" / f"{next(file_ids)}.parquet", records, schema)
        job(
            warehouse, read_parquet_stream(spark, str(tmp_path / "landing"), schema)
        ).awaitTermination()

    return write_and_process


@pytest.mark.parametrize("when", ["before", "after"])
def test_ingest_writes_rows_exactly_once_after_crash(warehouse, deliver, when):
    with pytest.raises(StreamingQueryException):
        deliver(
            ingest.ingest_bronze, CrashingWarehouse(warehouse, when), [make_trip()] * 2
        )
    deliver(ingest.ingest_bronze, warehouse, [make_trip()] * 3)
    assert warehouse.read(BRONZE_TRIPS).count() == 5
    assert rows(
        warehouse.read(LOAD_AUDIT).filter("status = 'SUCCESS'"), "rows_affected"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("when", ["before", "after"])
def test_window_state_is_recovered_after_crash(warehouse, deliver, when):
    invalid_trip = make_trip(VendorID=None, passenger_count=0.0)
    with pytest.raises(StreamingQueryException):
        deliver(
            monitors.watch_vendor_quality,
            CrashingWarehouse(warehouse, when),
            [invalid_trip] * 4,
        )
    deliver(
        monitors.watch_vendor_quality,
        warehouse,
        [invalid_trip, *[make_trip(VendorID=None)] * 20],
    )
    assert rows_as_strings(warehouse.read(monitors.VENDOR_QUALITY_WINDOWS)) == [
        "2026-01-05 06:00:00, None, 25, 5, 5, True"
    ]


def test_redelivered_trips_are_deduplicated_after_restart(warehouse, deliver):
    first_batch = [
        make_trip(),
        make_trip(),
        make_trip(tpep_pickup_datetime=None),
        make_trip("2026-01-20 08:00"),
    ]
    deliver(ingest.deduplicate_trips, warehouse, first_batch)
    deliver(
        ingest.deduplicate_trips,
        warehouse,
        [*first_batch, make_trip(tip_amount=2.01), make_trip(tip_amount=2.001)],
    )
    assert warehouse.read(ingest.DISTINCT_TRIPS).count() == 4


def test_small_batch_reads_full_rows_only_from_matching_files(
    warehouse, deliver, monkeypatch
):
    days = [f"2026-01-{day:02d}" for day in range(5, 12)]
    deliver(
        ingest.deduplicate_trips,
        warehouse,
        [make_trip(f"{day} {hour}:00") for day in days for hour in (10, 11)],
    )
    scanned_pickup_times = []

    def spy_on_match(existing, incoming, probe):
        scanned_pickup_times.extend(rows_as_strings(existing, "tpep_pickup_datetime"))
        return match_offered_rows(existing, incoming, probe)

    monkeypatch.setattr(ingest, "match_offered_rows", spy_on_match)
    deliver(
        ingest.deduplicate_trips,
        warehouse,
        [make_trip("2026-01-07 10:00"), *(make_trip(f"{day} 12:00") for day in days)],
    )
    assert scanned_pickup_times == ["2026-01-07 10:00:00", "2026-01-07 11:00:00"]
    assert warehouse.read(ingest.DISTINCT_TRIPS).count() == 21


def test_daily_summary_stream_incrementally_updates_batch_build(
    spark, warehouse, deliver
):
    layers.build_silver_and_gold(
        warehouse,
        trips=make_bronze_df(spark, [make_trip(), make_trip("2026-01-09 08:00")]),
        zones=zones(spark),
    )
    unaffected_row = rows(warehouse.read(DAILY_MART))[1]
    deliver(
        monitors.maintain_daily_summary,
        warehouse,
        [make_trip(route=(1, 3), fare_amount=10.01), make_trip(minutes=0)],
    )
    daily_mart = warehouse.read(DAILY_MART)
    assert (
        rows_as_strings(daily_mart, *DAILY_MART.data_columns)[0]
        == "2026-01-05, 2, 26.00, 10.01, 2.00, 10.00, 1, 2"
    )
    assert rows(daily_mart)[1] == unaffected_row

    late_trips = make_df(
        spark, [make_trip("2026-01-09 09:00", file_id=1)], UPLOAD_FILE_SCHEMA
    )
    late_data.refresh_with_late_files(
        warehouse, late_trips, late_trips.select("file_id")
    )
    for mart in (DAILY_MART, HOURLY_MART, ZONE_MART, PAYMENT_MART):
        assert rows(warehouse.read(mart), "sum(total_revenue)") == [(3 * 13,)]


def test_unloadable_row_preserves_raw_values(warehouse, deliver):
    # The flag is deliberately set to an invalid UTF-8 byte.
    uploads = [
        make_trip(file_id=1),
        make_trip(file_id=1, passenger_count=1.5, store_and_fwd_flag=b"\xff"),
    ]
    deliver(ingest.route_uploads, warehouse, uploads, UPLOAD_FILE_SCHEMA)
    assert [warehouse.read(table).count() for table in ingest.ROUTING_TABLES] == [
        1,
        0,
        0,
        1,
    ]
    assert rows(
        warehouse.read(ingest.UNLOADABLE_UPLOADS),
        "passenger_count",
        "store_and_fwd_flag",
    ) == [(1.5, b"\xff")]


def test_audit_events_are_matched_across_restarts_regardless_of_arrival_order(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(monitors, "_MAX_RECENT_BATCHES", 1)

    def make_event(event_id: int, audit_id: int, status: str) -> dict:
        return {
            "event_id": event_id,
            "audit_id": audit_id,
            "status": status,
            "logged_at": datetime(2026, 2, 1),
        }

    def ingest_and_get_alerts(*events: dict) -> list[tuple]:
        deliver(
            monitors.track_stage_attempts, warehouse, events, AUDIT_EVENT_FILE_SCHEMA
        )
        return rows(
            attempts_needing_attention(monitors.current_attempts(warehouse)),
            "audit_id",
            "alert",
        )

    high_id_alert = (5_000_000, "UNFINISHED")
    first_batch = (
        make_event(1, 1, "STARTED"),
        make_event(4, 2, "FAILED"),
        make_event(5, high_id_alert[0], "STARTED"),
    )
    assert ingest_and_get_alerts(*first_batch) == [(1, "UNFINISHED"), high_id_alert]
    assert ingest_and_get_alerts(
        make_event(2, 1, "SUCCESS"), make_event(3, 2, "STARTED")
    ) == [(2, "FAILED"), high_id_alert]

    history_state = warehouse.state(monitors.STAGE_ATTEMPTS)
    assert ingest_and_get_alerts(make_event(6, 2, "SUCCESS")) == [high_id_alert]
    assert (
        history_state.folders
        and warehouse.state(monitors.STAGE_ATTEMPTS) == history_state
    )
    assert rows(warehouse.read(monitors.RECENT_ATTEMPTS), "audit_id") == [(2,)]


def test_late_trip_rewrites_only_affected_date_partition(spark, warehouse, deliver):
    job = partial(monitors.track_zone_demand, zones=zones(spark))
    deliver(
        job, warehouse, [make_trip("2026-01-05 08:00"), make_trip("2026-01-20 08:00")]
    )
    unaffected_files = {
        file
        for file in warehouse.read(monitors.ZONE_DEMAND_WINDOWS).inputFiles()
        if "2026-01-20" in file
    }
    deliver(job, warehouse, [make_trip("2026-01-05 08:30")])
    windows = warehouse.read(monitors.ZONE_DEMAND_WINDOWS)
    assert [
        trip_count for _, trip_count in rows(windows, "window_start", "total_trips")
    ] == [1, 1, 2, 2, 1, 1, 1, 1, 1, 1]
    assert unaffected_files and unaffected_files < set(windows.inputFiles())

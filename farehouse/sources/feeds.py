"""Schemas of the source feed files. Streaming reads require a schema before the first file arrives."""

from __future__ import annotations

# Trip file column names and types, in file order.
TRIP_FILE_SCHEMA = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
    "cbd_congestion_fee": "double",
}

# Late uploads include a source file ID. Their flag is binary because it is not always valid text.
UPLOAD_FILE_SCHEMA = {
    "file_id": "bigint",
    **TRIP_FILE_SCHEMA,
    "store_and_fwd_flag": "binary",
}

AUDIT_EVENT_FILE_SCHEMA = {
    "event_id": "bigint",
    "audit_id": "bigint",
    "run_id": "string",
    "stage": "string",
    "object_name": "string",
    "status": "string",
    "rows_affected": "bigint",
    "message": "string",
    "logged_at": "timestamp_ntz",
}

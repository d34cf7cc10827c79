"""Builders for small synthetic test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.rows import to_ddl
from farehouse.operators.bronze import conform_trips
from farehouse.operators.silver import clean_trips
from farehouse.sources.feeds import TRIP_FILE_SCHEMA
from farehouse.tables import BRONZE_ZONES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ZONES_CSV = 'LocationID,Borough,Zone,service_zone\n1,North,Harbor,Yellow\n2,South,"Market, East",Boro\n'
ZONES_CSV += "3,N/A,Outskirts,N/A\n4,West,,NA\n"
ZONES = [
    (1, "North", "Harbor", "Yellow"),
    (2, "South", "Market, East", "Boro"),
    (3, "Unknown", "Outskirts", "Unknown"),
    (4, "West", "Unknown", "Unknown"),
]


def make_trip(
    pickup_time: str | datetime = "2026-01-05 08:00",
    minutes: float = 10,
    route: tuple = (1, 2),
    **overrides,
) -> dict:
    """Build a raw trip record with valid defaults. `overrides` are keyed by source file column name."""
    pickup = (
        datetime.fromisoformat(pickup_time)
        if isinstance(pickup_time, str)
        else pickup_time
    )
    return {
        **dict.fromkeys(TRIP_FILE_SCHEMA, 0.0),
        "VendorID": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": route[0],
        "DOLocationID": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.0,
        **overrides,
    }


def _fare_fields(
    payment_type: int, miles: float, fare: float, tip: float | None, total: float
) -> dict:
    amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": total}
    return {"payment_type": payment_type, "trip_distance": miles, **amounts}


# 21 valid trips whose mart aggregates are easy to compute by hand. They pass every data quality check.
SAMPLE_MONTH_TRIPS = [
    *[make_trip()] * 10,
    *[
        make_trip(
            "2026-01-06 08:30", 20, (2, 1), **_fare_fields(2, 4.0, 20.0, None, 21.0)
        )
    ]
    * 9,
    make_trip("2026-01-06 23:00", 5, (1, 1), **_fare_fields(0, 1.0, 5.0, 1.0, 7.0)),
    make_trip("2026-01-07 23:00", 30, (1, 3), **_fare_fields(1, 9.0, 30.0, 0.0, 31.0)),
]


def make_arrow_table(
    records: Iterable[Mapping | tuple], schema: Mapping[str, str]
) -> pa.Table:
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession,
    records: Iterable[Mapping | tuple],
    schema: Mapping[str, str] = TRIP_FILE_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), to_ddl(schema))


def write(
    path: Path,
    records: Iterable[Mapping | tuple],
    schema: Mapping[str, str] = TRIP_FILE_SCHEMA,
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, schema), path)
    return str(path)


def make_bronze_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return conform_trips(make_df(spark, trips))


def make_clean_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return clean_trips(make_bronze_df(spark, trips))


def zones(spark: SparkSession, records: Iterable[tuple] = tuple(ZONES)) -> DataFrame:
    return make_df(spark, records, BRONZE_ZONES.columns)


def write_raw_folder(
    output_dir: Path,
    trips: Iterable[Mapping] = tuple(SAMPLE_MONTH_TRIPS),
    zones_csv: str = ZONES_CSV,
) -> str:
    """Write the raw trip and zone input files for a pipeline run and return their directory."""
    write(output_dir / "raw_trips.parquet", trips)
    (output_dir / "raw_zones.csv").write_bytes(zones_csv.encode())
    return str(output_dir)

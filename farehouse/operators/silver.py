"""Transform Bronze trips into clean trips and quarantine rows. Each transform is a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions import clock
from farehouse.functions.labels import payment_label
from farehouse.functions.rows import row_from_json, row_to_json
from farehouse.operators import rules
from farehouse.operators.conform import cast_columns
from farehouse.period import DEFAULT_PERIOD, Period
from farehouse.tables import BRONZE_TIMESTAMP_COLUMNS, BRONZE_TRIPS, SILVER_TRIPS

ISSUE_DESCRIPTION = "Row violates business rules"

# Bronze columns that are renamed in Silver.
SILVER_COLUMN_MAPPING = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pu_location_id": "pulocation_id",
    "do_location_id": "dolocation_id",
}


def to_silver_columns(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename Bronze columns to their Silver names and add the derived columns, without filtering invalid trips.

    Decimals use Silver's scale but a wider precision, so values that would overflow can be detected without failing.
    """
    pickup, dropoff = BRONZE_TIMESTAMP_COLUMNS
    derived = {
        **{
            silver_name: F.expr(name)
            for name, silver_name in SILVER_COLUMN_MAPPING.items()
        },
        "trip_distance": F.expr("CAST(trip_distance AS decimal(12,2))"),
        "payment_type_label": payment_label("payment_type"),
        "pickup_date": F.to_date(pickup),
        "pickup_hour": F.hour(pickup),
        "pickup_day_name": clock.day_name(pickup),
        "is_weekend": clock.is_weekend(pickup),
        "time_period": clock.time_period(pickup),
        "trip_duration_minutes": clock.minutes_between(pickup, dropoff),
    }
    columns = [
        name
        for name in SILVER_TRIPS.columns
        if name in derived or name in BRONZE_TRIPS.columns
    ]
    return bronze.select(
        *keep,
        *(derived[name].alias(name) if name in derived else name for name in columns),
    )


def clean_trips(
    bronze: DataFrame, period: Period = DEFAULT_PERIOD, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the trips that pass every rule, in the Silver schema. Keeps duplicates and raises on decimal overflow."""
    return cast_columns(
        to_silver_columns(bronze.filter(rules.is_clean(period)), keep),
        SILVER_TRIPS.columns,
    )


def build_quarantine_rows(
    bronze: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per rejected trip, with the rejection reason and the full record as JSON."""
    return bronze.filter(rules.is_rejected(period)).select(
        rules.issue_type(period).alias("issue_type"),
        rules.issue_severity(period).alias("severity"),
        F.lit(ISSUE_DESCRIPTION).alias("description"),
        row_to_json(BRONZE_TRIPS.columns).alias("raw_data"),
    )


def unpack_quarantine(
    quarantine: DataFrame, columns: Iterable[str] = tuple(BRONZE_TRIPS.columns)
) -> DataFrame:
    """Parse the given Bronze columns from the `raw_data` JSON and add them to the quarantine rows."""
    schema = {name: BRONZE_TRIPS.columns[name] for name in columns}
    # A generator parses the JSON once per row. A plain column would be re-parsed for every filter predicate.
    return quarantine.select("*", F.inline(F.array(row_from_json("raw_data", schema))))

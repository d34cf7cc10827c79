"""Wall-clock date and time helpers for `timestamp_ntz` columns, which are passed by name.

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone and return incorrect
results around daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first to match Spark's `weekday`. Stored values are padded to the longest name.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_NAME_WIDTH = 9

# Inclusive hour range for each time-of-day period. All other hours map to `NIGHT`.
TIME_PERIODS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
NIGHT = "Night"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day_name(timestamp: str) -> Column:
    names_sql = ", ".join(f"'{name:<{DAY_NAME_WIDTH}}'" for name in DAY_NAMES)
    return F.expr(f"array({names_sql})[weekday({timestamp})]")


def is_weekend(timestamp: str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and nulls."""
    return F.expr(
        f"coalesce(weekday({timestamp}) >= {DAY_NAMES.index('Saturday')}, false)"
    )


def time_period(timestamp: str) -> Column:
    def get_period_name(hour: int) -> str:
        return next(
            (
                period
                for period, (first, last) in TIME_PERIODS.items()
                if first <= hour <= last
            ),
            NIGHT,
        )

    names_sql = ", ".join(f"'{get_period_name(hour)}'" for hour in range(24))
    return F.expr(f"coalesce(array({names_sql})[hour({timestamp})], '{NIGHT}')")


def minutes_between(start: str, end: str) -> Column:
    """Return elapsed minutes as `decimal(14,2)`, rounding half away from zero.

    Counting whole 0.3-second (0.005-minute) intervals gives the correct rounding without decimal division.
    """
    interval_count = f"({end} - {start}) div INTERVAL '0.3' SECOND"
    return F.expr(
        f"CAST(({interval_count}) * INTERVAL '0.005' SECOND AS decimal(14,2))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return F.expr(f"({end} - {start}) div INTERVAL '1' SECOND")


def hour_start(day: str, hour: str) -> Column:
    """Return the timestamp for the start of `hour` on `day`."""
    return F.expr(f"CAST({day} AS timestamp_ntz) + make_dt_interval(0, {hour})")


def from_utc(timestamp: str, target_tz: str) -> Column:
    """Convert a UTC timestamp to local time in `target_tz`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(target_tz), timestamp)

"""Business rules for validating Bronze trips.

The rules use SQL's three-valued logic, which splits trips into three categories:

* *rejected*: at least one rule is violated. These go to the quarantine.
* *clean*: every rule passes. These go to Silver.
* *dropped*: no rule is violated, but a null measure makes a rule evaluate to null. These reach neither table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.period import Period

OUTSIDE_PERIOD = "Outside Date Range"

# A null in any of these measures causes an otherwise valid trip to be dropped.
REQUIRED_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

HIGH_SEVERITY = "HIGH"
_SEVERITIES = {
    HIGH_SEVERITY: ("Invalid Passenger Count", "Negative Total Amount"),
    "MEDIUM": ("Negative Trip Distance", "Negative Fare"),
}
_LOWEST_SEVERITY = "LOW"


def _rule_conditions(period: Period) -> dict[str, str]:
    """Map each issue type to its violation condition, in order of precedence."""
    return {
        "Invalid Passenger Count": "passenger_count <= 0",
        "Negative Trip Distance": "trip_distance < 0",
        "Negative Fare": "fare_amount < 0",
        "Negative Total Amount": "total_amount < 0",
        "Missing Location": "pu_location_id IS NULL OR do_location_id IS NULL",
        "Invalid Time": "tpep_dropoff_datetime <= tpep_pickup_datetime",
        OUTSIDE_PERIOD: f"NOT ({period.contains('tpep_pickup_datetime')})",
        "Other": "tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL",
    }


def _first_match(conditions: Mapping[str, str]) -> Column:
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'"
            for label, condition in conditions.items()
        )
        + " END"
    )


def is_rejected(period: Period) -> Column:
    """Return a predicate that is true for rejected trips, false for clean trips and null for dropped trips."""
    return F.expr(" OR ".join(_rule_conditions(period).values()))


def is_clean(period: Period) -> Column:
    return ~is_rejected(period)


def is_dropped(period: Period) -> Column:
    return is_rejected(period).isNull()


def issue_type(period: Period) -> Column:
    """Return the issue type of the first violated rule, or null if there is none."""
    return _first_match(_rule_conditions(period))


def issue_severity(period: Period) -> Column:
    """Return the highest severity across all violated rules, not just the first, or null if there are none."""
    rules = _rule_conditions(period)
    levels = {**_SEVERITIES, _LOWEST_SEVERITY: tuple(rules)}
    return _first_match(
        {
            level: " OR ".join(rules[issue] for issue in issues)
            for level, issues in levels.items()
        }
    )


def rule_violation_columns(period: Period) -> list[Column]:
    """Return one column per rule, in order of precedence, holding its issue type if violated and null otherwise."""
    return [
        _first_match({issue: condition})
        for issue, condition in _rule_conditions(period).items()
    ]

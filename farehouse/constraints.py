"""Row-level table constraints. As in SQL, nulls pass every constraint except `not_null`."""

from __future__ import annotations

from dataclasses import dataclass


class ConstraintError(ValueError):
    """Raised when rows violate a declared constraint or key. The rows are not published."""


@dataclass(frozen=True)
class Constraint:
    rule: str
    column: str
    violated_when: str


def not_null(*columns: str) -> tuple[Constraint, ...]:
    return tuple(
        Constraint("not_null", column, f"{column} IS NULL") for column in columns
    )


def positive(*columns: str) -> tuple[Constraint, ...]:
    return tuple(Constraint("positive", column, f"{column} <= 0") for column in columns)


def non_negative(*columns: str) -> tuple[Constraint, ...]:
    return tuple(
        Constraint("non_negative", column, f"{column} < 0") for column in columns
    )


def in_range(**bounds: tuple[int, int]) -> tuple[Constraint, ...]:
    return tuple(
        Constraint("in_range", column, f"{column} NOT BETWEEN {low} AND {high}")
        for column, (low, high) in bounds.items()
    )


def one_of(**allowed_values: tuple[str, ...]) -> tuple[Constraint, ...]:
    return tuple(
        Constraint(
            "one_of", column, f"{column} NOT IN ({', '.join(map(repr, values))})"
        )
        for column, values in allowed_values.items()
    )


def max_length(**limits: int) -> tuple[Constraint, ...]:
    """Build maximum-length constraints, measured in Unicode code points."""
    return tuple(
        Constraint("max_length", column, f"length({column}) > {limit}")
        for column, limit in limits.items()
    )


def fits_decimal(**column_types: str) -> tuple[Constraint, ...]:
    return tuple(
        Constraint(
            "fits_decimal",
            column,
            f"{column} IS NOT NULL AND try_cast({column} AS {data_type}) IS NULL",
        )
        for column, data_type in column_types.items()
    )

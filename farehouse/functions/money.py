"""Exact decimal arithmetic. Every result is rounded once to two decimal places, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
PERCENT_TYPE = "decimal(5,2)"


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def round_money(
    value: Column | str, as_type: str = AMOUNT_TYPE, default: int | None = None
) -> Column:
    """Round a decimal to `as_type`, replacing nulls with `default` if provided."""
    value = _to_column(value)
    return (value if default is None else F.coalesce(value, F.lit(default))).cast(
        as_type
    )


def money_sum(amount: str) -> Column:
    """Sum a SQL expression with at most two decimal places, returning 0 if there are no non-null values.

    Sums integer cents because Spark's decimal sum would allocate big integers for every row. A total beyond 92
    quadrillion fails the job. An approximate floating-point sum detects this overflow, since the integer sum would
    silently wrap around without ANSI mode.
    """
    total_cents = f"coalesce(sum(bigint(({amount}) * 100)), 0)"
    overflow = "raise_error('A sum of money overflows 92 quadrillion')"
    return F.expr(
        f"CAST(if(abs(sum(double({amount}))) > 9.2E16, {overflow}, {total_cents}) * 0.01 AS {TOTAL_TYPE})"
    )


def exact_ratio(
    total: Column | str,
    count: Column | str,
    as_type: str = AMOUNT_TYPE,
    default: int | None = None,
) -> Column:
    """Return `total / count`, or `default` if the ratio is undefined.

    Use this for averages to avoid double rounding: Spark's `avg` rounds to six decimal places first, so 0.00499975
    ends up as 0.01.
    """
    return round_money(
        F.try_divide(_to_column(total).cast(TOTAL_TYPE), _to_column(count)),
        as_type,
        default,
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    return exact_ratio(_to_column(numerator) * 100, denominator, PERCENT_TYPE)

"""Rename and cast source file columns to match a table schema.

A plain cast truncates 1.5 passengers to 1, fails on NaN and, depending on session config, turns overflow into null.
Here NaN becomes null, bytes are decoded, and a value that cannot be cast safely makes its row *unloadable*.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from farehouse.functions.rows import quoted

LOADABLE = "loadable"

_FLOATS = ("float", "double")
_INTEGERS = ("tinyint", "smallint", "int", "bigint")
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


@dataclass(frozen=True)
class _Conversion:
    """SQL for casting one column: the new `value`, valid where `fits` is true, and whether the input is `present`.

    `checked_cast` is a shorter cast-or-fail expression, set when Spark's built-in cast is equivalent in ANSI mode.
    """

    value: str
    fits: str = "true"
    present: str = "false"
    checked_cast: str | None = None


def _float_to_decimal(column: str, precision: int, scale: int) -> tuple[str, str]:
    """Return SQL that rounds a double by its shortest decimal representation (1.005 gives 1.01), and a range check.

    Spark's cast does this by formatting and parsing every value, which would dominate load time. Instead, take the
    nearest multiple of half a unit, offset it slightly toward the original double, and round the result. The value is
    expressed as an interval of seconds because Spark casts those to decimal with 64-bit arithmetic.
    """
    multiplier = 2 * 10**scale
    half_units = f"rint({column} * {multiplier}D)"
    quarter_units = (
        f"2D * {half_units} + signum({column} - {half_units} / {multiplier}D)"
    )
    value = f"CAST(({quarter_units}) * INTERVAL '{Decimal(1) / (2 * multiplier)}' SECOND AS decimal({precision},{scale}))"
    return (
        value,
        f"abs({column}) < {10 ** (precision - scale) - Decimal(1) / multiplier}D",
    )


def _build_conversion(name: str, source_type: str, target_type: str) -> _Conversion:
    column = quoted(name)
    if source_type == "binary" and target_type == "string":
        return _Conversion(f"make_valid_utf8(CAST({column} AS string))")
    if source_type == target_type:
        return _Conversion(
            f"nanvl({column}, NULL)" if source_type in _FLOATS else column
        )

    value = f"try_cast({column} AS {target_type})"
    fits = f"{value} IS NOT NULL"
    present = (
        f"{column} != double('NaN')"
        if source_type in _FLOATS
        else f"{column} IS NOT NULL"
    )
    if target_type in _INTEGERS and (
        source_type in _FLOATS or _DECIMAL.fullmatch(source_type)
    ):
        limit = 2 ** (8 * 2 ** _INTEGERS.index(target_type) - 1)
        is_valid_integer = f"{column} >= -{limit}D AND {column} < {limit}D AND {column} = rint({column})"
        return _Conversion(
            f"CAST({column} AS {target_type})", is_valid_integer, present
        )
    if source_type == "double" and (decimal_match := _DECIMAL.fullmatch(target_type)):
        precision, scale = map(int, decimal_match.groups())
        # Beyond these limits, a double cannot distinguish adjacent rounding ties, or the interval overflows.
        if precision <= 14 and scale <= 4 and precision - scale <= 10:
            value, fits = _float_to_decimal(column, precision, scale)
    return _Conversion(
        value,
        fits,
        present,
        None if source_type in _FLOATS else f"CAST({column} AS {target_type})",
    )


def _build_conversions(
    df: DataFrame, types: Mapping[str, str]
) -> dict[str, _Conversion]:
    return {
        name: (
            _build_conversion(name, source_type, types[name])
            if name in types
            else _Conversion(quoted(name))
        )
        for name, source_type in df.dtypes
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in `types` and pass through the rest. The job fails if a value does not fit its target type."""
    ansi_enabled = df.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"

    def build_strict_cast(name: str, conv: _Conversion) -> str:
        if conv.fits == "true":
            return conv.value
        if ansi_enabled and conv.checked_cast:
            return conv.checked_cast
        message = re.sub(r"['\\]", "", f"A value of {name} does not fit {types[name]}")
        return f"CASE WHEN {conv.fits} THEN {conv.value} WHEN {conv.present} THEN raise_error('{message}') END"

    conversions = _build_conversions(df, types)
    return df.selectExpr(
        *(
            f"{build_strict_cast(name, conv)} AS {quoted(name)}"
            for name, conv in conversions.items()
        )
    )


def try_cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast like `cast_columns`, but set invalid values to null and the row's `loadable` to false instead of failing."""
    conversions = _build_conversions(df, types)
    any_cast_failed = " OR ".join(
        f"({conv.present} AND NOT ({conv.fits}))" for conv in conversions.values()
    )
    return df.selectExpr(
        *(
            f"if({conv.fits}, {conv.value}, NULL) AS {quoted(name)}"
            for name, conv in conversions.items()
        ),
        f"({any_cast_failed}) IS NOT TRUE AS {LOADABLE}",
    )


def rename_by_position(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns to `names` by position, skipping those in `keep`. Source headers are ignored."""
    source_cols = [name for name in df.columns if name not in keep]
    if len(source_cols) != len(names):
        raise ValueError(
            f"Expected {len(names)} columns but found {len(source_cols)}: {', '.join(source_cols)}"
        )
    new_names = iter(names)
    return df.toDF(*(name if name in keep else next(new_names) for name in df.columns))


def conform(
    df: DataFrame, schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns by position, then apply `cast_columns`."""
    return cast_columns(rename_by_position(df, list(schema), keep), schema)


def try_conform(
    df: DataFrame, schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns by position, then apply `try_cast_columns`."""
    return try_cast_columns(rename_by_position(df, list(schema), keep), schema)

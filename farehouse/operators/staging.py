"""Normalize column names and missing values in raw files. No rows are added, removed or validated."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from farehouse.functions.labels import UNKNOWN
from farehouse.functions.rows import quoted
from farehouse.sources.files import MISSING_TOKENS
from farehouse.tables import ZONE_TEXT_COLUMNS

# Word boundaries in a header: before a trailing "ID", and before an uppercase letter after a lowercase letter or digit.
_WORD_START = re.compile(r"(?<=[A-Za-z0-9])(?=ID\Z)|(?<=[a-z0-9])(?=[A-Z])")


def snake_case(header: str) -> str:
    """Convert `RatecodeID` to `ratecode_id`. Keeps spaces and acronyms: `PULocationID` becomes `pulocation_id`."""
    return re.sub("_{2,}", "_", "_".join(_WORD_START.split(header))).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(snake_case, df.columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    columns = [
        (quoted(name), dtype in ("float", "double")) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if is_float else name
            for name, is_float in columns
        )
    )


def fill_unknown(
    df: DataFrame, columns: Iterable[str] = ZONE_TEXT_COLUMNS, value: str = UNKNOWN
) -> DataFrame:
    """Fill nulls in the given string columns, ignoring columns that are not in the DataFrame."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.fillna(value, existing_cols) if existing_cols else df


def normalize_trips(raw_trips: DataFrame) -> DataFrame:
    return nan_to_null(snake_case_columns(raw_trips))


def normalize_zones(raw_zones: DataFrame) -> DataFrame:
    return fill_unknown(snake_case_columns(raw_zones))


def normalize_zone_cells(raw_cells: DataFrame) -> DataFrame:
    """Apply `normalize_zones` to a table of raw CSV values, first replacing missing-value tokens with null."""
    return normalize_zones(raw_cells.replace(list(MISSING_TOKENS), None))

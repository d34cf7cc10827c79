"""Lossless JSON serialization and hashing of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def row_to_json(columns: Iterable[str]) -> Column:
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


def row_from_json(json_column: str, schema: Mapping[str, str]) -> Column:
    """Parse `row_to_json` output into a struct with the fields in `schema`. Malformed JSON raises an error."""
    return F.from_json(
        json_column, to_ddl(schema), {**_LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )


def row_hash(columns: Iterable[str], seed: int) -> Column:
    """Compute a 64-bit hash of the columns, including a null flag for each because Spark's hashes skip nulls."""
    hash_inputs = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns
    )
    return F.expr(f"xxhash64({seed}L, {hash_inputs})")

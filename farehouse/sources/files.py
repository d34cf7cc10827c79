"""Read and write Parquet and CSV datasets. A dataset is a single file or a folder of part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.rows import quoted
from farehouse.sources.filesystem import Location

# CSV values read as null (the pandas defaults). Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180. By default, Spark escapes with a backslash, trims values on write and ends a record at any line break.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _require_non_empty_file(spark: SparkSession, path: str) -> None:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"No such file: {path}")
    if location.is_empty_file():
        raise ValueError(f"The file has no content: {path}")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its embedded schema. Raises if the file is missing or zero bytes."""
    _require_non_empty_file(spark, path)
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    missing: Sequence[str] = MISSING_TOKENS,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with a header, converting `missing` tokens to null. Raises if the file is missing or zero bytes.

    Values are read as unmodified strings. With `infer_types`, an extra pass detects all-numeric columns and casts
    them to bigint or double.
    """
    _require_non_empty_file(spark, path)
    df = spark.read.options(**_CSV_DIALECT).csv(path)
    df = df.replace(list(missing), None) if missing else df
    return _infer_numeric_columns(df) if infer_types else df


def _infer_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast all-numeric columns to bigint or double.

    Spark's schema inference supports only one null token and would infer a column containing `N/A` as string.
    """
    quoted_names = [quoted(name) for name in df.columns]

    def build_type_inference_sql(name: str) -> str:
        cases = (
            f"WHEN count(try_cast({name} AS {dtype})) THEN '{dtype}'"
            for dtype in ("bigint", "double")
        )
        return f"CASE count({name}) WHEN 0 THEN 'string' {' '.join(cases)} ELSE 'string' END"

    inferred_types = df.selectExpr(*map(build_type_inference_sql, quoted_names)).first()
    return df.select(
        *(F.col(name).cast(dtype) for name, dtype in zip(quoted_names, inferred_types))
    )


def save(df: DataFrame, path: str) -> None:
    """Write a new dataset, inferring the format from the path's extension. Never overwrites an existing dataset."""
    if path.endswith(".parquet"):
        df.write.parquet(path)
    elif path.endswith(".csv"):
        df.write.options(**_CSV_DIALECT, quoteAll=True).csv(path)
    else:
        raise ValueError(
            f"Cannot tell the format of {path}: its suffix is neither .csv nor .parquet"
        )

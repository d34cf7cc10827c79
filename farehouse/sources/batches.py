"""Read and write the Parquet folders that back warehouse tables. A batch is the output of a single write."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.constraints import ConstraintError
from farehouse.functions.clock import timestamp_literal, utc_now
from farehouse.functions.identifiers import surrogate_key
from farehouse.functions.rows import to_ddl, quoted
from farehouse.sources.filesystem import Location
from farehouse.tables import UPDATED_AT, Table

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Batch:
    """A newly written folder under a table's base path (`home`), with its write metrics."""

    spark: SparkSession
    table: Table
    home: str
    folder: str
    row_count: int
    highest_id: int

    @property
    def folders(self) -> list[str]:
        return [self.folder] if self.row_count else []

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, self.home, self.folders, self.table.stored_columns
        ).select(*self.table.columns)


def write_batch(
    table: Table, table_path: str, df: DataFrame, first_id: int, updated_at: datetime
) -> Batch:
    """Write a DataFrame to a new batch folder, raising `ConstraintError` if any row violates a table constraint.

    ID generation, row counts and constraint checks run in the write tasks, in a single pass with no shuffle. Each task
    writes one file per table partition in its input, so trips in roughly arrival order produce few files. Pass
    shuffled data through `rebalance_by_partition` first.
    """
    df = _with_partition_column(table, df)
    input_columns = df.columns
    defaults = {
        table.generated_id: surrogate_key(first_id),
        UPDATED_AT: timestamp_literal(updated_at),
    }
    fill_exprs = {
        name: F.coalesce(name, value) if name in input_columns else value
        for name, value in defaults.items()
    }
    df = df.withColumns(
        {name: value for name, value in fill_exprs.items() if name in table.columns}
    ).selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in table.stored_columns.items()
        )
    )

    checks = {
        f"{rule.rule}({rule.column})": f"count_if({rule.violated_when})"
        for rule in table.constraints
    }
    metric_exprs = {
        "row_count": "count(1)",
        "highest_id": f"max({table.generated_id or 0})",
        **checks,
    }
    observation = Observation()
    folder = _new_batch_folder_name()
    writer = df.observe(
        observation,
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in metric_exprs.items()),
    ).write
    writer.parquet(f"{table_path}/{folder}", partitionBy=table.partition_by)

    metrics = observation.get
    if violations := [
        f"{metrics[check]} break {check}" for check in checks if metrics[check]
    ]:
        raise ConstraintError(
            f"Of {metrics['row_count']} rows for {table.name}, {' and '.join(violations)}"
        )
    return Batch(
        df.sparkSession,
        table,
        table_path,
        folder,
        metrics["row_count"],
        metrics["highest_id"] or 0,
    )


def rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance on the table's partition column so that skewed partitions are split evenly across write tasks."""
    partition_columns = [table.partition_by] if table.partition_by else []
    return _with_partition_column(table, df).hint("rebalance", *partition_columns)


def write_records(
    spark: SparkSession, table: Table, table_path: str, records: Sequence[Mapping]
) -> Batch:
    """Write a small set of job metadata records to a new batch folder.

    Runs on the driver without a Spark job, so failures can be recorded even when the cluster can no longer run tasks.
    """
    buffer = pa.BufferOutputStream()
    folder = _new_batch_folder_name()
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(table.columns)))
    pq.write_table(pa.Table.from_pylist(list(records), schema), buffer)
    Location(spark, f"{table_path}/{folder}/part-0.parquet").write_bytes(
        buffer.getvalue().to_pybytes()
    )
    highest_id = max(
        (record[table.generated_id] for record in records if table.generated_id),
        default=0,
    )
    return Batch(spark, table, table_path, folder, len(records), highest_id)


def read_folders(
    spark: SparkSession,
    table_path: str,
    folders: Sequence[str],
    schema: Mapping[str, str],
) -> DataFrame:
    """Read the given batch folders, or partition folders within batches, in a single scan."""
    if not folders:
        return spark.sql(empty_select_sql(schema))
    reader = spark.read.schema(to_ddl({**schema, "batch": "string"})).option(
        "basePath", table_path
    )
    return reader.parquet(*(f"{table_path}/{folder}" for folder in folders)).selectExpr(
        *map(quoted, schema)
    )


def empty_select_sql(schema: Mapping[str, str]) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return f"SELECT {null_columns} WHERE false"


def list_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct table partition values in `df`, formatted as they appear in folder names."""
    values_df = _with_partition_column(table, df).selectExpr(
        f"coalesce(string({table.partition_by}), '{_NULL_PARTITION}')"
    )
    return [value for (value,) in values_df.distinct().collect()]


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    if table.partition_default and table.partition_by not in df.columns:
        return df.withColumn(table.partition_by, F.expr(table.partition_default))
    return df


def _new_batch_folder_name() -> str:
    return f"batch={utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

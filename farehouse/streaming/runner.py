"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.identifiers import run_id_for
from farehouse.functions.rows import to_ddl
from farehouse.plans.auditing import audited
from farehouse.sources.scratch import scratch_scope
from farehouse.sources.warehouse import Transaction, Warehouse


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` recursively, splitting any backlog into micro-batches of `max_batch_bytes`."""
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(path)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[Transaction, DataFrame], int | None],
    *,
    every: str | None = None,
    audit_as: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `batch_handler` in its own transaction.

    Spark retries a micro-batch if the query fails before the batch is checkpointed. The batch ID is committed
    atomically with the data, so retries of committed batches are detected and skipped, making writes idempotent.

    Args:
        name: Identifies the job in this warehouse. Restarting with the same name resumes from its checkpoint.
        every: A trigger interval such as "1 minute". If omitted, the query processes all available data and stops.
        audit_as: The audit stage to record each micro-batch under, with the row count returned by `batch_handler`.
    """
    bookmark_key = f"stream/{name}"

    def apply_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> int | None:
        txn.bookmarks[bookmark_key] = batch_id
        with scratch_scope():
            return batch_handler(txn, batch_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_id = warehouse.bookmark(bookmark_key)
        if committed_id is not None and batch_id < committed_id:
            raise RuntimeError(
                f"The checkpoint of {name} is at batch {batch_id}, but its tables are at {committed_id}"
            )
        if batch_id == committed_id:
            # Spark only commits a micro-batch's state if its rows are consumed, so write them to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        elif audit_as:
            with audited(
                warehouse, audit_as, run_id_for(f"{name}__{batch_id}")
            ) as attempt:
                attempt.rows_affected = apply_batch(attempt.change, batch_df, batch_id)
                attempt.message = f"Batch {batch_id} of {name}"
        else:
            with warehouse.transaction() as txn:
                apply_batch(txn, batch_df, batch_id)

    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("_checkpoints", name))
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
        .start()
    )

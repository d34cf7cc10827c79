"""Replay a stored table through a streaming job to backfill the job's tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.session import run_concurrently
from farehouse.sources.filesystem import Location
from farehouse.sources.scratch import scratch_folder
from farehouse.streaming.runner import read_parquet_stream

_MIN_FILE_ROWS = 25_000


def replay(
    df: DataFrame,
    schema: Mapping[str, str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Split `df` into chunks of files and run the streaming job to completion after each chunk arrives.

    Each source file is split in row order, so late-arriving rows in the source also arrive late in the stream. The job
    must resume from its checkpoint for each chunk.

    Args:
        df: A direct scan of Parquet files.
        schema: The schema that the stream uses to read its files.
        start_query: Starts the job on a stream of those files.
    """
    spark = df.sparkSession
    scratch = Location(spark, scratch_folder(spark))
    landing = scratch / "landing"
    landing.make_folder()

    row_index_df = df.select("_metadata.row_index")
    total_rows, max_source_file_rows = row_index_df.selectExpr(
        "count(1)", "coalesce(max(row_index), 0) + 1"
    ).first()
    chunk_expr = F.expr(
        f"_metadata.row_index * {num_chunks} div {max_source_file_rows}"
    )
    # Write enough files per chunk to use every core.
    rows_per_file = max(
        total_rows // (num_chunks * spark.sparkContext.defaultParallelism) + 1,
        _MIN_FILE_ROWS,
    )

    def write_chunk(chunk_id: int) -> str:
        folder = f"delivery-{chunk_id}"
        writer = df.filter(chunk_expr == chunk_id).toDF(*schema).write
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            (scratch / folder).uri
        )
        return folder

    chunk_folders = run_concurrently(
        spark, *(partial(write_chunk, chunk_id) for chunk_id in range(num_chunks))
    )
    stream_df = read_parquet_stream(spark, landing.uri, schema)
    for folder in chunk_folders:
        (scratch / folder).move_to(landing / folder)
        start_query(stream_df).awaitTermination()

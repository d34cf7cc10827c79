"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farehouse.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`, kept until the application or the enclosing `scratch_scope` ends.

    Only a local session may leave that setting out, since its executors share the machine's temporary folder.
    """
    shared_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_root = f"file://{tempfile.gettempdir()}"
    folder = TemporaryFolder(spark, shared_root)
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so that streams do not accumulate them."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics for
    join planning: a small DataFrame is broadcast without shuffling the other side, and a large one uses a regular
    shuffle join, where adaptive query execution can split skewed partitions.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark)
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_and_measure(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get

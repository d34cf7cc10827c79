"""Parquet tables with atomic multi-table transactions.

Overwriting a Parquet folder deletes the existing data before the new data is validated, and cannot span tables.
Instead, each write goes to a new folder, is validated, and is then committed by adding a small manifest that lists
the current folders of each table:

    <root>/silver/taxi_trips_cleaned/batch=<id>/pickup_date=2026-01-05/part-*.parquet
    <root>/_manifests/0000000007.json

Commits are metadata-only, regardless of table size. A failed job leaves only unreferenced folders, and a DataFrame
stays pinned to the snapshot it was read from. This module never deletes data; `unused_folders` lists the folders that
a retention policy may remove. A warehouse supports one writing job at a time and any number of readers.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.clock import utc_now
from farehouse.sources.batches import Batch, read_folders, write_batch, write_records
from farehouse.sources.files import save
from farehouse.sources.filesystem import Location
from farehouse.sources.manifests import Manifest, ManifestFolder, TableState
from farehouse.sources.scratch import scratch_folder
from farehouse.tables import Table

_STAGING = "staging"


class MissingTableError(LookupError):
    """Raised when reading a table that has not been created or written."""


class WriteConflictError(RuntimeError):
    """Raised when another job concurrently modified a table that this transaction writes to."""


class Warehouse:
    """The tables and staged files under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = ManifestFolder(Location(spark, self.path("_manifests")))
        self._publishing = threading.Lock()
        self._last_scan: dict[str, tuple[TableState, DataFrame]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage that lasts until the application exits."""
        return cls(spark, scratch_folder(spark))

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def home(self, table: Table) -> str:
        return self.path(*table.name.split("."))

    def stored_tables(self) -> Mapping[str, TableState]:
        return self._manifests.latest().tables

    def state(self, table: Table) -> TableState | None:
        return self.stored_tables().get(table.name)

    def bookmark(self, name: str) -> Any:
        """Return the bookmark's last committed value, or None if it is not set."""
        return self._manifests.latest().bookmarks.get(name)

    def read(self, table: Table, with_partition: bool = False) -> DataFrame:
        """Read the table's latest committed snapshot. `with_partition` includes its hidden partition column, if any."""
        return self.scan(table, self.state(table), with_partition)

    def scan(
        self, table: Table, state: TableState | None, with_partition: bool = False
    ) -> DataFrame:
        """Read the table snapshot described by `state`."""
        if state is None:
            raise MissingTableError(f"There is no table {table.name} under {self.root}")
        # Folders are immutable, so reads of the same snapshot can reuse one file listing.
        cached_state, df = self._last_scan.get(table.name, (None, None))
        if cached_state != state:
            df = read_folders(
                self.spark,
                self.home(table),
                state.folders,
                {**state.columns, **table.hidden_columns},
            )
            self._last_scan[table.name] = (state, df)
        return (
            df
            if with_partition or not table.hidden_columns
            else df.drop(*table.hidden_columns)
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically on exit, unless the block raises."""
        txn = Transaction(self)
        yield txn
        if txn.tables or txn.bookmarks:
            self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        with self._publishing:
            latest = self._manifests.latest()
            for name in txn.tables:
                if latest.tables.get(name) != txn.started_from[name]:
                    raise WriteConflictError(f"{name} was changed by another job")
            tables = {**latest.tables, **txn.tables}
            bookmarks = {**latest.bookmarks, **txn.bookmarks}
            self._manifests.add(Manifest(latest.version + 1, tables, bookmarks))

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not already exist."""
        with self.transaction() as txn:
            txn.truncate(*(table for table in tables if txn.state(table) is None))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored rows, selecting the columns of `df`."""
        with self.transaction() as txn:
            txn.replace(table, df)
        return self.read(table, with_partition=True).select(*df.columns)

    def stage(self, df: DataFrame, name: str) -> None:
        """Stage a `.parquet` or `.csv` dataset, replacing any with the same name once the write completes."""
        folder = uuid.uuid4().hex
        save(df, self.path(_STAGING, folder, name))
        with self.transaction() as txn:
            txn.bookmarks[f"{_STAGING}/{name}"] = folder

    def staged_path(self, name: str) -> str:
        folder = self.bookmark(f"{_STAGING}/{name}")
        if folder is None:
            raise FileNotFoundError(f"{name} has not been staged under {self.root}")
        return self.path(_STAGING, folder, name)

    def unused_folders(self) -> list[str]:
        """List batch and staging folders that were replaced or never committed. Call only when no job is writing."""
        latest = self._manifests.latest()
        referenced = {
            name.replace(".", "/"): state.folders
            for name, state in latest.tables.items()
        }
        referenced[_STAGING] = [
            folder
            for name, folder in latest.bookmarks.items()
            if name.startswith(f"{_STAGING}/")
        ]
        unused = []
        for parent, folders in referenced.items():
            names = set(Location(self.spark, self.path(parent)).names())
            unused += [
                self.path(parent, name)
                for name in sorted(names - {folder.split("/")[0] for folder in folders})
            ]
        return unused


class Transaction:
    """A set of changes that are written immediately but only become visible when `Warehouse.transaction` commits.

    All rows in a transaction get the same `updated_at`. Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.stamp = utc_now()
        self.started_from: dict[str, TableState | None] = {}
        self.tables: dict[str, TableState] = {}
        self.bookmarks: dict[str, Any] = {}

    def state(self, table: Table) -> TableState | None:
        if table.name not in self.started_from:
            self.started_from[table.name] = self.warehouse.state(table)
        return self.tables.get(table.name, self.started_from[table.name])

    def read(self, table: Table, with_partition: bool = False) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self.warehouse.scan(table, self.state(table), with_partition)

    def read_partitions(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        folders, _ = self._split(table, partitions)
        df = read_folders(
            self.spark, self.warehouse.home(table), folders, table.stored_columns
        )
        return df.select(*table.columns)

    def next_id(self, table: Table) -> int:
        state = self.state(table)
        return state.next_id if state else 1

    def batch_count(self, table: Table) -> int:
        return len(self._folders(table))

    def truncate(self, *tables: Table) -> None:
        for table in tables:
            self.tables[table.name] = TableState(
                dict(table.columns), [], self.next_id(table)
            )

    def replace(self, table: Table, df: DataFrame) -> Batch:
        return self._write(table, [], df)

    def append(self, table: Table, df: DataFrame) -> Batch:
        return self._write(table, self._folders(table), df)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable
    ) -> Batch:
        """Drop the given partitions and append `df`. Files in other partitions are not read or rewritten."""
        _, retained_folders = self._split(table, partitions)
        return self._write(table, retained_folders, df)

    def append_records(
        self, table: Table, records: Sequence[Mapping], instead_of: Batch | None = None
    ) -> Batch:
        """Append a small set of metadata records without a Spark job, optionally replacing an earlier batch."""
        retained_folders = list(self._folders(table))
        if instead_of:
            if instead_of.folder not in retained_folders:
                raise WriteConflictError(
                    f"The rows to withdraw from {table.name} were already replaced"
                )
            retained_folders.remove(instead_of.folder)
        return self._add(
            retained_folders,
            write_records(self.spark, table, self.warehouse.home(table), records),
        )

    def _write(
        self, table: Table, retained_folders: Sequence[str], df: DataFrame
    ) -> Batch:
        table_path = self.warehouse.home(table)
        return self._add(
            retained_folders,
            write_batch(table, table_path, df, self.next_id(table), self.stamp),
        )

    def _add(self, folders: Sequence[str], batch: Batch) -> Batch:
        next_id = max(self.next_id(batch.table), batch.highest_id + 1)
        self.tables[batch.table.name] = TableState(
            dict(batch.table.columns), [*folders, *batch.folders], next_id
        )
        return batch

    def _split(self, table: Table, partitions: Iterable) -> tuple[list[str], list[str]]:
        """Split the table's folders into those that match the given partitions and those that do not.

        A batch that only partly matches is expanded into its partition folders.
        """
        requested = {f"{table.partition_by}={value}" for value in partitions}
        matched, unmatched = [], []
        for folder in self._folders(table):
            batch, _, partition = folder.partition("/")
            existing = (
                {partition}
                if partition
                else set(
                    Location(self.spark, f"{self.warehouse.home(table)}/{batch}").names(
                        "*=*"
                    )
                )
            )
            for group, names in (
                (matched, existing & requested),
                (unmatched, existing - requested),
            ):
                group += (
                    [folder]
                    if names == existing
                    else [f"{batch}/{name}" for name in sorted(names)]
                )
        return matched, unmatched

    def _folders(self, table: Table) -> Sequence[str]:
        """Return the table's current folders, checking that their schema matches the one declared for new batches."""
        state = self.state(table)
        if state and state.folders and state.columns != table.columns:
            raise ValueError(
                f"{table.name} is stored with other columns than it now declares; replace it whole"
            )
        return state.folders if state else []

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from farehouse.constraints import ConstraintError, non_negative
from farehouse.plans.maintenance import compact
from farehouse.queries.inputs import Inputs
from farehouse.sources.batches import list_partition_values
from farehouse.sources.catalog import register_views
from farehouse.sources.filesystem import Location
from farehouse.sources.scratch import scratch_folder, scratch_scope
from farehouse.sources.warehouse import MissingTableError, Warehouse, WriteConflictError
from farehouse.tables import Table
from tests.builders import make_arrow_table, make_df
from tests.comparing import rows

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)

UNPARTITIONED_TABLE = Table(
    "test.plain",
    {"id": "bigint", "value": "bigint"},
    constraints=non_negative("value"),
    generated_id="id",
)
PARTITIONED_TABLE = Table(
    "test.by_day", {"day": "date", "value": "bigint"}, partition_by="day"
)


@pytest.fixture
def values(spark):
    return lambda *numbers: make_df(spark, zip(numbers), {"value": "bigint"})


def test_transaction_writes_are_isolated_until_commit(warehouse, values):
    warehouse.replace(UNPARTITIONED_TABLE, values(1))
    with warehouse.transaction() as txn:
        txn.append(UNPARTITIONED_TABLE, values(2))
        assert rows(txn.read(UNPARTITIONED_TABLE), "value") == [(1,), (2,)]
        assert rows(warehouse.read(UNPARTITIONED_TABLE), "value") == [(1,)]
    assert rows(
        Warehouse(warehouse.spark, warehouse.root).read(UNPARTITIONED_TABLE), "value"
    ) == [(1,), (2,)]


def test_constraint_violation_rolls_back_all_tables(spark, warehouse, values):
    warehouse.replace(UNPARTITIONED_TABLE, values(1))
    with pytest.raises(
        ConstraintError, match=r"2 break non_negative\(value\)"
    ), warehouse.transaction() as txn:
        txn.replace(
            PARTITIONED_TABLE, make_df(spark, [(MONDAY, 1)], PARTITIONED_TABLE.columns)
        )
        txn.replace(UNPARTITIONED_TABLE, values(-1, -2, None, 3))
    assert rows(warehouse.read(UNPARTITIONED_TABLE), "value") == [(1,)]
    with pytest.raises(MissingTableError):
        warehouse.read(PARTITIONED_TABLE)


def test_replace_keeps_old_snapshot_readable_and_reports_its_folder_unused(
    warehouse, values
):
    snapshot_df = warehouse.replace(UNPARTITIONED_TABLE, values(1))
    assert warehouse.unused_folders() == []
    warehouse.replace(UNPARTITIONED_TABLE, snapshot_df.selectExpr("value + 1 AS value"))
    assert rows(snapshot_df) == [(1,)]
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_generated_ids_stay_unique_across_appends(warehouse, values):
    for _ in range(3):
        with warehouse.transaction() as txn:
            txn.append(UNPARTITIONED_TABLE, values(*range(20)).repartition(3))
    assert (
        warehouse.read(UNPARTITIONED_TABLE).select("id").dropna().distinct().count()
        == 60
    )


def test_task_retries_preserve_rows_counts_and_unique_ids(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = (
        spark.range(60_000, numPartitions=2)
        .toDF("value")
        .mapInArrow(fail_on_first_attempt, "value bigint")
    )
    with warehouse.transaction() as txn:
        assert txn.replace(UNPARTITIONED_TABLE, flaky_df).row_count == 60_000
    assert rows(
        warehouse.read(UNPARTITIONED_TABLE),
        "count(1)",
        "count(DISTINCT id)",
        "count(DISTINCT value)",
    ) == [(60_000,) * 3]


@pytest.mark.parametrize("entry_point", ["build_session", "ready-made query"])
def test_task_writes_partitions_concurrently_without_buffering_all_rows(
    spark, tmp_path, entry_point
):
    session = (
        spark
        if entry_point == "build_session"
        else Inputs(spark.newSession(), str(tmp_path)).spark
    )
    (mixed_days_batch,) = make_arrow_table(
        [(MONDAY, 1), (TUESDAY, 2), (None, 3)] * 10_000, PARTITIONED_TABLE.columns
    ).to_batches()

    def yield_batches_and_wait_for_files(_):
        yield from [mixed_days_batch] * 5
        deadline = time.monotonic() + 15
        while len(list(tmp_path.rglob("*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("The task is holding its rows back")
            time.sleep(0.05)

    input_df = session.range(1, numPartitions=1).mapInArrow(
        yield_batches_and_wait_for_files, "day date, value bigint"
    )
    stored_df = Warehouse(session, str(tmp_path)).replace(PARTITIONED_TABLE, input_df)
    assert rows(stored_df.groupBy("day").sum("value")) == [
        (None, 150_000),
        (MONDAY, 50_000),
        (TUESDAY, 100_000),
    ]
    assert len(stored_df.inputFiles()) == 3


def test_writes_all_partitions_when_concurrent_writer_limit_is_exceeded(
    spark, warehouse
):
    input_df = spark.range(330, numPartitions=1).selectExpr(
        f"DATE '{MONDAY}' + int(id % 110) AS day", "id AS value"
    )
    assert rows(warehouse.replace(PARTITIONED_TABLE, input_df)) == rows(input_df)


def test_write_conflict_preserves_concurrent_commit(warehouse, values):
    with pytest.raises(WriteConflictError), warehouse.transaction() as txn:
        txn.append(UNPARTITIONED_TABLE, values(1))
        Warehouse(warehouse.spark, warehouse.root).replace(
            UNPARTITIONED_TABLE, values(2)
        )
    assert rows(warehouse.read(UNPARTITIONED_TABLE), "value") == [(2,)]


def test_create_preserves_existing_rows_and_initializes_new_table_schema(
    warehouse, values
):
    warehouse.replace(UNPARTITIONED_TABLE, values(1))
    warehouse.create(UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    assert warehouse.read(UNPARTITIONED_TABLE).count() == 1
    assert (
        warehouse.read(PARTITIONED_TABLE).dtypes,
        warehouse.read(PARTITIONED_TABLE).count(),
    ) == (list(PARTITIONED_TABLE.columns.items()), 0)


def test_append_rejects_schema_mismatch(warehouse, values):
    warehouse.replace(UNPARTITIONED_TABLE, values(1))
    with pytest.raises(
        ValueError, match="other columns"
    ), warehouse.transaction() as txn:
        txn.append(
            replace(UNPARTITIONED_TABLE, columns={"id": "bigint", "value": "int"}),
            values(2),
        )


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace(
        PARTITIONED_TABLE,
        make_df(
            spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], PARTITIONED_TABLE.columns
        ),
    )
    untouched_files = {
        file
        for file in warehouse.read(PARTITIONED_TABLE).inputFiles()
        if str(MONDAY) not in file
    }
    for value in (4, 5):
        with warehouse.transaction() as txn:
            txn.replace_partitions(
                PARTITIONED_TABLE,
                make_df(spark, [(MONDAY, value)], PARTITIONED_TABLE.columns),
                [MONDAY],
            )
    expected = [(None, 3), (MONDAY, 5), (TUESDAY, 2)]
    assert rows(warehouse.read(PARTITIONED_TABLE)) == expected
    assert untouched_files < set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    partition_values = list_partition_values(
        PARTITIONED_TABLE,
        make_df(spark, [(None, 0), (MONDAY, 0)], PARTITIONED_TABLE.columns),
    )
    assert (
        rows(txn.read_partitions(PARTITIONED_TABLE, partition_values)) == expected[:2]
    )

    register_views(warehouse)
    assert rows(spark.table("test.by_day")) == expected

    compact(warehouse, PARTITIONED_TABLE)
    assert rows(warehouse.read(PARTITIONED_TABLE)) == expected
    assert len(warehouse.state(PARTITIONED_TABLE).folders) == 1


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = scratch_folder(spark)
    second = scratch_folder(spark)
    assert first != second and Path(first).parent == Path(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outside = Location(spark, scratch_folder(spark))
    with scratch_scope():
        inside = Location(spark, scratch_folder(spark))
        assert inside.exists()
    assert outside.exists() and not inside.exists()


def test_new_reader_loads_latest_manifest(spark, warehouse):
    for number in range(20):
        with warehouse.transaction() as txn:
            txn.bookmarks["number"] = number
        assert Warehouse(spark, warehouse.root).bookmark("number") == number


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)

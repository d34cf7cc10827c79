"""Data quality checks that count violations without raising. The caller decides how to handle failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.constraints import Constraint
from farehouse.operators.joins import look_up_zone
from farehouse.tables import Table


@dataclass(frozen=True)
class Check:
    """A named check that counts violations in a table.

    `violated_when` is a SQL predicate evaluated per row or, with `per_key`, per key with its row count in `copies`.
    A check without a predicate reports one violation if the table is empty.
    """

    table: Table
    name: str
    violated_when: str | None
    per_key: tuple[str, ...] = ()


def check_not_empty(table: Table) -> Check:
    return Check(table, "not_empty", None)


def check_not_null(table: Table, name: str, *columns: str) -> Check:
    """Build a check that counts rows with a null in any of the columns."""
    return Check(table, name, " OR ".join(f"{column} IS NULL" for column in columns))


def check_non_negative(table: Table, column: str) -> Check:
    return Check(table, f"{column}_non_negative", f"{column} < 0")


def check_range(table: Table, name: str, column: str, low: int, high: int) -> Check:
    return Check(table, name, f"{column} NOT BETWEEN {low} AND {high}")


def check_min_support(table: Table, column: str, minimum: int) -> Check:
    return Check(table, f"min_{column}", f"{column} < {minimum}")


def check_unique_key(table: Table, key: tuple[str, ...] = ()) -> Check:
    """Build a check that counts duplicated key values, not duplicate rows. `key` defaults to the table's key."""
    key = key or table.key
    return Check(table, f"{'_'.join(key)}_unique", "copies > 1", per_key=key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_checks(
    checks: Sequence[Check], read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one report row per check, numbered in input order.

    Row-level checks on a table share one scan, and an emptiness check reuses any other scan of its table. Violation
    flags from all scans are unioned and counted in a single aggregation.
    """
    scan_keys = {check.table: check.per_key for check in checks if check.violated_when}
    scans: dict[tuple, list[str]] = {}
    result_exprs = []
    for check_no, check in enumerate(checks, start=1):
        per_key = (
            check.per_key if check.violated_when else scan_keys.get(check.table, ())
        )
        predicates = scans.setdefault((check.table, per_key), [])
        scan_filter = f"scan = {list(scans).index((check.table, per_key))}"
        row_count = f"coalesce(sum(if({scan_filter}, copies, 0)), 0)"
        if check.violated_when is None:
            violations = f"if({row_count} = 0, 1L, 0L)"
        else:
            violations = f"count_if({scan_filter} AND flag_{len(predicates)})"
            predicates.append(check.violated_when)
        result_exprs.append(
            f"struct({check_no} AS check_no, '{check.table.name}' AS table_name, '{check.name}' AS check_name, "
            f"{row_count} AS rows_checked, {violations} AS violations)"
        )

    def flag_violations(scan_id: int, table: Table, key: tuple[str, ...]) -> DataFrame:
        df = (
            read_table(table).groupBy(*key).agg(F.expr("count(1) AS copies"))
            if key
            else read_table(table)
        )
        padded = zip_longest(
            range(max(map(len, scans.values()))), scans[table, key], fillvalue="false"
        )
        return df.selectExpr(
            f"{scan_id} AS scan",
            "copies" if key else "1L AS copies",
            *(f"{sql} AS flag_{i}" for i, sql in padded),
        )

    flags_df = union_all(
        flag_violations(scan_id, table, key)
        for scan_id, (table, key) in enumerate(scans)
    )
    return _aggregate_to_report(flags_df, result_exprs)


def _aggregate_to_report(df: DataFrame, result_exprs: Iterable[str]) -> DataFrame:
    """Run a single aggregation and return one report row per SQL struct of aggregates."""
    report = df.selectExpr(f"array({', '.join(result_exprs)}) AS results").selectExpr(
        "inline(results)"
    )
    return report.selectExpr("*", "violations = 0 AS passed")


def check_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one report row per constraint, using a single scan."""
    result_exprs = (
        f"struct('{constraint.rule}' AS rule_name, '{constraint.column}' AS column_name, count(1) AS rows_checked, "
        f"count_if({constraint.violated_when}) AS violations)"
        for constraint in constraints
    )
    return _aggregate_to_report(df, result_exprs)


def any_violation_predicate(constraints: Sequence[Constraint]) -> str:
    """Return a SQL predicate that is true if a row violates any constraint and false otherwise, never null."""
    return f"coalesce({' OR '.join(f'({constraint.violated_when})' for constraint in constraints)}, false)"


def find_orphan_keys(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    key: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Find non-null values in the child's `columns` that have no matching `key` in the parent.

    Returns a `violations` count for each combination of `column_name`, value and `per` columns. Values are aggregated
    before the join, so hot keys cannot skew a shuffle join.
    """
    return (
        child.unpivot(list(per), list(columns), "column_name", key)
        .filter(f"{key} IS NOT NULL")
        .groupBy("column_name", key, *per)
        .agg(F.count("*").alias("violations"))
        .join(parent.select(key), key, "left_anti")
    )


def count_orphan_zone_rows(table: Table, df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one summary row counting the rows checked and the rows with any zone id missing from `zones`."""
    for key in table.zone_keys:
        df = look_up_zone(df, zones, key, **{f"{key}_listed": "true"})
    is_orphan = " OR ".join(
        f"{key} IS NOT NULL AND {key}_listed IS NULL" for key in table.zone_keys
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(1) AS rows_checked",
        f"count_if({is_orphan}) AS violating_rows",
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `total_rows` for each named table. Counting Parquet rows does not decode any columns."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.expr("count(1) AS total_rows"))
        for name, df in tables.items()
    )

"""Merge incoming rows with existing rows, matching on a key or, if there is none, on all columns.

The two sides are unioned and grouped instead of joined. This takes a single shuffle, is null-safe, and lets map-side
aggregation reduce any number of duplicates to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.rows import quoted, row_hash
from farehouse.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Hashes for this many rows take 8 MB, which is within Spark's default broadcast threshold.
_FEW_ROWS = 1_000_000


def _union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def _copy_count_columns() -> list[Column]:
    return [
        F.expr("count_if(NOT is_new) AS old_copies"),
        F.expr("count_if(is_new) AS new_copies"),
    ]


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert `updates` into `target`: insert new keys and overwrite `update_columns` (default: all) for matched keys.

    Incoming nulls overwrite existing values, and columns missing from `updates` are treated as null. `merge_action`
    records the action taken for each row. The job fails if either side has duplicate keys.
    """
    value_cols = [name for name in target.columns if name not in keys]
    overwrite_cols = value_cols if update_columns is None else update_columns

    def build_merge_expr(name: str) -> str:
        use_new = "bool_or(is_new)" if name in overwrite_cols else "bool_and(is_new)"
        new, old = (
            f"any_value(if({side}, {quoted(name)}, NULL), true)"
            for side in ("is_new", "NOT is_new")
        )
        return f"if({use_new}, {new}, {old}) AS {quoted(name)}"

    key_json = f"to_json(struct({', '.join(map(quoted, keys))}))"
    duplicate_key_error = (
        f"raise_error(concat('Cannot merge rows that repeat the key ', {key_json}))"
    )
    action = f"CASE WHEN old_copies = 0 THEN '{INSERTED}' WHEN new_copies = 0 THEN '{KEPT}' ELSE '{UPDATED}' END"
    return (
        _union_old_and_new(target, updates)
        .groupBy(*keys)
        .agg(
            *_copy_count_columns(),
            *(F.expr(build_merge_expr(name)) for name in value_cols),
        )
        .filter(
            f"if(greatest(old_copies, new_copies) > 1, {duplicate_key_error}, true)"
        )
        .selectExpr(*map(quoted, target.columns), f"{action} AS merge_action")
    )


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its occurrence counts, `old_copies` and `new_copies`."""
    return (
        _union_old_and_new(old, new).groupBy(*new.columns).agg(*_copy_count_columns())
    )


def match_offered_rows(
    existing: DataFrame, incoming: DataFrame, probe: Sequence[str]
) -> DataFrame:
    """Return each distinct incoming row with its count in `existing` (`old_copies`) and `incoming` (`new_copies`).

    Most rows have no duplicates, so row hashes are counted first and incoming rows with a unique hash pass straight
    through. As long as the duplicate hashes are few enough to broadcast, only their rows are shuffled in full. Those
    rows are compared on all columns, so hash collisions do not affect the result.

    For a small batch, `existing` is prefiltered on the `probe` columns, which should be highly selective.
    """
    columns = incoming.columns
    existing = existing.select(*columns)
    existing = (
        _semi_join_on_fingerprint(existing, incoming, probe)
        if _is_small(incoming)
        else existing
    )
    combined = _union_old_and_new(existing, incoming)
    digest = row_hash(columns, seed=0)
    counts = combined.groupBy(digest.alias("digest")).agg(*_copy_count_columns())
    duplicate_hashes = materialize(
        counts.filter("new_copies > 0 AND old_copies + new_copies > 1").select("digest")
    )
    # Join on the hash expression. If it were a column, Spark would infer a constraint for every subset of the columns.
    hash_matches = digest == duplicate_hashes["digest"]
    compared = (
        combined.join(duplicate_hashes, hash_matches, "left_semi")
        .groupBy(*columns)
        .agg(*_copy_count_columns())
        .filter("new_copies > 0")
    )
    unique_rows = combined.filter("is_new").join(
        duplicate_hashes, hash_matches, "left_anti"
    )
    return compared.unionByName(
        unique_rows.selectExpr(
            *map(quoted, columns), "0L AS old_copies", "1L AS new_copies"
        )
    )


def prune_to_matching_files(
    existing: DataFrame, incoming: DataFrame, probe: Sequence[str]
) -> DataFrame:
    """Prune a scan to the files that may match an incoming row, reading only the `probe` columns to find them.

    Pruning is skipped for large batches, where finding the matching files would shuffle as much as comparing them.
    """
    if not existing.inputFiles() or not _is_small(incoming):
        return existing
    file_path = F.col("_metadata.file_path")
    matching_files = (
        _semi_join_on_fingerprint(existing.select(*probe, file_path), incoming, probe)
        .select("file_path")
        .distinct()
    )
    return existing.filter(
        file_path.isin([path for (path,) in matching_files.collect()])
    )


def _is_small(incoming: DataFrame) -> bool:
    return incoming.count() <= _FEW_ROWS


def _semi_join_on_fingerprint(
    existing: DataFrame, incoming: DataFrame, probe: Sequence[str]
) -> DataFrame:
    fingerprint = F.xxhash64(*probe).alias("fingerprint")
    incoming_fingerprints = materialize(incoming.select(fingerprint).distinct())
    return (
        existing.select("*", fingerprint)
        .join(incoming_fingerprints, "fingerprint", "left_semi")
        .drop("fingerprint")
    )
